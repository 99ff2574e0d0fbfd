"""A manifest of a dataset: one hash for the whole, and for each row the proof that it belongs.

Rows are leaves of a tree of SHA-256 hashes. Each group of rows (a source) has its
own tree, whose top is a leaf of the tree over all groups. Every `FAN_OUT`
neighbours are hashed into one node until one is left.

A row's rank in its group, written with base `FAN_OUT`, says where it stands on
each level. Within blocks of `BLOCK` rows these digits are grouped away one after the
other, and each node holds its children as nested structs. So one row of a
block's size holds a whole subtree, and unfolding it gives the rows back with their
proofs. The tops of blocks are leaves of the same procedure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import fresh_folder
from .ordering import ranked

FAN_OUT = 16
#: Levels that are nested in one row, and the leaves below them.
LEVELS = 3
BLOCK = FAN_OUT**LEVELS
#: Characters of a digest.
DIGEST = 64
#: A proof: per level, the digests of a run joined to one text, and the row's own place in it.
PROOF = "array<struct<run:string,at:int>>"


def leaf(values: Sequence[Column]) -> Column:
    """The hash of a row: each value as its number of UTF-8 bytes, a colon and its text; `-` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings(proof: Column) -> Column:
    """The hash of all digests of a proof but the row's own, level by level and from left to right."""
    others = F.transform(proof, lambda level: F.concat(_left(level), _right(level)))
    return F.sha2(F.array_join(others, ""), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it is the manifest's root only if both are unchanged."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(_left(level), node, _right(level)), 256))


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_column: str = "doc_id", group_column: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """(id, leaf, subroot, root, proof) of every row, and the columns in `keep`.

    Leaves hash `columns`. Within a group they ascend by id, null first and
    equal ids by leaf; groups ascend by name in code-point order, null first. A group of one row has its
    leaf as `subroot`; a table of one group has its subroot as `root`. Repeated
    rows are leaves of their own. An empty table gives no rows.
    """
    # "=" leads every name, so the empty key of null is smaller than any.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    kept = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in keep])
    leaves = docs.select(F.col(f"`{id_column}`").alias("id"), group.alias("group"), leaf([F.col(f"`{c}`") for c in columns]).alias("node"), kept.alias("kept"))
    leaves = ranked(leaves, "group", ["id", "node"])
    blocks = _written(_nested(leaves, ("id", "kept")))
    of_blocks = _written(_proofs(_tops(blocks)))
    groups = ranked(of_blocks.where("rank = 0").select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("top").alias("node")), "group", ["name"])
    of_groups = _proofs(groups, ("name",)).select(F.col("name").alias("group"), F.col("top").alias("root"), F.col("proof").alias("of_group"))
    above = of_blocks.join(of_groups, "group").select("group", F.col("rank").alias("block"), F.col("top").alias("subroot"), "root", F.concat("proof", "of_group").alias("above"))
    rows = _unnested(blocks.join(above, ["group", "block"]), ("subroot", "root", "above"))
    return rows.select(F.col("leaf.id").alias(id_column), F.col("leaf.node").alias("leaf"), "subroot", "root", F.concat("proof", "above").alias("proof"), *[F.col(f"leaf.kept.`{c}`").alias(c) for c in keep])


def _proofs(nodes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(group, rank, keep..., top, proof) of nodes (group, rank, total, node): the top of each group and the way there."""
    most = nodes.agg(F.max("total")).first()[0] or 0
    blocks = _nested(nodes, ("rank", *keep))
    if most > BLOCK:
        blocks = _written(blocks)
        above = _proofs(_tops(blocks)).select("group", F.col("rank").alias("block"), "top", F.col("proof").alias("above"))
        blocks = blocks.join(above, ["group", "block"])
    else:
        blocks = blocks.withColumn("top", F.col("node")).withColumn("above", F.array().cast(PROOF))
    rows = _unnested(blocks, ("group", "top", "above"))
    return rows.select("group", *[F.col(f"leaf.{c}").alias(c) for c in ("rank", *keep)], "top", F.concat("proof", "above").alias("proof"))


def _tops(blocks: DataFrame) -> DataFrame:
    return blocks.select("group", F.col("block").alias("rank"), F.ceil(F.col("total") / BLOCK).alias("total"), "node")


def _nested(nodes: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """(group, block, total, node, run, below): one row per block, with its subtree below it.

    All levels are grouped where the block's rows were sent, so that they are shuffled once.
    """
    digits = [F.floor(F.col("rank") / FAN_OUT**i) % FAN_OUT for i in range(LEVELS)]
    rows = nodes.select("group", F.floor(F.col("rank") / BLOCK).alias("block"), "total", *[d.cast("int").alias(f"digit{i}") for i, d in enumerate(digits)], F.struct("node", *keep).alias("child"))
    rows = rows.repartition("group", "block")
    for level in range(LEVELS):
        above = [f"digit{i}" for i in range(LEVELS - 1, level, -1)]
        children = F.sort_array(F.collect_list(F.struct(F.col(f"digit{level}").alias("at"), "child")))
        rows = rows.groupBy("group", "block", "total", *above).agg(children.alias("below"))
        run = F.array_join(F.transform("below", lambda c: c["child"]["node"]), "")
        # A level exists only while its group has several nodes left.
        node = F.when(F.col("total") > FAN_OUT**level, F.sha2("run", 256)).otherwise(F.col("run"))
        rows = rows.withColumn("run", run).withColumn("node", node)
        if level < LEVELS - 1:
            rows = rows.select("group", "block", "total", *above, F.struct("node", "run", "below").alias("child"))
    return rows


def _unnested(blocks: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """(leaf, proof, keep...): the leaves of each block with their proofs up to its top."""
    rows = blocks.select("total", "run", "below", F.array().cast(PROOF).alias("proof"), *keep)
    for level in reversed(range(LEVELS)):
        step = F.array(F.struct("run", F.col("child.at").alias("at")))
        proof = F.when(F.col("total") > FAN_OUT**level, F.concat(step, "proof")).otherwise(F.col("proof"))
        rows = rows.withColumn("child", F.explode("below")).withColumn("proof", proof)
        below = ["child.child.run", "child.child.below"] if level else [F.col("child.child").alias("leaf")]
        rows = rows.select("total", *below, "proof", *keep)
    return rows.drop("total")


def _left(level: Column) -> Column:
    return F.substring(level["run"], F.lit(1), level["at"] * DIGEST)


def _right(level: Column) -> Column:
    return F.substring(level["run"], (level["at"] + 1) * DIGEST + 1, F.lit(FAN_OUT * DIGEST))


def _written(df: DataFrame) -> DataFrame:
    """`df` as a table in the shared folder, computed once."""
    folder = fresh_folder(df.sparkSession, "manifest")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
