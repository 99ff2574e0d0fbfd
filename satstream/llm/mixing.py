"""Mix document sources to target shares by systematic sampling.

Each source gets a target number of words. Its documents, ordered by length,
are laid on a line, each as long as its expected number of copies; one random
offset shifts the line, and a document is taken once for every integer it
covers. So the copies of a document are its expectation rounded down or up,
and the words taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Documents of one source and length are dealt to so many blocks, so that a
#: source or length shared by many documents is numbered by many tasks.
BLOCKS = 256


def word_count(text: str | Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """`docs` with `size`, `source_size`, `target`, `copies` and `taken`.

    `size` is a document's number of words. The sources, in code-point order
    with null last, have the `weights`, repeated as often as needed. Together
    the targets are `share` times all words; none exceeds `most` times its
    source, and what a source can't take goes to the others by weight.
    `copies` says how often to use a document, `taken` is copies times size.

    The result has every row of `docs` once, zero copies included: null and
    empty texts have size 0, repeated rows count one by one, and input columns
    named like a result are replaced. The same rows give the same mix. An empty
    table gives an empty result.
    """
    results = ("size", "source_size", "target", "copies", "taken")
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in results]).alias("row")
    source, text, key = (docs[f"`{c}`"] for c in (source_column, text_column, id_column))
    sized = docs.select(row, source.alias("source"), key.alias("id"), word_count(text).alias("size"), F.xxhash64(text).alias("tie"))
    sized = sized.select(
        "row", "id", "size", "tie",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("part"),  # "=" sorts before "n": null is last
        F.floor(F.log2(F.col("size") + 1)).alias("band"),
        F.pmod(F.xxhash64("id", "tie"), F.lit(BLOCKS)).alias("block"),
    )
    place = ["part", "band", "block"]
    blocks = sized.groupBy(place).agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
    rates = _targets(blocks.groupBy("part").agg(F.sum("words").alias("source_size")), weights, share, most)
    before = Window.partitionBy("part").orderBy("band", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*place, F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("start")).join(rates, "part")

    in_block = Window.partitionBy(place).orderBy("size", "id", "tie")
    numbered = sized.withColumn("at", F.row_number().over(in_block)).join(starts, place)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("part", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    end = F.col("start") + F.col("at")
    copies = (F.floor(end * rate + offset) - F.floor((end - 1) * rate + offset)).cast("int")
    return numbered.select("row.*", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def _targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source, its target: shares by weight, none above `most` times the source.

    Sources reach their limit in the order of limit to weight. One pass in this
    order finds the level (words per weight) at which those left share the rest.
    The table has one short row per source, so it is ordered in one task.
    """
    every = Window.orderBy("part")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(every) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "part")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everywhere = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levelled = weighed.withColumn("level", left / F.sum("weight").over(rest)).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    level = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(everywhere)
    return levelled.select("part", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.least(level * F.col("weight"), "limit")).alias("target"))
