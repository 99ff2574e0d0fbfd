"""The manifest against a plain version that builds whole trees."""

import hashlib

import pytest
from pyspark.sql import functions as F

from satstream.llm import merkle

COLUMNS = ("doc_id", "source", "text")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root, and for each node the digests left and right of it, level by level."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, leaves = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for at in range(len(run)):
                for i in below[start + at]:
                    ways[i].append(("".join(run[:at]), "".join(run[at + 1 :])))
            above.append(sha("".join(run)))
            leaves.append([i for some in below[start : start + 16] for i in some])
        nodes, below = above, leaves
    return nodes[0], ways


def plain_manifest(rows):
    """(id, leaf, subroot, root, hash of the siblings) of each row."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    ordered = [sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for name in names]
    trees = [tree([leaf(r) for r in group]) for group in ordered]
    root, above = tree([top for top, _ in trees])
    return sorted(
        (str(row[0]), leaf(row), top, root, sha("".join(a + b for a, b in way + up)))
        for group, (top, ways), up in zip(ordered, trees, above) for row, way in zip(group, ways)
    )


def found(docs):
    rows = merkle.manifest(docs, COLUMNS).select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root", merkle.siblings(F.col("proof")))
    return sorted(tuple(r) for r in rows.collect())


@pytest.mark.parametrize("sizes", [(1,), (16,), (17,), (1, 300, 16), (5000, 2, 4097)])
def test_manifest_equals_whole_trees(spark, sizes):
    rows = [(1000 * n + i, f"source {n}", f"text {i % 7}") for n, size in enumerate(sizes) for i in range(size)]
    assert found(spark.createDataFrame(rows, "doc_id long, source string, text string")) == plain_manifest(rows)


def test_odd_rows(spark):
    rows = [(None, None, None), (None, "", ""), (1, None, "é"), (1, None, "é"), (1, None, "-"), (2, "a", None), (3, "B", "x" * 100000)]
    rows += [(i, f"s{i}", "many sources") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert found(docs.withColumn("group", F.lit(1)).withColumn("rank", F.lit(1))) == plain_manifest(rows)
    assert found(docs.limit(0)) == []


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.concat(F.lit("Text "), "id").alias("text"))
    seen = merkle.leaf([F.col("doc_id"), F.col("source"), F.when(F.col("doc_id") == 77, F.lower("text")).otherwise(F.col("text"))])
    rows = merkle.manifest(docs.withColumn("seen", seen), COLUMNS, keep=("seen",))
    assert [r.doc_id for r in rows.where(merkle.fold(F.col("seen"), F.col("proof")) != F.col("root")).collect()] == [77]
