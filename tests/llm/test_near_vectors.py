"""Groups of near vectors against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from satstream.llm import near_vectors


def all_pairs(rows, least=0.9):
    """(id, links, smallest id reached, kept) of each row."""
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= least
    near = [[k for k, (_, b) in enumerate(usable) if cosine(a, b)] for _, a in usable]
    reached = [i for i, _ in usable]
    while True:
        new = [min(reached[k] for k in some) for some in near]
        if new == reached:
            break
        reached = new
    left = [r for r in rows if not any(r[0] == i for i, _ in usable)]
    return sorted([(i, len(n) - 1, r, i == r) for (i, _), n, r in zip(usable, near, reached)] + [(i, 0, i, True) for i, _ in left], key=str)


def found(df, **options):
    return sorted((tuple(r) for r in near_vectors.near_groups(df, **options).collect()), key=str)


@pytest.mark.parametrize("size, held, count", [(2, 1 << 20, 1300), (3, 60, 240), (16, 500, 240), (50, 1 << 20, 240)])
def test_links_equal_all_pairs(spark, monkeypatch, size, held, count):
    monkeypatch.setattr(near_vectors, "HELD_NUMBERS", held)
    chance = np.random.default_rng(size)
    centres = chance.standard_normal((12, size))
    noise = chance.uniform(0, 0.6, (count, 1)) * chance.standard_normal((count, size))
    vectors = centres[chance.integers(0, 12, count)] + noise
    vectors[:40] = vectors[0] * 3
    vectors[40:50] = vectors[0]
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(chance.permutation(count), vectors)]
    assert found(spark.createDataFrame(rows, "vec_id long, embedding array<double>")) == all_pairs(rows)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0])]
    rows += [(9, [1.0, 0.0, 0.0]), (10, [2.0, 0.0]), (11, [-1.0, 0.0]), (12, [1.0, 0.0]), (13, [5.0]), (14, [7.0]), (15, [-1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("key", F.lit("clash"))
    assert found(df) == all_pairs(rows)
    assert found(df.where("vec_id = 0")) == []
    unnamed = spark.createDataFrame([(None, [1.0, 0.0]), (1, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert found(unnamed) == [(1, 0, 1, True), (None, 0, None, True)]
