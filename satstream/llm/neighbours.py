"""Approximate nearest neighbours with balanced posting lists.

The index splits a sample of the vectors again and again until every part is
small; the means of the parts are the centres of the posting lists, so dense
regions have more lists and lists are about equally long. A vector near the
border of several lists is in all of them. Centres are found through a graph
that every task holds in memory: each centre knows near ones and some far ones,
and a search walks from centre to centre. A query reads its nearest lists and
further ones whose centre is not much farther than the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .components import sorted_groups

#: Vectors of the sample: a hundred times the square root of all, within these bounds.
SAMPLE, LARGEST_SAMPLE = 40_000, 200_000
#: Vectors of a part that is not split further.
PART = 20
#: Lists a vector is in at most, and how much farther than the nearest centre they may be.
COPIES, BORDER = 6, 1.2
#: Lists a query reads in any case, lists it reads at most, and how much farther than the nearest centre those
#: in between may be. The first number matters in small dense groups, whose members have their next neighbours far away.
LEAST_READS, READS, REACH = 64, 200, 1.6
#: A posting list is dealt to tasks in blocks of about so many vectors.
BLOCK = 4096


@dataclass
class Centres:
    """The centres of the posting lists and their graph."""

    points: np.ndarray
    near: np.ndarray
    #: Median distance of a vector to its centre: nearer counts as this far when distances are compared.
    radius: float

    @classmethod
    def learn(cls, sample: np.ndarray, seed: int = 3) -> Centres:
        random, parts, points, radii = np.random.default_rng(seed), [sample.astype(np.float32)], [], []
        while parts:
            part = parts.pop()
            halves = _halves(part, random) if len(part) > PART else None
            if halves is None:
                points.append(part.mean(axis=0))
                radii.extend(np.sqrt(((part - points[-1]) ** 2).sum(axis=1)))
            else:
                parts.extend(halves)
        points = np.array(points, np.float32)
        return cls(points, _graph(points, random), float(np.median(radii)))

    def search(self, vectors: np.ndarray, n: int, beam: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """About the `n` nearest centres of each vector, nearest first, and their distances."""
        rows, size = np.arange(len(vectors))[:, None], len(self.points)
        beam = min(max(beam, n * 5 // 4), size)
        start = np.unique(np.linspace(0, size - 1, beam).astype(np.int64))
        found = np.broadcast_to(start, (len(vectors), len(start))).copy()
        far = _distances(vectors, self.points[start])
        visited = np.zeros((len(vectors), size), bool)
        seen = np.zeros((len(vectors), size), bool)
        seen[:, start] = True
        for _ in range(size):
            order = np.argsort(np.where(visited[rows, found], np.inf, far), axis=1)[:, :4]
            open_ = ~visited[rows, found[rows, order]]
            if not open_.any():
                break
            at = found[rows, order]
            visited[rows, at] = True
            new = self.near[at].reshape(len(vectors), -1)
            new.sort(axis=1)  # two of the four may know the same centre, which counts once
            fresh = ~seen[rows, new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[rows, new] = True
            steps = np.where(fresh, np.sqrt(((vectors[:, None] - self.points[new]) ** 2).sum(axis=2)), np.inf)
            found, far = np.concatenate((found, new), 1), np.concatenate((far, steps), 1)
            best = np.argsort(far, axis=1, kind="stable")[:, :beam]
            found, far = found[rows, best], far[rows, best]
        return found[:, :n], far[:, :n]


def _halves(part: np.ndarray, random: np.random.Generator) -> list[np.ndarray] | None:
    """Two halves of equal size along the line between two means; None if all vectors are equal."""
    ends = part[random.choice(len(part), 2, replace=False)]
    for _ in range(4):
        side = ((part - ends[0]) ** 2).sum(axis=1) > ((part - ends[1]) ** 2).sum(axis=1)
        if side.all() or not side.any():
            break
        ends = np.array([part[~side].mean(axis=0), part[side].mean(axis=0)])
    along = part @ (ends[1] - ends[0])
    if along.max() - along.min() < 1e-12:
        along = part @ random.normal(size=part.shape[1]).astype(np.float32)
        if (part == part[0]).all():
            return None
    order = np.argsort(along, kind="stable")
    return [part[order[: len(order) // 2]], part[order[len(order) // 2 :]]]


def _graph(points: np.ndarray, random: np.random.Generator, near: int = 12, far: int = 4) -> np.ndarray:
    links = []
    for i in range(0, len(points), 512):
        apart = _distances(points[i : i + 512], points)
        links.append(np.argsort(apart, axis=1)[:, 1 : near + 1])
    links = np.concatenate(links) if links else np.zeros((0, 0), np.int64)
    return np.concatenate((links, random.integers(0, len(points), (len(points), far))), axis=1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the `k` nearest rows found for each row that `is_query` selects.

    `score` is the Euclidean distance of the original vectors in double
    precision; ties go to the smaller id, and a query is not its own neighbour.
    Rows with a null id, and vectors that are null, zero, or hold a null or
    non-finite component, take no part; nor do those whose length is not the
    most frequent one. Of equal vectors only the k + 1 smallest ids can be among
    the nearest, so they are searched as one. With fewer than k candidates all
    are returned; without vectors the result is empty.
    """
    spark = vectors.sparkSession
    vector = vectors[f"`{vector_column}`"].cast("array<double>")
    rows = vectors.select(vectors[f"`{id_column}`"].cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL").where(usable)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, id long, score double"
    if length is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_column)
    rows = rows.where(F.size("vector") == length.n).select("id", "asks", F.transform("vector", lambda x: x + 0.0).alias("vector"))
    rows = rows.withColumn("same", F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256))

    smallest = Window.partitionBy("same").orderBy("id")
    first = rows.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
    distinct = first.groupBy("same").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))
    asking = rows.where("asks").select("same").distinct()
    points = distinct.join(asking.withColumn("asks", F.lit(True)), "same", "left").select(F.col("ids")[0].alias("point"), "vector", "ids", F.coalesce("asks", F.lit(False)).alias("asks"))

    size = min(LARGEST_SAMPLE, max(SAMPLE, int(100 * distinct.count() ** 0.5)))
    sample = distinct.select(F.col("vector").cast("array<float>").alias("vector"), F.xxhash64("same").alias("order")).orderBy("order").limit(size).select("vector").toArrow()
    centres = Centres.learn(_matrix(sample.column("vector").combine_chunks()))
    found = _search(points, centres, k)
    closest = Window.partitionBy("query").orderBy("score", "point")
    found = found.distinct().withColumn("n", F.row_number().over(closest)).where(F.col("n") <= k + 1)
    # Each distinct query vector has up to k + 1 distinct neighbours with their ids, itself included.
    near = found.join(distinct.select(F.col("ids")[0].alias("point"), "ids"), "point").select("query", "score", F.explode("ids").alias("id"))
    ranked = near.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))).where(F.col("n") <= k + 1)
    lists = ranked.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("near"))
    queries = rows.where("asks").select("id", "same").join(distinct.select("same", F.col("ids")[0].alias("query")), "same").join(lists, "query")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    answers = queries.select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "x"))
    return answers.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("x.id").alias(id_column), F.col("x.score").alias("score"))


def _search(points: DataFrame, centres: Centres, k: int) -> DataFrame:
    """(query, point, score) for the best points of each block of each list that a query reads."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                vectors = _matrix(rows.column("vector")).astype(np.float32)
                asking = np.flatnonzero(rows.column("asks").to_pylist())
                for of, role, least, most, reach in ((np.arange(len(vectors)), False, 1, COPIES, BORDER), (asking, True, LEAST_READS, READS, REACH)):
                    lists, far = centres.search(vectors[of], most)
                    row, column = np.nonzero((far <= reach * np.maximum(far[:, :1], centres.radius)) | (np.arange(far.shape[1]) < least))
                    lists, row = lists[row, column], of[row]
                    yield pa.RecordBatch.from_arrays([pa.array(lists), pa.array(np.full(len(row), role)), rows.column("point").take(pa.array(row)), rows.column("vector").take(pa.array(row))], names=["list", "asks", "point", "vector"])

    dealt = points.select("point", "vector", "asks").mapInArrow(deal, "list long, asks boolean, point long, vector array<double>")
    lengths = dealt.where("NOT asks").groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = dealt.join(lengths, "list")
    block = F.when(F.col("asks"), F.sequence(F.lit(0).cast(LongType()), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("point"), "blocks")))
    dealt = dealt.withColumn("block", F.explode(block)).select((F.col("list") * (1 << 32) + F.col("block")).alias("group"), "asks", "point", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in sorted_groups(batches, "group"):
            vectors, asks, ids = _matrix(rows.column("vector")), np.array(rows.column("asks").to_pylist(), bool), rows.column("point").to_numpy()
            for start, end in zip(bounds, bounds[1:]):
                inside = np.arange(start, end)
                members, queries = inside[~asks[start:end]], inside[asks[start:end]]
                out = []
                for q in queries if len(members) else ():
                    score = np.sqrt(((vectors[members] - vectors[q]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[members], score))[: k + 1]
                    out.append((np.full(len(best), ids[q]), ids[members[best]], score[best]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query", "point", "score"])

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "query long, point long, score double")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
