"""Groups of vectors that point nearly the same way.

Two unit vectors whose cosine reaches a threshold are at most so far apart. Cut
into blocks after a rotation, they are at least in one block no farther apart than its share
of the squared distance. So each block, a space of few dimensions, is joined by range:
vectors are sent to the cells of a grid that they can reach, and compared there
in that block alone. What comes close is verified with the whole vectors.

No pair is written. A task gives the number of links of its vectors and as
many edges as hold their groups together. A pair belongs to the first block in which it
comes close, and so is counted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import connected_components
from ..workspace import fresh_folder

BLOCKS = 4
#: Coordinates of a block that its grid divides. More would send vectors to more cells than they spare comparisons.
GRID = 2
#: Numbers that a task holds to compare others with; the vectors of a crowded cell are dealt to several tasks.
HELD_NUMBERS = 1 << 20
#: Vectors compared with the held ones at once.
AT_ONCE = 512
#: Added to limits before the exact check, more than rounding can take off them.
SLACK = 1e-5


def near_groups(vectors: DataFrame, least_cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) of each vector.

    `n_links` counts the other vectors with a cosine of `least_cosine` or more,
    `component_id` is the smallest id that links lead to, `kept` marks its
    row. Equal vectors link with each other. Vectors that are null, empty, zero or hold null or
    non-finite numbers have no links, nor have vectors of different length; rows
    without an id have no links either and are kept. An empty table gives no rows.

    Equal vectors are compared once. The work depends on how vectors spread: where a block's
    vectors lie within each other's range, as random ones of few dimensions do, it grows with their square.
    """
    vector = F.col("vector")
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").alias("vector"))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("id").isNotNull() & vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)
    # Two hashes stand for a vector, so that rows are joined without sending it along.
    key = F.when(F.coalesce(usable, F.lit(False)), F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    rows = rows.withColumn("key", key)
    distinct = rows.where("key IS NOT NULL").groupBy("vector", "key").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    distinct = _written(distinct.select(F.struct("least", "key").alias("node"), "copies", "vector"))

    found = _written(_links(distinct, 2 - 2 * least_cosine, least_cosine))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b")).select("node", F.col("component.least").alias("component_id"))
    links = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = distinct.select("node", "copies").join(links, "node", "left").join(groups, "node", "left")
    nodes = _written(nodes.select("node.key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "node.least").alias("component_id")))
    result = rows.select("id", "key").join(nodes, "key", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return result.select(F.col("id").alias(id_column), "n_links", "component_id", F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def _links(distinct: DataFrame, apart: float, least_cosine: float) -> DataFrame:
    """(a, b, links): edges that hold each group together, and the number of links of a (b is null)."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, _, unit in _units(batch.column("vector")):
                for block, (homes, _) in enumerate(_cells(unit, apart)):
                    found, rows = np.unique(homes, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"size": np.full(len(found), size), "block": np.full(len(found), block), "cell": found, "rows": rows})

    # Coordinates lie between -1 and 1, so the grid has few cells whatever the number of vectors.
    counted = distinct.select("vector").mapInArrow(cells, "size long, block long, cell long, rows long")
    tasks, last = {}, 0
    for size, block, cell, rows in counted.groupBy("size", "block", "cell").agg(F.sum("rows")).orderBy("size", "block", "cell").collect():
        parts = -(-rows * size // HELD_NUMBERS)
        tasks[size, block, cell] = last, parts
        last += parts

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = batch.column("node").field("key").field("a").to_numpy()
            for size, at, unit in _units(batch.column("vector")):
                for block, (homes, visits) in enumerate(_cells(unit, apart)):
                    for cell in np.unique(homes):
                        rows = at[homes == cell]
                        first, parts = tasks[size, block, int(cell)]
                        own = chance[rows] % parts
                        yield _sent(batch, rows, block, first + own, False)
                        for part in range(parts - 1):
                            yield _sent(batch, rows[own > part], block, first + part, True)
                    for cell, rows in visits:
                        first, parts = tasks.get((size, block, cell), (0, 0))
                        for part in range(parts):
                            yield _sent(batch, at[rows], block, first + part, True)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            numbers = batch.column("task").to_numpy() * 2 + batch.column("probe").to_numpy(zero_copy_only=False)
            ends = [*(np.flatnonzero(np.diff(numbers)) + 1), batch.num_rows]
            for start, end in zip([0, *ends], ends):
                if start == end:
                    continue
                rows, task, probe = batch.slice(start, end - start), numbers[start] // 2, numbers[start] % 2
                if current is None or current.task != task:
                    if current:
                        yield from current.close()
                    current = _Task(task, rows.column("block")[0].as_py(), apart, least_cosine)
                if probe:
                    yield from current.compare(rows)
                else:
                    current.hold(rows)
        if current:
            yield from current.close()

    node, vector = (distinct.schema[c].dataType.simpleString() for c in ("node", "vector"))
    sent = distinct.mapInArrow(dealt, f"task long, probe boolean, block long, node {node}, copies long, vector {vector}")
    return sent.repartition("task").sortWithinPartitions("task", "probe").mapInArrow(compared, f"a {node}, b {node}, links long")


def _sent(batch: pa.RecordBatch, rows: np.ndarray, block: int, task: np.ndarray | int, probe: bool) -> pa.RecordBatch:
    some = batch.take(pa.array(rows))
    columns = {"task": np.broadcast_to(task, len(rows)).astype(np.int64), "probe": np.full(len(rows), probe), "block": np.full(len(rows), block)}
    return pa.RecordBatch.from_pydict(columns | {c: some.column(c) for c in ("node", "copies", "vector")})


def _units(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, rows, unit vectors) for each length that vectors have."""
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        numbers = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        numbers = numbers / np.abs(numbers).max(axis=1, keepdims=True)
        yield int(size), at, numbers / np.sqrt((numbers * numbers).sum(axis=1, keepdims=True))


@lru_cache(4)
def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads what vectors have in common over all blocks."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _blocks(size: int, apart: float) -> list[tuple[slice, float]]:
    """The coordinates of each block and its share of the squared distance."""
    ends = [size * i // BLOCKS for i in range(BLOCKS + 1)]
    return [(slice(a, b), apart * (b - a) / size) for a, b in zip(ends, ends[1:]) if b > a]


def _cells(unit: np.ndarray, apart: float) -> Iterator[tuple[np.ndarray, list[tuple[int, np.ndarray]]]]:
    """For each block the cell of each vector, and (cell, rows) of those that reach a later cell."""
    turned = unit @ _rotation(unit.shape[1])
    for block, limit in _blocks(unit.shape[1], apart):
        reach = np.sqrt(limit) + SLACK
        grid = turned[:, block][:, :GRID]
        across = int(1 / reach) + 3  # more than the cells on one coordinate
        code = lambda moved: (np.floor(moved / (2 * reach)).astype(np.int64) + across) @ (2 * across) ** np.arange(grid.shape[1])
        homes = code(grid)
        # A cell is as wide as the reach to both sides, so a vector reaches two cells a coordinate at most.
        corners = np.stack([code(grid + reach * np.array([1 - 2 * (i >> d & 1) for d in range(grid.shape[1])])) for i in range(2 ** grid.shape[1])])
        visits = []
        for cell in np.unique(corners):
            rows = np.flatnonzero((corners == cell).any(axis=0) & (homes < cell))
            if len(rows):
                visits.append((int(cell), rows))
        yield homes, visits


class _Task:
    """Vectors of one cell, compared with each other and then with those that visit them."""

    def __init__(self, task: int, block: int, apart: float, least_cosine: float):
        self.task, self.block, self.apart, self.least_cosine = task, block, apart, least_cosine
        self.waiting: list[pa.RecordBatch] = []
        self.nodes = None

    def hold(self, rows: pa.RecordBatch) -> None:
        self.waiting.append(rows)

    def compare(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The links of visitors, and an edge from each linked one to a held vector."""
        if not self._start():
            return
        (_, _, unit), copies = next(_units(rows.column("vector"))), rows.column("copies").to_numpy().astype(float)
        for start in range(0, len(unit), AT_ONCE):
            near, others, linked = self._linked(unit[start : start + AT_ONCE])
            near = near + start
            self.links[others] += copies[near] @ linked
            ends = [self._join(others[some]) for some in linked]
            yield _found(rows.column("node").take(pa.array(near, pa.int64())), self.nodes.take(pa.array(ends, pa.int64())), linked @ self.copies[others])

    def close(self) -> Iterator[pa.RecordBatch]:
        """The links of the held vectors, and an edge from each to the first of its group."""
        if not self._start():
            return
        near = np.flatnonzero(self.links)
        yield _found(self.nodes.take(pa.array(near)), self.nodes.take(pa.array(self.group[near])), self.links[near])

    def _start(self) -> bool:
        """Compares the held vectors with each other, once all are there; false if there are none."""
        if self.nodes is not None or not self.waiting:
            return self.nodes is not None
        rows = pa.Table.from_batches(self.waiting).combine_chunks().to_batches()[0]
        self.waiting.clear()
        self.nodes, self.copies = rows.column("node"), rows.column("copies").to_numpy().astype(float)
        _, _, self.unit = next(_units(rows.column("vector")))
        self.shares = _blocks(self.unit.shape[1], self.apart)[: self.block + 1]
        self.turned = self.unit @ _rotation(self.unit.shape[1])
        self.part, self.half = self._in_block(self.turned)
        self.links, self.group = np.zeros(len(self.unit)), np.arange(len(self.unit))
        for start in range(0, len(self.unit), AT_ONCE):
            near, others, linked = self._linked(self.unit[start : start + AT_ONCE], start)
            near = near + start
            self.links[near] += linked @ self.copies[others]
            self.links[others] += self.copies[near] @ linked
            for row, some in zip(near, linked):
                self._join(np.append(others[some], row))
        return True

    def _in_block(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part = turned[:, self.shares[-1][0]].astype(np.float32)
        return part, (part * part).sum(axis=1) / 2

    def _linked(self, unit: np.ndarray, first: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(rows of `unit`, held rows, which of them are linked); with `first`, `unit` are held rows from there on and only earlier ones count."""
        turned = unit @ _rotation(unit.shape[1])
        part, half = self._in_block(turned)
        close = part @ self.part.T - self.half >= (half - self.shares[-1][1] / 2 - SLACK)[:, None]
        if first is not None:
            close &= np.arange(len(self.unit)) < first + np.arange(len(unit))[:, None]
        near, others = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        linked = close[np.ix_(near, others)] & (unit[near] @ self.unit[others].T >= self.least_cosine)
        for i, (block, share) in enumerate(self.shares):
            one, other = turned[near, block], self.turned[others, block]
            within = (one * one).sum(axis=1)[:, None] + (other * other).sum(axis=1) - 2 * one @ other.T <= share + 1e-9
            linked &= within if i == self.block else ~within
        some = linked.any(axis=1)
        return near[some], others, linked[some]

    def _join(self, rows: np.ndarray) -> int:
        """Makes the groups of held rows one; returns its first row."""
        groups = self.group[rows]
        first = groups.min()
        if (groups != first).any():
            self.group[np.isin(self.group, groups)] = first
        return first


def _found(nodes: pa.Array, ends: pa.Array, links: np.ndarray) -> pa.RecordBatch:
    edges = pa.RecordBatch.from_pydict({"a": nodes, "b": ends, "links": pa.nulls(len(nodes), pa.int64())})
    counts = pa.RecordBatch.from_pydict({"a": nodes, "b": pa.nulls(len(nodes), nodes.type), "links": pa.array(links.astype(np.int64))})
    return pa.Table.from_batches([edges, counts]).combine_chunks().to_batches()[0] if len(nodes) else edges


def _written(df: DataFrame) -> DataFrame:
    """`df` as a table in the shared folder, computed once."""
    folder = fresh_folder(df.sparkSession, "near-vectors")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
