"""Find documents whose sets of word n-grams are alike: an exact Jaccard join.

1. Shingles (runs of words) get one global order, rare ones first. Two sets with
   the wanted likeness share a shingle among their first ones, so documents
   meet where they share one of those ("prefix filter").
2. Documents that meet are compared by parity bitmaps, a lower bound of how
   many shingles differ. What passes makes small candidate groups.
3. Within a candidate group the ordered sets form a prefix tree. It is walked
   depth first; sets with a common beginning share its partial overlaps with all
   others, and a branch ends as soon as what remains of it is too short.

Groups larger than a block are dealt to tasks as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import connected_components
from ..workspace import fresh_folder, remove_own_folder
from .arrow_text import text_slices
from .components import Union, sorted_groups
from .shingles import shingles

#: Shingles are ordered by how often their 16-bit bucket occurs in the corpus.
BUCKETS = 1 << 16
#: Documents of a block, where they meet by one shingle and where whole sets are compared.
MEETING_BLOCK, SET_BLOCK = 512, 64
#: Places of a filter that tells which sets can be in a candidate group: this many for each such set, up to a bound.
PLACES_PER_SET, MOST_PLACES = 16, 1 << 30


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of `docs`: its id, `n_shingles`, `set_id` and `component_id`.

    Two documents link when their sets of shingles share at least `percent` of
    their union; `component_id` is the smallest id that links lead to, the own
    one included. A text with fewer than `words` words is one shingle. Null and
    empty texts have no shingles, no `set_id` and no links. Equal sets have equal
    `set_id` (a 64-bit hash, as for shingles). Repeated ids and rows stay; a null
    id links as others do but names a component only if all its ids are null.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    order = _order(texts.select("text"), words)
    schema = StructType([texts.schema["id"], *StructType.fromDDL("n long, set_id long, first array<long>, parity binary")])
    folder = fresh_folder(spark, "shingles")
    texts.mapInArrow(_beginnings(order, words, percent), schema).write.parquet(folder)
    sets = spark.read.parquet(folder)
    sets.select("id", "n", "set_id").write.parquet(f"{folder}-named")

    candidates = connected_components(_meetings(sets, percent))
    remove_own_folder(spark, folder)  # the larger part, which nothing reads from here on
    links = connected_components(_links(texts.select("text"), candidates, order, words, percent))
    named = spark.read.parquet(f"{folder}-named").join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    return named.join(smallest, "component", "left").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "set_id", F.coalesce("least", "id").alias("component_id"))


def _order(texts: DataFrame, words: int) -> np.ndarray:
    """The place of each bucket of shingles, from the rarest to the most frequent over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, data, offsets in text_slices(batches):
            total += np.bincount((shingles(data, offsets, words)[0] >> np.uint64(48)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    places = np.empty(BUCKETS, np.uint64)
    places[np.argsort(counts, kind="stable")] = np.arange(BUCKETS, dtype=np.uint64)
    return places


def _ordered_sets(batches: Iterator[pa.RecordBatch], order: np.ndarray, words: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of rows with their ordered sets end to end, where each begins, and the sets' hashes."""
    for rows, data, offsets in text_slices(batches):
        hashes, runs = shingles(data, offsets, words)
        placed = order[hashes >> np.uint64(48)] << np.uint64(48) | hashes & np.uint64((1 << 48) - 1)
        text = np.repeat(np.arange(len(runs)), runs)
        by_text = np.lexsort((placed, text))
        placed, text = placed[by_text], text[by_text]
        new = np.ones(len(placed), bool)
        new[1:] = (placed[1:] != placed[:-1]) | (text[1:] != text[:-1])
        placed, text = placed[new], text[new]
        starts = np.searchsorted(text, np.arange(len(runs) + 1))
        mixed = np.append(np.uint64(0), np.cumsum(placed * (placed | np.uint64(1)) ^ placed >> np.uint64(29)))
        yield rows, placed, starts, (mixed[starts[1:]] - mixed[starts[:-1]]).view(np.int64)


def _unseen(keys: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which keys come for the first time; they are seen from then on."""
    return np.array([key not in seen and not seen.add(key) for key in keys.tolist()], bool)


def _parity(shingle_set: np.ndarray) -> bytes:
    """Which places, of about as many as shingles, hold an odd number of them."""
    places = max(64, 1 << max(1, len(shingle_set)).bit_length() - 1)
    odd = np.bincount((shingle_set & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _beginnings(order: np.ndarray, words: int, percent: int):
    """Rows with their sets' sizes, hashes, first shingles and parities; of equal sets in a task only one has the latter two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for rows, placed, starts, keys in _ordered_sets(batches, order, words):
            n = np.diff(starts)
            sets = [placed[a:b] if new else None for a, b, new in zip(starts, starts[1:], (n > 0) & _unseen(keys, seen))]
            first = [None if s is None else s[: len(s) + percent * -len(s) // 100 + 1].view(np.int64) for s in sets]
            parity = pa.array([None if s is None else _parity(s) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(n), pa.array(keys, mask=n == 0), pa.array(first, pa.list_(pa.int64())), parity], names=["id", "n", "set_id", "first", "parity"])

    return run


def _blocks(n: str, block: int, key: str) -> tuple[str, str]:
    """SQL for the blocks of a group of `n` rows, and for the pairs of blocks that a row takes part in."""
    mine = f"pmod(xxhash64({key}, 5), ceil({n} / {block}))"
    return mine, f"explode(transform(sequence(0L, ceil({n} / {block}) - 1), x -> struct(least(x, mine) AS low, greatest(x, mine) AS high)))"


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """Edges between sets that share one of their first shingles and may be alike."""
    firsts = sets.select("set_id", F.explode("first").alias("shingle"))
    same = Window.partitionBy("shingle")
    sharing = firsts.select("set_id", "shingle", F.count("*").over(same).alias("sharing"), (F.min("set_id").over(same) < F.max("set_id").over(same)).alias("shared"))
    mine, pairs = _blocks("sharing", MEETING_BLOCK, "set_id")
    met = sharing.where("shared").withColumn("mine", F.expr(mine)).select("set_id", "shingle", F.expr(pairs).alias("pair"))
    parities = sets.where("parity IS NOT NULL").select("set_id", "n", "parity").dropDuplicates(["set_id"])
    met = met.join(parities, "set_id").select(F.xxhash64("shingle", "pair").alias("group"), "set_id", "n", "parity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        union = Union()

        def alike(x: tuple[int, int, int, int], y: tuple[int, int, int, int]) -> bool:
            if 100 * min(x[1], y[1]) < percent * max(x[1], y[1]):
                return False
            (small, bits), (large, more) = sorted(((x[2], x[3]), (y[2], y[3])), key=lambda p: p[1])
            while more > bits:
                more //= 2
                large = large >> more ^ large & (1 << more) - 1
            return (small ^ large).bit_count() * (100 + percent) <= (100 - percent) * (x[1] + y[1])

        for rows, bounds in sorted_groups(batches, "group"):
            ids, sizes, parities = (rows.column(c).to_pylist() for c in ("set_id", "n", "parity"))
            edges = []
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                joined: dict[int, list[int]] = {}
                for i in range(start, end):
                    joined.setdefault(union.root(ids[i]), []).append(i)
                if len(joined) < 2:
                    continue
                members = {i: (ids[i], sizes[i], int.from_bytes(parities[i], "little"), 8 * len(parities[i])) for i in range(start, end)}
                clusters: list[list[int]] = []
                for cluster in joined.values():
                    apart = []
                    for other in clusters:
                        link = next(((i, j) for i in cluster for j in other if alike(members[i], members[j])), None)
                        if link:
                            edges.append((ids[link[0]], ids[link[1]]))
                            union.join(*edges[-1])
                            cluster = other + cluster
                        else:
                            apart.append(other)
                    clusters = [*apart, cluster]
            yield _edges(edges)

    return _by_group(met).mapInArrow(run, "a long, b long")


def _filter(nodes: DataFrame) -> np.ndarray:
    """Bits at the places of the nodes, so many that most others have a place without one."""
    places = 1 << min(max(15, (PLACES_PER_SET * nodes.count()).bit_length() - 1), MOST_PLACES.bit_length() - 1)
    place = F.pmod("node", F.lit(places)) + 1  # Spark's bitmaps count from 1
    maps = nodes.groupBy(F.bitmap_bucket_number(place).alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((places >> 15, 1 << 12), np.uint8)
    for row in maps.toLocalIterator():
        bits[row.number - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _passes(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = keys % (8 * len(bits))
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _links(texts: DataFrame, candidates: DataFrame, order: np.ndarray, words: int, percent: int) -> DataFrame:
    """Edges between sets of a candidate group that are alike."""
    possible = _filter(candidates)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, placed, starts, keys in _ordered_sets(batches, order, words):
            some = np.flatnonzero(_passes(keys, possible) & (np.diff(starts) > 0))
            some = some[_unseen(keys[some], seen)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array([placed[starts[i] : starts[i + 1]].view(np.int64) for i in some], pa.list_(pa.int64()))], names=["node", "shingles"])

    sizes = candidates.groupBy("component").agg(F.count("*").alias("members"))
    mine, pairs = _blocks("members", SET_BLOCK, "node")
    dealt = candidates.join(sizes, "component").withColumn("mine", F.expr(mine))
    sets = texts.mapInArrow(whole_sets, "node long, shingles array<long>").join(dealt, "node").dropDuplicates(["node"])
    sets = sets.select("node", "shingles", "component", F.expr(pairs).alias("pair")).select(F.xxhash64("component", "pair").alias("group"), "node", "shingles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        union = Union()
        for rows, bounds in sorted_groups(batches, "group"):
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                group = rows.slice(start, end - start)
                nodes = group.column("node").to_pylist()
                found = tree_join([s.values.to_numpy().view(np.uint64) for s in group.column("shingles")], percent)
                yield _edges([(nodes[i], nodes[j]) for i, j in found if union.join(nodes[i], nodes[j])])

    return _by_group(sets).mapInArrow(run, "a long, b long")


def tree_join(sets: list[np.ndarray], percent: int, step: int = 64) -> Iterator[tuple[int, int]]:
    """The pairs of ordered sets that share at least `percent` of their union.

    Sets are walked in the order of their prefix tree. `overlaps[d]` counts what
    the first d shingles of the branch share with every set; a set takes over the
    rows of the beginning it shares with the set before it. Every `step` shingles
    the walk ends if no other set can still reach the overlap it needs.
    """
    values, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    holds = np.zeros((shared[-1] + 1, len(sets)), np.int32)
    paths, at = [], 0
    for i, one in enumerate(sets):
        places = where[at : at + len(one)]
        at += len(one)
        paths.append(shared[places[times[places] > 1]])  # a shingle of one set alone never counts
        holds[paths[-1], i] = 1
    sizes = np.array([len(s) for s in sets])
    overlaps = np.zeros((max(map(len, paths)) + 1, len(sets)), np.int32)
    before, known = np.zeros(0, np.int64), 0
    for i in sorted(range(len(sets)), key=lambda i: paths[i].tolist()):
        path = paths[i]
        both = min(len(path), len(before), known)
        differ = np.flatnonzero(path[:both] != before[:both])
        depth = int(differ[0]) if len(differ) else both
        needed = -(-percent * (sizes + sizes[i]) // (100 + percent))
        needed[i] = np.iinfo(needed.dtype).max
        while (overlaps[depth] + len(path) - depth >= needed).any() and depth < len(path):
            end = min(len(path), depth + step)
            overlaps[depth + 1 : end + 1] = overlaps[depth] + np.cumsum(holds[path[depth:end]], axis=0)
            depth = end
        if depth == len(path):
            yield from ((i, int(j)) for j in np.flatnonzero(overlaps[depth] >= needed) if i < j)
        before, known = path, depth


def _by_group(rows: DataFrame) -> DataFrame:
    return rows.repartition("group").sortWithinPartitions("group")


def _edges(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], names=["a", "b"])
