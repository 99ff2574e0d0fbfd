"""Remove passages that occur more than once, byte by byte, over all documents.

A byte goes if a string of `length` bytes that covers it also starts elsewhere.
Every such string has an anchor, the place in it with the smallest hash; equal
strings have equal anchors, and neighbouring strings mostly share theirs. So a
text is cut into pieces of strings with one anchor, and equal strings can only
be in pieces whose anchors have the same hash.

Pieces that occur twice as a whole are repeated as a whole. The others that
share an anchor have their suffixes sorted, deep after shallow: a multikey sort
on their first bytes, then, for suffixes that are still tied, blind tries, which
look only at the places where a suffix leaves the path of the group's first one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..workspace import fresh_folder, remove_own_folder
from .arrow_text import text_slices
from .components import sorted_groups
from .shingles import mixed, rolling

#: Bytes that an anchor's hash covers, and that the multikey sort looks at.
ANCHOR, SHALLOW = 32, 24
#: Size of the filter for anchors that different pieces share: 2 MB.
FILTER_BITS = 1 << 24


def remove_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row its id, `n_bytes`, `n_removed`, `n_spans`, `kept_sha256`, `spans` and `kept`.

    `spans` are the runs of removed bytes of the UTF-8 text, as (start, end);
    `kept` is what is left, as bytes. Strings are judged on the text as it
    came, and never reach across documents. Null counts as empty. Of repeated
    rows each is another place, so they lose all that is long enough.
    """
    id_, text = docs[f"`{id_column}`"], F.coalesce(docs[f"`{text_column}`"], F.lit(""))
    rows = docs.select(id_.alias("id"), F.xxhash64(id_.cast("string"), text).alias("doc"), text.alias("text"))
    folder = fresh_folder(docs.sparkSession, "pieces")
    rows.select("doc", "text").mapInArrow(_cut(length), "doc long, start int, strings int, anchor long, piece long").write.parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder)

    distinct = pieces.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.first("strings").alias("strings"))
    shared = distinct.groupBy("anchor").agg(F.count("*").alias("pieces")).where("pieces > 1")
    whole = distinct.where("n > 1").select("anchor", "piece", F.lit(0).alias("first"), F.col("strings").alias("last"))
    texts = rows.select("doc", "text").mapInArrow(_cut(length, _filter(shared)), "anchor long, piece long, bytes binary").dropDuplicates(["anchor", "piece"])
    found = texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(length), "anchor long, piece long, first int, last int")

    spans = pieces.join(whole.union(found), ["anchor", "piece"]).select("doc", F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length - 1).alias("end")).alias("span"))
    spans = spans.groupBy("doc").agg(F.collect_set("span").alias("spans"))  # at most a few for each `length` bytes of the document
    spans.write.parquet(f"{folder}-spans")
    remove_own_folder(docs.sparkSession, folder)  # the larger part, which nothing reads from here on
    joined = rows.join(docs.sparkSession.read.parquet(f"{folder}-spans"), "doc", "left").select("id", "text", "spans")
    schema = StructType([rows.schema["id"], *StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: int, end: int>>, kept binary")])
    return joined.mapInArrow(_remove, schema).withColumnRenamed("id", id_column)


def _filter(shared: DataFrame) -> np.ndarray:
    """Bits that tell which anchors may be shared by different pieces; its size doesn't depend on the data.

    Pieces that pass it by chance are compared in vain, which changes no result.
    """
    place = F.pmod("anchor", F.lit(FILTER_BITS))
    words = shared.select(F.floor(place / 64).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(anchor, {FILTER_BITS}) % 64 AS int))").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits


def _cut(length: int, wanted: np.ndarray | None = None):
    """Cuts texts into pieces: runs of strings that have the same anchor.

    With `wanted`, gives the bytes of the pieces whose anchors pass that filter.
    """
    places = length - ANCHOR + 1  # where the anchor of a string can be

    def pieces(data: np.ndarray) -> tuple[np.ndarray, ...]:
        sums, inverse = rolling(data)
        hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(data) - ANCHOR + 1])
        # The smallest hash of each window, the first of equals: minima from both ends of blocks.
        order = np.full(-(-len(hashes) // places) * places, np.iinfo(np.uint64).max)
        order[: len(hashes)] = hashes >> np.uint64(31) << np.uint64(31) | np.arange(len(hashes), dtype=np.uint64)
        blocks = order.reshape(-1, places)
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        until = np.minimum.accumulate(blocks, axis=1).ravel()
        strings = len(data) - length + 1
        anchors = (np.minimum(after[:strings], until[places - 1 : places - 1 + strings]) & np.uint64((1 << 31) - 1)).astype(np.int64)
        start = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
        end = np.append(start[1:], strings)
        whole = mixed((sums[end + length - 1] - sums[start]) * inverse[start])
        return start.astype(np.int32), (end - start).astype(np.int32), hashes[anchors[start]].view(np.int64), whole.view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            long = np.flatnonzero(np.diff(offsets) >= length)
            if len(long):
                parts = [pieces(data[offsets[i] : offsets[i + 1]]) for i in long]
                if wanted is not None:
                    begin = np.concatenate([p[0] + offsets[i] for i, p in zip(long, parts)])
                    strings, anchor, piece = (np.concatenate(c) for c in list(zip(*parts))[1:])
                    place = anchor % FILTER_BITS
                    some = np.flatnonzero(wanted[place // 64] >> place % 64 & 1)
                    texts = [data[a : a + n + length - 1].tobytes() for a, n in zip(begin[some], strings[some])]
                    yield pa.RecordBatch.from_arrays([pa.array(anchor[some]), pa.array(piece[some]), pa.array(texts, pa.binary())], names=["anchor", "piece", "bytes"])
                    continue
                doc = np.repeat(rows.column("doc").to_numpy()[long], [len(p[0]) for p in parts])
                yield pa.RecordBatch.from_arrays([pa.array(doc), *(pa.array(np.concatenate(c)) for c in zip(*parts))], names=["doc", "start", "strings", "anchor", "piece"])

    return run


def _compare(length: int):
    """The runs of strings, within pieces, that occur in another piece or place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sorted_groups(batches, "anchor"):
            texts = rows.column("bytes").to_pylist()
            data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
            sizes = np.array([len(t) - length + 1 for t in texts])
            piece = np.repeat(np.arange(len(texts)), sizes)
            within = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            twice = repeated(data, within + (np.cumsum(sizes + length - 1) - sizes - length + 1)[piece], length)
            edge = np.ones(len(piece) + 1, bool)
            edge[1:-1] = (twice[1:] != twice[:-1]) | (piece[1:] != piece[:-1])
            first = np.flatnonzero(edge)[:-1]
            last = np.flatnonzero(edge)[1:]
            first, last = first[twice[first]], last[twice[first]]
            of = pa.array(piece[first])
            yield pa.RecordBatch.from_arrays([rows.column("anchor").take(of), rows.column("piece").take(of), pa.array(within[first].astype(np.int32)), pa.array((within[last - 1] + 1).astype(np.int32))], names=["anchor", "piece", "first", "last"])

    return run


def repeated(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at `starts` share their first `length` bytes with another one.

    `data` has eight bytes more than the last suffix needs.
    """
    words = np.ndarray(len(data) - 7, ">u8", np.ascontiguousarray(data), strides=(1,))
    twice = np.zeros(len(starts), bool)
    tied, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def split(tied: np.ndarray, group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorts each group by the keys into groups of equals and leaves out those of one."""
        order = np.lexsort((*keys[::-1], group))
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in (group, *keys)])
        alone = new[:-1] & new[1:]
        return tied[order][~alone], np.cumsum(new[:-1])[~alone]

    for depth in range(0, min(SHALLOW, length // 8 * 8), 8):  # shallow: multikey sort, eight bytes at a time
        tied, group = split(tied, group, words[starts[tied] + depth].astype(np.uint64))
    while len(tied):  # deep: one blind trie for each group, all of them level by level
        head = np.append(True, group[1:] != group[:-1])
        path = tied[head][np.cumsum(head) - 1]
        leaves, byte, on = np.full(len(tied), length), np.zeros(len(tied), np.uint64), np.arange(len(tied))
        for depth in range(min(SHALLOW, length // 8 * 8), length, 8):
            keep = np.uint64(2**64 - 1 << 8 * max(0, depth + 8 - length) & 2**64 - 1)
            own = words[starts[tied[on]] + depth].astype(np.uint64) & keep
            off = own != words[starts[path[on]] + depth].astype(np.uint64) & keep
            leaves[on[off]], byte[on[off]] = depth, own[off]
            on = on[~off]
        equal = leaves == length
        same = np.bincount(np.cumsum(head) - 1, equal)[np.cumsum(head) - 1] > 1
        twice[tied[equal & same]] = True
        tied, group = split(tied[~equal], group[~equal], leaves[~equal], byte[~equal])
    return twice


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        out = []
        for spans, start, end in zip(rows.column("spans").to_pylist(), offsets, offsets[1:]):
            text, change = data[start:end], np.zeros(end - start + 1, np.int32)
            for span in spans or ():
                change[span["start"]] += 1
                change[span["end"]] -= 1
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8))).reshape(-1, 2)
            kept = text[~gone].tobytes()
            out.append((len(text), int(gone.sum()), len(edges), hashlib.sha256(kept).hexdigest(), [{"start": a, "end": b} for a, b in edges.tolist()], kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.binary())
        yield pa.RecordBatch.from_arrays([rows.column("id"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "kept"])
