"""Score texts with a small causal self-attention model over subword ids.

The model is one attention layer in NumPy. Every id is read as a symbol that has
a query, a key, a value and a direct vector; their sum over what came before
predicts the class of the next id. Counts over the corpus give the id within its
class: how often it follows what stands before it, and how often it occurs.
Symbols and classes come from such counts too. The weights start from some
passages, then every task goes through all its texts, and the mean of the tasks'
weights is taken. Long texts are cut into windows that overlap: the first ids of a
window are only context, so each id is scored once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..workspace import fresh_folder
from .arrow_text import add_columns, text_slices, utf8
from .shingles import shingles
from .subwords import PieceModel, TextEncoder

#: Ids scored by a window, and ids before them that it reads as context.
SCORED, CONTEXT = 32, 16
#: Symbols that ids are read as, classes that they are predicted in, and the length of a vector.
SYMBOLS, CLASSES, WIDTH = 2048, 128, 24
#: How far each place that a window reads is before each scored one; negative for places after it.
APART = np.arange(CONTEXT, CONTEXT + SCORED)[:, None] - np.arange(CONTEXT + SCORED)
#: The places of each symbol's vector in a table read as pairs of numbers.
CELLS = np.arange(SYMBOLS * WIDTH // 2).reshape(SYMBOLS, -1)
#: Places whose classes are predicted together; so many fit a processor's cache.
PLACES = 512
#: Weight, in occurrences, of an id's own frequency against how often it follows the id before it.
PRIOR = 10
#: So many of the most frequent ids are told apart as the id before; the others count by their class.
FOLLOWED = 256
#: The most frequent ids that tell classes apart: ids of a class follow the same ones.
TELLING = 96
#: Passages that the attention weights start from at most, and their characters. They come from anywhere
#: in the training texts; from there on, the weights learn from all of these.
PASSAGES, PASSAGE_CHARS = 10_000, 2000
#: Bytes of text per block; a block's documents share one look-up of word counts.
BLOCK_BYTES = 16_000_000
#: Bytes of text read at once; the more, the fewer words are looked up again.
SLICE_BYTES = 1 << 20


@dataclass
class AttentionModel:
    """Weights, and what each id is read as, predicted in and counted as when it stands before another.

    `squares` are the sums of squared gradients so far, which set the length of further steps.
    `within` is the log10 probability of each id within its class, after each of the latter.
    """

    weights: dict[str, np.ndarray]
    squares: dict[str, np.ndarray]
    symbol: np.ndarray
    of_class: np.ndarray
    before: np.ndarray
    within: np.ndarray | None = None

    @classmethod
    def learn(cls, ids: np.ndarray, offsets: np.ndarray, counts: np.ndarray, follows: np.ndarray, steps: int = 1500, batch: int = 64, seed: int = 11) -> AttentionModel:
        """A model for a corpus with such counts; its weights start from windows of the given id sequences.

        `follows` has how often each id follows each of the `TELLING` most frequent ones, and any other.
        """
        random = np.random.default_rng(seed)
        order = np.argsort(-counts, kind="stable")
        symbol = np.arange(len(counts)) % (SYMBOLS // 4)
        symbol[order[: SYMBOLS * 3 // 4]] = SYMBOLS // 4 + np.arange(len(order[: SYMBOLS * 3 // 4]))
        of_class = _classes(counts, follows, order)
        before = FOLLOWED + of_class
        before[order[:FOLLOWED]] = np.arange(len(order[:FOLLOWED]))
        shapes = {"query": (SYMBOLS, WIDTH), "key": (SYMBOLS, WIDTH), "value": (SYMBOLS, WIDTH), "direct": (SYMBOLS, WIDTH), "distance": (SCORED + CONTEXT,), "out": (WIDTH, CLASSES), "base": (CLASSES,)}
        weights = {k: (random.normal(0, 0.1, s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
        model = cls(weights, {k: np.full_like(w, 1e-4) for k, w in weights.items()}, symbol, of_class, before)
        windows, mask, _ = _windows(ids, offsets)
        for _ in range(steps if len(windows) else 0):
            some = random.integers(0, len(windows), batch)
            model._step(windows[some], mask[some])
        return model

    def go_through(self, ids: np.ndarray, offsets: np.ndarray, batch: int = 64) -> int:
        """Learns from every window of the sequences once, and returns their number."""
        windows, mask, _ = _windows(ids, offsets)
        order = np.random.default_rng(len(windows)).permutation(len(windows))
        for at in range(0, len(windows), batch):
            some = order[at : at + batch]
            self._step(windows[some], mask[some])
        return len(windows)

    def _step(self, windows: np.ndarray, mask: np.ndarray) -> None:
        """One step of Adagrad."""
        for k, gradient in self._gradients(windows, mask).items():
            self.squares[k] += gradient**2
            gradient *= np.float32(0.15)
            gradient /= np.sqrt(self.squares[k])
            self.weights[k] -= gradient

    def pairs(self, ids: np.ndarray) -> np.ndarray:
        """One number for each id after the first: what stands before it, and the id."""
        return self.before[ids[:-1]] * len(self.before) + ids[1:]

    def count(self, counts: np.ndarray) -> None:
        """Takes over how often the corpus has each pair."""
        table = counts.reshape(-1, len(self.before)).astype(np.float32)
        alone = table.sum(axis=0, dtype=np.float64) + 0.5
        alone = (PRIOR * alone / np.bincount(self.of_class, alone, CLASSES)[self.of_class]).astype(np.float32)
        for row in table:
            total = np.bincount(self.of_class, row, CLASSES) + PRIOR
            row[:] = np.log10((row + alone) / total[self.of_class])
        self.within = table.ravel()

    def score(self, ids: np.ndarray, offsets: np.ndarray, batch: int = 64) -> np.ndarray:
        """The log10 probability of each id sequence, without its first id."""
        within = np.append(0, self.within[self.pairs(ids)])
        within[offsets[:-1]] = 0
        return self._score_classes(ids, offsets, batch) + np.add.reduceat(within, offsets[:-1])

    def _score_classes(self, ids: np.ndarray, offsets: np.ndarray, batch: int) -> np.ndarray:
        windows, mask, owner = _windows(ids, offsets)
        found = np.zeros(len(offsets) - 1)
        for at in range(0, len(windows), batch):
            some = slice(at, at + batch)
            hidden = self._forward(self.symbol[windows[some, :-1]])[0]
            classes, logs = self.of_class[windows[some, CONTEXT + 1 :]].ravel(), np.empty(len(hidden), np.float32)
            for part, logits in self._logits(hidden):
                logs[part] = logits[classes[part], np.arange(logits.shape[1])]
                logs[part] -= np.log(np.ones(CLASSES, np.float32) @ np.exp(logits, out=logits))
            found += np.bincount(owner[some], (logs.reshape(-1, SCORED) * mask[some]).sum(axis=1), len(found))
        return found / np.log(10)

    def _forward(self, symbols: np.ndarray):
        """What the scored places hold to predict the next class; each sees itself and what came before."""
        w = self.weights
        here = symbols[:, CONTEXT:]
        query, key, value = w["query"].take(here, 0), w["key"].take(symbols, 0), w["value"].take(symbols, 0)
        query *= np.float32(WIDTH**-0.5)
        strength = query @ key.transpose(0, 2, 1)
        strength += np.where(APART < 0, np.float32(-1e9), w["distance"][np.maximum(APART, 0)])
        if strength.max() > 60:
            np.minimum(strength, 60, out=strength)
        np.exp(strength, out=strength)
        total = (strength @ np.ones(CONTEXT + SCORED, np.float32))[..., None]
        mixed = strength @ value
        mixed /= total
        return (mixed + w["direct"].take(here, 0)).reshape(-1, WIDTH), mixed, strength, total, query, key, value

    def _logits(self, hidden: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Logits of the next class, for some places at a time: a row for each class, a column for each place."""
        for at in range(0, len(hidden), PLACES):
            logits = self.weights["out"].T @ hidden[at : at + PLACES].T
            logits += self.weights["base"][:, None]
            if logits.max() > 80:  # far above what training reaches; keeps sums finite
                np.minimum(logits, 80, out=logits)
            yield slice(at, at + PLACES), logits

    def _gradients(self, ids: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
        symbols, classes = self.symbol[ids[:, :-1]], self.of_class[ids[:, CONTEXT + 1 :]].ravel()
        hidden, mixed, strength, total, query, key, value = self._forward(symbols)
        share = scored.ravel() / np.float32(max(1, scored.sum()))
        back, out, base = np.empty_like(hidden), np.zeros((WIDTH, CLASSES), np.float32), np.zeros(CLASSES, np.float32)
        for part, error in self._logits(hidden):
            np.exp(error, out=error)
            error *= share[part] / (np.ones(CLASSES, np.float32) @ error)
            error[classes[part], np.arange(error.shape[1])] -= share[part]
            back[part] = error.T @ self.weights["out"].T
            out += hidden[part].T @ error.T
            base += error @ np.ones(error.shape[1], np.float32)
        back = back.reshape(mixed.shape)
        through = back / total
        by_strength = through @ value.transpose(0, 2, 1)
        by_strength -= np.einsum("wpi,wpi->wp", through, mixed)[..., None]
        by_strength *= strength
        distance = np.bincount(np.maximum(APART, 0).ravel(), np.where(APART < 0, 0, by_strength.sum(axis=0)).ravel()).astype(np.float32)
        by_query = by_strength @ key
        by_query *= np.float32(WIDTH**-0.5)
        gradients = {"distance": distance, "out": out, "base": base}
        gradients |= _by_symbol(symbols[:, CONTEXT:], {"query": by_query, "direct": back})
        return gradients | _by_symbol(symbols, {"key": by_strength.transpose(0, 2, 1) @ query, "value": strength.transpose(0, 2, 1) @ through})


def _by_symbol(symbols: np.ndarray, values: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The sum of each symbol's values. Two numbers are added at a time, as a complex one."""
    cells, found = CELLS.take(symbols.ravel(), 0).ravel(), {}
    for k, v in values.items():
        total = np.zeros(CELLS.size, np.complex64)
        np.add.at(total, cells, v.view(np.complex64).ravel())
        found[k] = total.view(np.float32).reshape(SYMBOLS, WIDTH)
    return found


def _windows(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the sequences, which of their scored places hold an id, and whose they are.

    A window has its context, the id before the first scored one included, and
    the scored ids. Places before the text repeat its first id.
    """
    sizes = np.diff(offsets) - 1
    windows = -(-sizes // SCORED)
    owner = np.repeat(np.arange(len(sizes)), windows)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = number[:, None] * SCORED + np.arange(-CONTEXT, SCORED + 1)
    last = sizes[owner][:, None]
    return ids[np.clip(place, 0, last) + offsets[owner][:, None]], place[:, CONTEXT + 1 :] <= last, owner


def _classes(counts: np.ndarray, follows: np.ndarray, order: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Ids that follow the same frequent ids share a class; ids that the corpus lacks have one of their own."""
    of_class, used = np.zeros(len(counts), np.int64), order[: np.count_nonzero(counts)]
    if len(used) < CLASSES:
        of_class[used] = 1 + np.arange(len(used)) % (CLASSES - 1)
        return of_class
    profile = np.sqrt(follows[used] / np.maximum(1, follows[used].sum(axis=1, keepdims=True))).astype(np.float32)
    centres = profile[: CLASSES - 1].copy()
    for _ in range(rounds):
        nearest = np.argmax(profile @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        for c in np.unique(nearest):
            centres[c] = np.average(profile[nearest == c], axis=0, weights=counts[used][nearest == c])
    of_class[used] = 1 + nearest
    return of_class


class _Encoder(TextEncoder):
    """Ids of texts between the start and end ids. Words are encoded by the library, which is faster alone."""

    def __init__(self, model: PieceModel):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        super().__init__(model)
        as_is = sentencepiece_model_pb2.ModelProto.FromString(model.data)
        plain = sentencepiece_model_pb2.NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False)
        as_is.normalizer_spec.CopyFrom(plain)  # words are normalised and marked already
        self.of_words = SentencePieceProcessor(model_proto=as_is.SerializeToString())

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        return zip(words, self.of_words.encode(words, num_threads=1))

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts (and the last one ends)."""
        library = self.model.library
        ids, ends = self.encode([t or "" for t in texts])
        framed = np.full(len(ids) + 2 * len(texts), max(library.eos_id(), 0), np.int64)
        starts = ends + 2 * np.arange(len(ends))
        framed[starts[:-1]] = max(library.bos_id(), 0)
        framed[np.arange(len(ids)) + 1 + 2 * np.repeat(np.arange(len(texts)), np.diff(ends))] = ids
        return framed, starts


def score_texts(docs: DataFrame, held_out: Column, pieces: PieceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row its id, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    `score` is the model's log10 probability of the text. `base_score` is that of
    the words alone by their counts, half a count for unknown ones; its tokens
    are the words in lower case (A to Z) and one end. Both learn only from rows
    that are not held out, and from all of those. Null counts as the empty text,
    which is only an end. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[f"`{id_column}`"].alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(docs[f"`{text_column}`"], F.lit("")).alias("text"))
    training = rows.where("NOT held_out")
    of_text = F.xxhash64("id", "text").alias("of_text")
    places = training.select(of_text, F.explode(F.sequence(F.lit(0), F.floor(F.length("text") / PASSAGE_CHARS).cast("int"))).alias("place"))
    picked = places.distinct().orderBy(F.xxhash64("of_text", "place")).limit(PASSAGES)
    passage = F.substring("text", F.col("place") * PASSAGE_CHARS + 1, F.lit(PASSAGE_CHARS))
    sample = training.select(of_text, "text").join(F.broadcast(picked), "of_text").dropDuplicates(["of_text", "place"]).select(passage.alias("text"))

    folder = fresh_folder(spark, "word-counts")
    schema = StructType([StructField(f.name, f.dataType) for f in rows.select("id", "held_out").schema])
    for column, kind in {"block": "long", "words": "binary", "ids": "binary", "place": "integer", "item": "long", "n": "long"}.items():
        schema = schema.add(column, kind)
    rows.mapInArrow(_read(pieces, schema.names), schema).write.option("compression", "zstd").parquet(folder)
    read = spark.read.parquet(folder)

    learnt, size = read.where("words IS NOT NULL AND NOT held_out").select("ids"), pieces.library.vocab_size()
    counts = _tally(learnt, size, size, lambda ids, starts: ids)
    place = np.full(size, TELLING)
    place[np.argsort(-counts, kind="stable")[:TELLING]] = np.arange(min(size, TELLING))
    follows = _tally(learnt, size, size * (TELLING + 1), lambda ids, starts: _neighbours(ids[1:] * (TELLING + 1) + place[ids[:-1]], starts))
    model = AttentionModel.learn(*_Encoder(pieces)([r.text for r in sample.toLocalIterator()]), counts, follows.reshape(size, -1))
    _learn_from_all(learnt, model)
    model.count(_tally(learnt, size, (FOLLOWED + CLASSES) * size, lambda ids, starts: _neighbours(model.pairs(ids), starts)))
    same = Window.partitionBy("item")  # at most one row a block
    words = read.where("words IS NULL").select(F.col("block").alias("of_block"), "place", "n", F.sum("n").over(same).alias("total"), (F.col("block") == F.min("block").over(same)).alias("first"))
    everywhere = Observation()
    words = words.observe(everywhere, F.sum("n").alias("tokens"), F.count_if(F.col("first") & (F.col("total") > 0)).alias("distinct"))
    # A block counts its own texts again, so it is only told of words that other blocks have too.
    words.where("total > n").select("of_block", "place", "total").write.option("compression", "zstd").parquet(f"{folder}-known")
    known = spark.read.parquet(f"{folder}-known")
    ends = training.count()
    tokens, distinct = (everywhere.get.get("tokens") or 0) + ends, (everywhere.get.get("distinct") or 0) + (ends > 0)
    schema = rows.select("id", "held_out").schema.add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long").add("base_score", "double").add("score", "double")
    texts = add_columns(read.where("words IS NOT NULL").select("block", "id", "held_out", "words", "ids"), "score double", _score_ids(model), ("ids",))
    scored = texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_score_words(tokens, distinct, ends), schema)
    return scored.withColumnRenamed("id", id_column)


def _tally(texts: DataFrame, size: int, cells: int, cells_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each of so many cells occurs in all the texts; `cells_of` gets ids and where texts start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.int32)
        for ids, starts in _id_slices(batches, size):
            np.add.at(counts, cells_of(ids, starts), 1)
        used = np.flatnonzero(counts)
        for at in range(0, len(used), 1 << 16):
            some = used[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some], pa.int64())], names=["cell", "n"])

    found = texts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(cells, np.int64)
    total[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return total


def _neighbours(pairs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Of the pairs of ids in a row, those within a text."""
    return np.delete(pairs, starts[1:-1] - 1)


def _learn_from_all(texts: DataFrame, model: AttentionModel, pieces: int = 32) -> None:
    """Every task goes on from the model's weights over all its texts; their mean, by windows, replaces these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = sum(model.go_through(ids, starts) for ids, starts in _id_slices(batches, len(model.symbol)))
        if n:
            parts = np.array_split(np.concatenate([w.ravel() for w in model.weights.values()]), pieces)
            yield pa.RecordBatch.from_arrays([pa.array(range(pieces), pa.int64()), pa.array([p.tobytes() for p in parts]), pa.array([n] * pieces)], names=["piece", "weights", "n"])

    def mean(rows: pa.Table) -> pa.Table:
        n = rows.column("n").to_numpy()
        total = sum(k * np.frombuffer(w.as_py(), np.float32).astype(np.float64) for k, w in zip(n, rows.column("weights")))
        return pa.table({"piece": rows.column("piece")[:1], "weights": [(total / n.sum()).astype(np.float32).tobytes()]})

    found = texts.mapInArrow(run, "piece long, weights binary, n long").groupBy("piece").applyInArrow(mean, "piece long, weights binary").collect()
    flat, at = np.frombuffer(b"".join(r.weights for r in sorted(found, key=lambda r: r.piece)), np.float32), 0
    for k, w in model.weights.items() if found else ():
        model.weights[k] = flat[at : at + w.size].reshape(w.shape)
        at += w.size


def _id_slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    kind = _id_type(size)
    for _, data, offsets in text_slices(batches, "ids"):
        yield data.view(kind).astype(np.int64), offsets // kind.itemsize


def _read(pieces: PieceModel, names: list[str]):
    """Cuts a task's rows into blocks. Each has its distinct words and its texts.

    A text has its ids, and its words as places in the list of words. `n` is how
    often words occur in texts that are not held out.
    """

    def block(number: int, parts: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray, pa.Array]]) -> Iterator[pa.RecordBatch]:
        texts = pa.Table.from_batches([p[0] for p in parts])
        runs, trained = np.concatenate([p[2] for p in parts]), ~texts.column("held_out").to_numpy()
        words, place = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
        n = np.bincount(place, np.repeat(trained, runs), len(words)).astype(np.int64)
        texts = texts.append_column("words", _binary(place.astype(np.int32), runs))
        texts = texts.append_column("ids", pa.chunked_array([p[3] for p in parts], pa.binary()))
        of_words = pa.table({"place": np.arange(len(words), dtype=np.int32), "item": words, "n": n})
        found = pa.concat_tables([texts, of_words], promote_options="default")
        yield from found.append_column("block", pa.array(np.full(len(found), number))).select(names).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, parts, size, number = _Encoder(pieces), [], 0, TaskContext.get().partitionId() << 32
        for rows, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            hashes, runs = shingles(data, offsets, 1)
            ids, starts = encoder(rows.column("text").to_pylist())
            parts.append((rows.select(["id", "held_out"]), hashes.view(np.int64), runs, _binary(ids.astype(_id_type(pieces.library.vocab_size())), np.diff(starts))))
            size += len(data)
            if size >= BLOCK_BYTES:
                yield from block(number, parts)
                parts, size, number = [], 0, number + 1
        if parts:
            yield from block(number, parts)

    return run


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """So many values each, as bytes."""
    ends = np.append(0, np.cumsum(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _id_type(size: int) -> np.dtype:
    """The smallest type for ids below `size`."""
    return np.min_scalar_type(size)


def _score_ids(model: AttentionModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        kind = _id_type(len(model.symbol))
        for rows, data, offsets in text_slices(batches, "ids"):
            yield rows, {"score": pa.array(model.score(data.view(kind).astype(np.int64), offsets // kind.itemsize), pa.float64())}

    return run


def _score_words(tokens: int, distinct: int, ends: int):
    """Scores a block's texts by word counts: those of its own training texts, or of all blocks where `known` has them."""

    def run(rows: pa.Table, known: pa.Table) -> pa.Table:
        texts = [(*utf8(b.column("words")), ~b.column("held_out").to_numpy(zero_copy_only=False)) for b in rows.to_batches()]
        counts = np.zeros(max((w.view(np.int32).max(initial=-1) for w, _, _ in texts), default=-1) + 1, np.int64)
        for words, bounds, trained in texts:
            counts += np.bincount(words.view(np.int32)[np.repeat(trained, np.diff(bounds) // 4)], minlength=len(counts))
        counts[known.column("place").to_numpy()] = known.column("total").to_numpy()
        logs, least, out = np.log10(counts + 0.5), np.log10(tokens + 0.5 * (distinct + 1)), []
        for part, words, bounds in text_slices(rows.to_batches(), "words"):
            words, runs = words.view(np.int32), np.diff(bounds) // 4
            text = np.repeat(np.arange(len(runs)), runs)
            base = np.bincount(text, logs[words], len(runs)) + np.log10(ends + 0.5) - (runs + 1) * least
            seen = np.bincount(text, counts[words] > 0, len(runs)).astype(np.int64) + (ends > 0)
            columns = [part.column("id"), part.column("held_out"), runs + 1, seen, np.full(len(runs), tokens), base, part.column("score")]
            out.append(pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(out)

    return run
