"""Encode text into SentencePiece ids and decode ids into text.

Text is cut into marked words, each with the marks ("▁") of the spaces before
it; no piece reaches across such a cut. Each slice of text has its distinct
words sorted, which is a depth-first walk of their trie: a word keeps the
forward states that it shares with the word before it and goes on from there.

The state at a position of a word is the best last piece there. For a unigram
model that is the piece of the best-scoring path (Viterbi). For a merge (BPE)
model, the encoding of a word holds the encodings of its beginnings: the last
piece at a position is the one that stays apart from the piece before it when
the two are merged alone. Both give exactly the ids of the SentencePiece library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrow_text import add_columns, text_slices, utf8

MARK = "▁"
#: Words that a task remembers, and piece pairs that a worker process does; beyond it, they start afresh.
REMEMBERED = 500_000
#: Bytes of text whose distinct words are sorted together: the more, the longer the beginnings they share.
SLICE_BYTES = 4 << 20


class PieceModel:
    """The pieces and scores of a SentencePiece model, from the bytes of its file."""

    def __init__(self, data: bytes):
        self.data = data

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """The model at `path`, by default `piece_bpe_32k.model` in the folder TOKENIZER_DIR."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
            return cls(file.read())

    def __reduce__(self):
        return PieceModel, (self.data,)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, PieceModel) and self.data == other.data

    def __hash__(self) -> int:
        return hash(self.data)

    @cached_property
    def library(self):
        """The library's own processor; used to normalise text."""
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.data)

    @cached_property
    def merges(self) -> bool:
        """Whether pieces are merged by score (BPE) rather than chosen by total score (unigram)."""
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.data)
        if proto.trainer_spec.model_type not in (1, 2):
            raise ValueError("only unigram and BPE models are supported")
        return proto.trainer_spec.model_type == 2

    @cached_property
    def scores(self) -> dict[str, float]:
        sp = self.library
        special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)
        found = {sp.id_to_piece(i): sp.get_score(i) for i in range(sp.vocab_size()) if not special(i)}
        if any(MARK in piece.lstrip(MARK) for piece in found):
            raise ValueError("the model has pieces that reach across words")
        return found

    @cached_property
    def ids(self) -> dict[str, int]:
        return {piece: self.library.piece_to_id(piece) for piece in self.scores}

    @cached_property
    def byte_ids(self) -> list[int]:
        """The ids that spell unknown characters byte by byte; empty if the model has none."""
        ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return ids if all(map(self.library.is_byte, ids)) else []

    @cached_property
    def contents(self) -> list[bytes]:
        """The text of each id, in UTF-8."""
        sp, texts = self.library, []
        for i in range(sp.vocab_size()):
            piece = sp.id_to_piece(i)
            texts.append(bytes([int(piece[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i) else " ⁇ ".encode() if sp.is_unknown(i) else piece.replace(MARK, " ").encode())
        return texts


class WordEncoder:
    """Encodes marked words, sharing the forward states of common beginnings."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.longest = max(map(len, model.scores))
        self.apart: dict[int, bool] = {}
        self.unknown = min(model.scores.values()) - 10
        line = "" if any("\n" in piece for piece in model.scores) else "\n"
        self.words = re.compile(f"{MARK}*[^{MARK}{line}]+|{MARK}+" + "|\n" * bool(line))

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each of the distinct words with its ids, in the order of the trie."""
        extend = self._merged if self.model.merges else self._scored
        get, before = self.model.ids.get, ""
        # Per position of the word: where its last piece starts, and the state there.
        starts, states = [0], [None if self.model.merges else 0.0]
        for word in sorted(words):
            shared = 0
            for one, other in zip(before, word):
                if one != other:
                    break
                shared += 1
            del starts[shared + 1 :], states[shared + 1 :]
            extend(word, starts, states)
            pieces, end = [], len(word)
            while end:
                start = starts[end]
                pieces.append(word[start:end])
                end = start
            pieces.reverse()
            ids = [get(piece) for piece in pieces]
            yield word, list(self._with_unknown(pieces)) if None in ids else ids
            before = word

    def _scored(self, word: str, starts: list[int], states: list[float]) -> None:
        """Adds the best-scoring path to each further position."""
        scores = self.model.scores
        for end in range(len(starts), len(word) + 1):
            first, best = end - 1, states[end - 1] + scores.get(word[end - 1], self.unknown)
            for start in range(max(0, end - self.longest), end - 1):
                score = scores.get(word[start:end])
                if score is not None and score + states[start] > best:
                    first, best = start, score + states[start]
            starts.append(first)
            states.append(best)

    def _merged(self, word: str, starts: list[int], states: list[int | None]) -> None:
        """Adds the last piece at each further position; its state is its id, or a negative number for an unknown character."""
        get, apart, longest = self.model.ids.get, self.apart, self.longest
        for end in range(len(starts), len(word) + 1):
            for start in range(end - 1, max(-1, end - 1 - longest), -1):
                piece = get(word[start:end])
                if piece is None:
                    if start < end - 1:
                        continue
                    piece = -1 - ord(word[start])
                left = states[start]
                pair = piece if left is None else (left + (1 << 22) << 24) + piece
                stays = apart.get(pair)
                if stays is None:
                    if len(apart) > REMEMBERED:
                        apart.clear()
                    two = word[starts[start] : start], word[start:end]
                    stays = apart[pair] = self._merge(two[0] + two[1]) == [p for p in two if p]
                if stays:
                    starts.append(start)
                    states.append(piece)
                    break
            else:
                raise ValueError(f"the model's merges give no encoding of {word[:end]!r}")

    def _merge(self, text: str) -> list[str]:
        """Joins the neighbours with the best joint score, the first of equals, until none are left."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.model.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            at = int(np.argmax(joined)) if len(joined) > 8 else joined.index(max(joined))
            if joined[at] == -np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _with_unknown(self, pieces: list[str]) -> Iterator[int]:
        after_unknown = False
        for piece in pieces:
            known = self.model.ids.get(piece)
            if known is not None:
                yield known
            elif self.model.byte_ids:
                yield from (self.model.byte_ids[b] for b in piece.encode())
            elif not after_unknown:
                yield self.model.library.unk_id()
            after_unknown = known is None


class TextEncoder:
    """Ids of whole texts. Each distinct word is encoded once and its ids are kept in flat arrays."""

    def __init__(self, model: PieceModel):
        self.model, self.encoder = model, _word_encoder(model)
        self.lines = not any("\n" in piece for piece in model.scores)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (and the last one's end)."""
        words, first = self.split(pa.array(self.model.library.normalize(texts), pa.large_string()))
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.places]
        if len(self.places) + len(new) > REMEMBERED:
            self._forget()
            new = distinct
        for word, ids in self.encode_words(new):
            self.places[word] = len(self.places)
            self.ids.extend(ids)
            self.ends.append(len(self.ids))
        at = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        ends = np.frombuffer(self.ends, np.int64)
        starts, sizes = (x[at][coded.indices.to_numpy()] if len(at) else at for x in (ends[:-1], np.diff(ends)))
        until = np.append(0, np.cumsum(sizes))
        ids = np.frombuffer(self.ids, np.int32)[np.repeat(starts - until[:-1], sizes) + np.arange(until[-1])] if until[-1] else np.zeros(0, np.int32)
        del ends  # or the array could not grow
        return ids, until[first]

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        return self.encoder.encode(words)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All marked words in a row, and the number of words before each text (and all of them)."""
        data, offsets = utf8(texts)
        mark = np.zeros(len(data) + 3, bool)
        mark[3:-2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)  # three bytes to the right
        after_mark, mark = mark[: len(data)], mark[3:]
        line = (data == 10) & self.lines
        leads = np.zeros(len(data) + 1, bool)  # the first bytes of texts, and the end
        leads[offsets] = True
        after_line = np.append(False, line[:-1])[: len(data)]
        # A word starts with the first of its marks, with a line end, or with whatever follows one.
        start = leads[:-1] | line | after_line | mark & ~after_mark
        starts = np.append(np.flatnonzero(start), len(data))
        buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
        return pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers), np.searchsorted(starts, offsets)


@lru_cache(1)
def _word_encoder(model: PieceModel) -> WordEncoder:
    """The encoder of a worker process, which keeps its piece pairs from task to task.

    Words take far more memory. They go with their task, as idle workers would hold them beside the busy ones.
    """
    return WordEncoder(model)


def encode(docs: DataFrame, model: PieceModel, text_column: str = "text", ids_column: str = "token_ids", without: tuple[str, ...] = ()) -> DataFrame:
    """`docs` with the SentencePiece ids of the text, as array<int>.

    Null gives null, an empty text an empty array. An input column named like
    the new one is replaced; columns in `without` are read but not returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        encoder = TextEncoder(model)
        for rows, _, _ in text_slices(batches, text_column, SLICE_BYTES):
            texts = rows.column(text_column)
            ids, ends = encoder.encode(texts.fill_null("").to_pylist())
            yield rows, {ids_column: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids), mask=texts.is_null())}

    return add_columns(docs, f"`{ids_column}` array<int>", run, without)


def decode(docs: DataFrame, model: PieceModel, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """`docs` with the text that SentencePiece ids spell.

    The text of `encode` comes back exactly, except that the mark itself
    (U+2581) reads as a space. Null gives null; bytes that are no UTF-8 give U+FFFD.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        # A text's first piece has no space in front; such pieces follow the others.
        contents = pa.array([*model.contents, *(c.removeprefix(b" ") for c in model.contents)], pa.large_binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                lists = rows.column(ids_column)
                ids, sizes = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().fill_null(0).to_numpy()
                ends = np.append(0, np.cumsum(sizes))
                ids = ids.astype(np.int64)
                ids[ends[:-1][sizes > 0]] += len(model.contents)
                data, offsets = utf8(contents.take(pa.array(ids)))
                spelled = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets[ends]), pa.py_buffer(np.ascontiguousarray(data))])
                texts = [text.decode("utf-8", "replace") if known else None for text, known in zip(spelled.to_pylist(), lists.is_valid().to_pylist())]
                yield rows, {text_column: pa.array(texts, pa.string())}

    return add_columns(docs, f"`{text_column}` string", run)
