"""Language identification by compression.

Text compresses best with a dictionary of its own language. For each language a
piece of labelled text is the raw-content dictionary of a zstandard compressor;
a text gets the language whose compressor writes the fewest bytes. If the next
language comes close, the answer is marked as uncertain.

Only letters count, in lower case. Each byte is written twice: the compressor
refers to a dictionary for four bytes or more, and so finds pairs of letters,
which tells languages apart in texts of a few words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .arrow_text import add_columns, text_slices

#: Bytes compressed at once. Short blocks depend on the dictionary, not on what the text has said before.
BLOCK_BYTES = 4096
#: How often a short text is measured if languages come out alike.
TURNS = 16
#: ASCII bytes other than letters become spaces.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
NO_LANGUAGE = "und"


def learn_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang", docs_per_language: int = 200, dictionary_bytes: int = 30_000) -> dict[str, bytes]:
    """A dictionary of text for each language that labels a document.

    It is a bounded sample: at most `docs_per_language` different texts of
    labelled documents, chosen by a hash, cut at `dictionary_bytes`.
    Documents without a text or language are not used.
    """
    text, language = docs[f"`{text_column}`"], docs[f"`{language_column}`"]
    labelled = docs.select(text.alias("text"), language.alias("language"), F.xxhash64(text).alias("order")).where("length(text) > 0 AND language IS NOT NULL")
    distinct = labelled.select("language", "order").distinct()
    # Hashes are spread evenly: so many of a language's lie below this bound that about twice the wanted number is ranked.
    counts = F.broadcast(distinct.groupBy("language").count())
    low = F.col("order") / 2.0**63 <= F.least(F.lit(1.0), 4.0 * docs_per_language / F.col("count") - 1)
    first = Window.partitionBy("language").orderBy("order")
    picked = distinct.join(counts, "language").where(low).select("language", "order")
    picked = picked.withColumn("n", F.row_number().over(first)).where(F.col("n") <= docs_per_language).drop("n")
    texts = labelled.join(F.broadcast(picked), ["language", "order"]).dropDuplicates(["language", "order"])
    found: dict[str, bytes] = {}
    for row in texts.orderBy("language", "order").select("language", F.substring("text", 1, dictionary_bytes).alias("text")).toLocalIterator():
        if len(found.get(row.language, b"")) < dictionary_bytes:
            found[row.language] = (found.get(row.language, b"") + row.text.encode() + b"\n")[:dictionary_bytes]
    return found


def identify_language(docs: DataFrame, languages: dict[str, bytes], text_column: str = "text", least_margin: float = 0.005, level: int = 1, without: tuple[str, ...] = ()) -> DataFrame:
    """`docs` with `lang_pred`, `score` (0 to 1) and `lang_certain`.

    `score` is the share of bytes that the best language saves against the next
    best; below `least_margin` the answer is not certain. Whole texts count,
    block by block. A text that is null or has no letter, and every text if
    no language is given, gets "und" with score 0 and is not certain. With one
    language the score is 1. Equal sizes go to the first language by name.
    Input columns named like a result are replaced.
    """
    names = sorted(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        import zstandard as zstd

        compressors = []
        for name in names:
            known = zstd.ZstdCompressionDict(_letters(languages[name].decode("utf-8", "ignore")), dict_type=zstd.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            compressors.append(zstd.ZstdCompressor(dict_data=known, level=level, write_checksum=False, write_content_size=False, write_dict_id=False))

        def best(text: str | None) -> tuple[str, float]:
            if not text or not names or not any(map(str.isalpha, text)):
                return NO_LANGUAGE, 0.0
            data = _letters(text)
            name, score = compare([data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)])
            if score < least_margin and len(data) <= BLOCK_BYTES:
                # A few words differ by a byte or none. Turned, they are measured several times.
                name, score = compare([data[i:] + data[:i] for i in range(0, len(data), max(2, len(data) // TURNS // 2 * 2))])
            return name, score

        def compare(blocks: list[bytes]) -> tuple[str, float]:
            sizes = sorted((sum(len(c.compress(block)) for block in blocks), name) for c, name in zip(compressors, names))
            return sizes[0][1], 1 - sizes[0][0] / max(1, sizes[1][0]) if len(sizes) > 1 else 1.0

        for rows, _, _ in text_slices(batches, text_column):
            found = [best(text) for text in rows.column(text_column).to_pylist()]
            certain = [name != NO_LANGUAGE and score >= least_margin for name, score in found]
            yield rows, {"lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64()), "lang_certain": pa.array(certain, pa.bool_())}

    return add_columns(docs, "lang_pred string, score double, lang_certain boolean", run, without)


def _letters(text: str) -> bytes:
    words = b" ".join(text.lower().encode().translate(LETTERS_ONLY).split())
    return np.repeat(np.frombuffer(words, np.uint8), 2).tobytes()


def fold(key: Column, folds: int = 5) -> Column:
    """The fold of a document, by the CRC-32 of its id's text; null counts as the empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds
