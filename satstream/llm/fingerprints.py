"""Document fingerprints that stay alike when a text is edited.

Byte triplets are hashed into buckets and counted. The digest says for each
bucket in which quartile of the counts it lies (two bits), after the length of
the text on a logarithmic scale. Two digests are compared by how far their
quartiles and lengths lie apart, up to the distance that unrelated texts have.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow_text import add_columns, text_slices

BUCKETS = 256
#: Places of a triplet's bytes. Bytes apart vary more than neighbours, whose
#: counts say more about the language than about the document.
STEPS = (0, 4, 9)
#: One random table for each byte of a triplet; its bucket is the XOR of three entries.
TABLES = np.random.default_rng(20240229).permuted(np.tile(np.arange(256, dtype=np.uint8), (3, 1)), axis=1)
#: Mean distance of two independent quartiles; as far apart counts as unlike.
UNRELATED = 1.25


def digest(text: bytes) -> str:
    """The hexadecimal digest of a text; triplets at its end are filled with zeros."""
    if not text:
        return "0" * (2 + BUCKETS // 2)
    data = np.frombuffer(text + bytes(STEPS[2]), np.uint8)
    size = len(text)
    hashed = TABLES[0][data[:size]] ^ TABLES[1][data[STEPS[1] : STEPS[1] + size]] ^ TABLES[2][data[STEPS[2] : STEPS[2] + size]]
    counts = np.bincount(hashed, minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > limits).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = quartiles[:, 0] << 6 | quartiles[:, 1] << 4 | quartiles[:, 2] << 2 | quartiles[:, 3]
    return f"{min(255, round(8 * np.log2(1 + size))):02x}" + packed.tobytes().hex()


def add_fingerprints(docs: DataFrame, columns: Mapping[str, str], without: tuple[str, ...] = ()) -> DataFrame:
    """`docs` with a fingerprint for each text column: {text column: new column}.

    Equal texts have equal fingerprints, whatever the row. Null counts as
    empty; the empty text has the fingerprint of zeros. Input columns named like
    a new one are replaced; columns in `without` are read but not returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        first = next(iter(columns))
        for rows, _, _ in text_slices(batches, first):
            yield rows, {new: pa.array([digest((text or "").encode()) for text in rows.column(old).to_pylist()], pa.string()) for old, new in columns.items()}

    return add_columns(docs, ", ".join(f"`{new}` string" for new in columns.values()), run, without)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are: 1 for equal ones, 0 for unrelated ones; null if either is null."""
    return F.pandas_udf(_likeness, "double")(one, other)


def _likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    both = one.notna() & other.notna()
    out = pd.Series(np.nan, index=one.index).astype(object).where(both, None)
    if both.any():
        a, b = (np.frombuffer(bytes.fromhex("".join(x[both])), np.uint8).reshape(-1, 1 + BUCKETS // 4) for x in (one, other))
        apart = sum(np.abs((a[:, 1:] >> s & 3).astype(np.int16) - (b[:, 1:] >> s & 3)).sum(axis=1) for s in (0, 2, 4, 6))
        longer = np.abs(a[:, 0].astype(np.int16) - b[:, 0])
        out[both] = 1 - np.minimum(1, (apart + longer) / (UNRELATED * BUCKETS))
    return out.astype("float64")
