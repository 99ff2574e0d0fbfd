"""Text columns of Arrow batches as flat byte arrays, for NumPy code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text worked on at once; a longer document is a slice of its own.
SLICE_BYTES = 1 << 18


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each slice of rows with its UTF-8 bytes and the offsets of its texts (one more than rows).

    A null text has no bytes. A slice holds whole rows and at most `limit`
    bytes, unless one row alone is longer.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
            start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array, without copying the bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def add_columns(df: DataFrame, schema: str, function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, dict]]], without: tuple[str, ...] = ()) -> DataFrame:
    """`df` with the columns of `schema`, which `function` computes batch by batch.

    The function yields the rows it was given, in slices of any size, each with
    a dict of new columns. An input column named like a new one is hidden from
    the function and replaced. Columns in `without` are read but not returned.
    """
    new = StructType.fromDDL(schema)
    names = {f.name.lower() for f in new}
    df = df.select(*[df[f"`{c.replace('`', '``')}`"] for c in df.columns if c.lower() not in names])
    kept = [f for f in df.schema if f.name not in without]
    places = [i for i, c in enumerate(df.columns) if c not in without]
    schema_out = StructType([*kept, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, columns in function(batches):
            arrays = [*(rows.column(i) for i in places), *(columns[f.name] for f in new)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema_out.names)

    return df.mapInArrow(run, schema_out)
