"""Order-insensitive comparison of Spark and DuckDB results through Arrow.

Arrow keeps timestamps as 64-bit microseconds, so far-future event times
compare exactly without going through Python datetimes.
"""

from __future__ import annotations

import pyarrow as pa


def _plain(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us")).cast(pa.int64())
    elif pa.types.is_date(column.type):
        column = column.cast(pa.int32())
    return column.to_pylist()


def _freeze(value):
    if isinstance(value, dict):
        return tuple(_freeze(v) for v in value.values())
    if isinstance(value, list):
        return tuple(_freeze(v) for v in value)
    return value


def rows(table: pa.Table, ignore: tuple[str, ...] = ()) -> list[tuple]:
    names = [n for n in table.column_names if n not in ignore]
    columns = [_plain(table[n]) for n in names]
    return sorted((tuple(_freeze(v) for v in row) for row in zip(*columns)), key=repr)


def assert_same_rows(actual: pa.Table, expected: pa.Table, ignore: tuple[str, ...] = ()) -> None:
    assert [n for n in actual.column_names if n not in ignore] == [
        n for n in expected.column_names if n not in ignore
    ]
    got, want = rows(actual, ignore), rows(expected, ignore)
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:3]
