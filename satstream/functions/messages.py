"""Encoding result rows as topic messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Timestamps are written as ISO-8601 text in UTC whatever the session zone is.
_JSON_OPTIONS = {"timeZone": "UTC"}


def row_json(df: DataFrame) -> Column:
    """One JSON object per row; null fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTIONS)


def to_messages(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """A ``value`` column holding each row as a JSON message, without key.

    Columns named in ``keep`` stay beside the message instead of being part of it.

    Flat ``window_start``/``window_end`` pairs are published as a nested
    ``window: {start, end}`` object, the shape consumers of the series expect.
    """
    if "window_start" in df.columns and "window_end" in df.columns:
        others = [c for c in df.columns if c not in ("window_start", "window_end")]
        df = df.select(
            F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"),
            *others,
        )
    return df.select(row_json(df.drop(*keep)).alias("value"), *keep)
