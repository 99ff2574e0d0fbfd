"""Event time and window helpers.

Event times arrive as epoch seconds.  Some producers send milliseconds,
which read as seconds land tens of thousands of years ahead; those are kept
as (far-future) timestamps.  Only values that a timestamp cannot hold become
null.  A time so near the end of that range that its window would reach
beyond it has no window, so one absurd message can never fail a job running
in ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A timestamp is a signed 64-bit number of microseconds.
MIN_MICROS, MAX_MICROS = -(2**63), 2**63 - 1
# Largest magnitude of epoch seconds that it holds.
MAX_EPOCH_SECONDS = MAX_MICROS // 1_000_000

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": HOUR_MICROS,
    "day": DAY_MICROS,
    "week": 7 * DAY_MICROS,
}

_PART = re.compile(r"\s*(\d+)\s*([a-z]+?)s?\s*(?=\d|$)")


def event_time(seconds: Column) -> Column:
    """Timestamp from epoch seconds; null when missing or out of range."""
    in_range = seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def has_window(ts: Column, width_micros: int) -> Column:
    """Whether the epoch-aligned bucket around ``ts`` fits a timestamp; false for a null time."""
    micros = F.unix_micros(ts)
    into = F.pmod(micros, F.lit(width_micros))
    return F.coalesce(micros.between(F.lit(MIN_MICROS) + into, F.lit(MAX_MICROS - width_micros) + into), F.lit(False))


def bucket_start(ts: Column, width_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_micros`` holding ``ts``,
    as microseconds (a compact grouping key; null for a time without a window)."""
    micros = F.unix_micros(ts)
    return F.when(has_window(ts, width_micros), micros - F.pmod(micros, F.lit(width_micros)))


def bucket_bounds(start_micros: Column, width_micros: int) -> list[Column]:
    """``window_start`` and ``window_end`` timestamps of a bucket start."""
    return [
        F.timestamp_micros(start_micros).alias("window_start"),
        F.timestamp_micros(start_micros + F.lit(width_micros)).alias("window_end"),
    ]


def duration_micros(duration: str) -> int:
    """Length of a fixed duration such as ``'1 hour'`` or ``'1 hour 30 minutes'``.

    Months and years are rejected because their length varies, as Spark's
    ``window`` rejects them.
    """
    text = duration.strip().lower()
    total, pos = 0, 0
    for match in _PART.finditer(text):
        if match.start() != pos:
            break
        amount, unit = int(match.group(1)), match.group(2)
        if unit not in _UNIT_MICROS:
            raise ValueError(f"unsupported duration unit in {duration!r}")
        total += amount * _UNIT_MICROS[unit]
        pos = match.end()
    if pos != len(text) or total <= 0:
        raise ValueError(f"cannot read duration {duration!r}")
    return total
