"""Event-time series: activity (size and count) and volume (BTC) per window.

Windows are ``[start, start + duration)`` aligned to the Unix epoch, so an
hour or a day is a UTC hour or day in any session time zone.  Rows without
an event time are left out and empty windows give no row.

Sliding windows are computed with panes: rows are first summed into
tumbling panes of ``gcd(duration, slide)``, and each pane total is then
added to every window that contains it.  The raw rows are aggregated once,
map-side, whatever the overlap; only the small pane totals are repeated,
instead of copying every row ``duration / slide`` times before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import MAX_MICROS, MIN_MICROS, bucket_bounds, bucket_start, duration_micros, exact_sum, has_window, to_btc

_PANE, _START = "_pane_start", "_window_start"


def windowed(
    df: DataFrame,
    duration: str,
    slide: str | None,
    partial: Mapping[str, Column],
    merge: Mapping[str, Column],
    by: Sequence[str] = (),
    time_col: str = "timestamp",
) -> DataFrame:
    """Aggregate ``df`` per event-time window (and ``by`` keys).

    ``partial`` maps output names to aggregates over rows; ``merge`` maps
    the same names to aggregates that combine pane results (sums or other
    decomposable folds of the column of that name).
    Returns ``by..., window_start, window_end`` and the aggregate columns.
    """
    width = duration_micros(duration)
    step = width if slide is None else duration_micros(slide)
    if step > width:
        raise ValueError(f"slide {slide!r} is longer than the window {duration!r}")
    names = list(partial)
    partial_aggs = [agg.alias(name) for name, agg in partial.items()]
    merge_aggs = [merge[name].alias(name) for name in names]

    if step == width:
        timed = df.where(has_window(F.col(time_col), width))
        out = timed.groupBy(*by, bucket_start(F.col(time_col), width).alias(_START)).agg(*partial_aggs)
        return out.select(*by, *bucket_bounds(F.col(_START), width), *names)

    pane = math.gcd(width, step)
    timed = df.where(has_window(F.col(time_col), pane))
    panes = timed.groupBy(*by, bucket_start(F.col(time_col), pane).alias(_PANE)).agg(*partial_aggs)
    starts = F.explode(_starts(F.col(_PANE), pane, width, step)).alias(_START)
    out = panes.select(*by, starts, *names).groupBy(*by, _START).agg(*merge_aggs)
    return out.select(*by, *bucket_bounds(F.col(_START), width), *names)


def _starts(pane_start: Column, pane: int, width: int, step: int) -> Column:
    """Starts of the windows that hold a pane and fit a timestamp."""
    lowest, highest = -(-MIN_MICROS // step * step), (MAX_MICROS - width) // step * step
    earliest = pane_start + F.lit(pane - width)
    earliest = earliest + F.pmod(F.lit(step) - F.pmod(earliest, F.lit(step)), F.lit(step))
    first = F.when(pane_start >= F.lit(lowest + width), earliest).otherwise(F.lit(lowest))
    last = F.least(pane_start - F.pmod(pane_start, F.lit(step)), F.lit(highest))
    return F.when(pane_start >= F.lit(lowest), F.when(first <= last, F.sequence(first, last, F.lit(step))))


def activity(
    transactions: DataFrame,
    duration: str = "1 hour",
    slide: str | None = None,
    by: Sequence[str] = (),
    sort: bool = True,
) -> DataFrame:
    """``window_start, window_end, total, count`` per window.

    ``total`` sums transaction sizes (null when all are null) and ``count``
    counts transactions with a hash; repeated messages count each time.
    """
    out = windowed(
        transactions,
        duration,
        slide,
        partial={"total": F.sum("size"), "count": F.count("hash")},
        merge={"total": F.sum("total"), "count": F.sum("count")},
        by=by,
    )
    return out.orderBy(*by, "window_start") if sort else out


def volume(
    legs: DataFrame,
    duration: str = "1 hour",
    slide: str | None = None,
    by: Sequence[str] = (),
    sort: bool = True,
) -> DataFrame:
    """``window_start, window_end, total`` with ``total`` in BTC per window.

    The exact satoshi sum is divided once; null amounts are ignored and the
    total is null when every amount in the window is null.
    """
    out = windowed(
        legs,
        duration,
        slide,
        partial={"sat": exact_sum(F.col("value_sat"))},
        merge={"sat": F.sum("sat")},
        by=by,
    )
    out = out.select(*by, "window_start", "window_end", to_btc(F.col("sat")).alias("total"))
    return out.orderBy(*by, "window_start") if sort else out


def hourly_totals(totals: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Per window: summed size, hashed count, and each side's leg count and sum.

    ``totals`` are per-transaction totals (:func:`transaction_totals`).  One
    aggregation serves the activity series and both volume series; no leg
    is exploded.  Works on streaming frames.
    """
    width = duration_micros(duration)
    out = totals.where(has_window(F.col("timestamp"), width)).groupBy(
        bucket_start(F.col("timestamp"), width).alias(_START)
    ).agg(
        F.sum("size").alias("size_total"),
        F.count("hash").alias("hashed"),
        F.sum("in_n").alias("in_n"),
        F.sum("in_sat").alias("in_sat"),
        F.sum("out_n").alias("out_n"),
        F.sum("out_sat").alias("out_sat"),
    )
    return out.select(
        *bucket_bounds(F.col(_START), width),
        "size_total", "hashed", "in_n", "in_sat", "out_n", "out_sat",
    )


def series_from_totals(windows: DataFrame, series: str) -> DataFrame:
    """One series from :func:`hourly_totals` rows.

    ``activity`` gives ``total`` (size) and ``count``; ``inputs`` and
    ``outputs`` give the BTC ``total`` of windows holding legs of that side.
    """
    bounds = ["window_start", "window_end"]
    if series == "activity":
        return windows.select(*bounds, F.col("size_total").alias("total"), F.col("hashed").alias("count"))
    if series == "inputs":
        return windows.where(F.col("in_n") > 0).select(*bounds, to_btc(F.col("in_sat")).alias("total"))
    if series == "outputs":
        return windows.where(F.col("out_n") > 0).select(*bounds, to_btc(F.col("out_sat")).alias("total"))
    raise ValueError(f"unknown series {series!r}")
