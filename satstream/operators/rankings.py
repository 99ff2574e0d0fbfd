"""Leaderboards: top addresses per window, all-time top addresses and transactions.

Both kinds aggregate first and rank the aggregates, so a hot key (one
exchange address can be a tenth of all legs) is folded map-side before any
shuffle.  Per-window ranks are filtered against a literal so Spark plans a
partial group limit before the shuffle by window: each task forwards at most
its own top ranks per window, and no window's full address list ever lands
in one task.  The all-time lists are a global top-k (a bounded sort per
task, merged once).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import btc_total, bucket_bounds, bucket_start, duration_micros, has_window
from .transactions import processing_stamp


def top_per_window(
    legs: DataFrame,
    duration: str = "1 day",
    key: str = "address",
    n: int = 10,
    by: Sequence[str] = (),
    sort: bool = True,
) -> DataFrame:
    """``window_start, window_end, key, total, rank`` for ranks 1..n per window.

    ``total`` is the BTC sum per (window, key); a null key is one group.
    ``rank`` is the dense rank of ``total`` within the window, largest
    first, null totals last, so ties can give more than ``n`` rows.  Sorted
    newest window first, then by rank.
    """
    width = duration_micros(duration)
    timed = legs.where(has_window(F.col("timestamp"), width))
    totals = timed.groupBy(*by, bucket_start(F.col("timestamp"), width).alias("start"), key).agg(
        btc_total(F.col("value_sat")).alias("total")
    )
    out = rank_windows(totals, width, key, n, by)
    if sort:
        out = out.orderBy(*by, F.desc("window_start"), "rank", F.asc_nulls_last(key))
    return out


def rank_windows(totals: DataFrame, width_micros: int, key: str = "address", n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Ranks 1..n of each window from ``by..., start, key, total``, with ``start`` in microseconds."""
    order = Window.partitionBy(*by, "start").orderBy(F.desc_nulls_last("total"))
    ranked = totals.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= F.lit(n))
    return ranked.select(*by, *bucket_bounds(F.col("start"), width_micros), key, "total", "rank")


def top_overall(
    legs: DataFrame,
    key: str = "address",
    n: int = 10,
    as_of: dt.datetime | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """``key, total, processed_at``: the first ``n`` keys by BTC total.

    Ordered by total descending (nulls last), then by key ascending in
    code-point order with a null key last.  ``processed_at`` is one run
    time for all rows (or ``as_of``).  With ``by``, one list per ``by`` group.
    """
    totals = legs.groupBy(*by, key).agg(btc_total(F.col("value_sat")).alias("total"))
    return first_totals(totals, key, n, as_of, by)


def first_totals(
    totals: DataFrame, key: str = "address", n: int = 10, as_of: dt.datetime | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """The list of :func:`top_overall` from ``by..., key, total`` rows, one per key."""
    order = [F.desc_nulls_last("total"), F.asc_nulls_last(key)]
    if by:
        position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        top = totals.withColumn("_pos", position).where(F.col("_pos") <= F.lit(n)).drop("_pos")
    else:
        top = totals.orderBy(*order).limit(n)
    return top.select(*by, key, "total", processing_stamp(as_of).alias("processed_at"))


def top_addresses(legs: DataFrame, n: int = 10, as_of: dt.datetime | None = None) -> DataFrame:
    """All-time top ``n`` addresses of one leg side, timed or not."""
    return top_overall(legs, "address", n, as_of)


def top_transactions(
    output_legs: DataFrame, n: int = 10, as_of: dt.datetime | None = None
) -> DataFrame:
    """All-time top ``n`` transaction hashes by summed output value.

    A repeated message adds its outputs again; a null hash is one group.
    """
    return top_overall(output_legs, "hash", n, as_of)
