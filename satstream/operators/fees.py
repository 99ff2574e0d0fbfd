"""Fees of unconfirmed transactions per window: what a transaction pays to be confirmed soon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bucket_bounds, bucket_start, duration_micros, has_window, to_btc
from .transactions import _side_totals

#: Percentages of a window's rates that its low, middle and high rate cover.
PERCENTS = (10, 50, 90)


def fee_rates(transactions: DataFrame, duration: str = "1 hour") -> DataFrame:
    """``window_start, window_end, priced, unpriced, fees, rate_p10, rate_p50, rate_p90``.

    A fee is what the inputs hold more than the outputs; its rate is satoshis
    per byte.  A transaction is unpriced if a side is empty, an amount is
    missing, its size is not positive or the outputs exceed the inputs.
    ``fees`` is in BTC.  Each rate is the smallest one of the window that so
    many percent do not exceed.  Equal rates are counted before they are
    ranked, so a window ranks its distinct rates, not its transactions.
    """
    width = duration_micros(duration)
    (in_n, in_sat), (out_n, out_sat) = _side_totals("inputs"), _side_totals("outputs")
    known = [F.forall(side, lambda leg: leg["value_sat"].isNotNull()) for side in ("inputs", "outputs")]
    rows = transactions.where(has_window(F.col("timestamp"), width)).select(
        bucket_start(F.col("timestamp"), width).alias("_w"),
        "size",
        ((in_n > 0) & (out_n > 0) & known[0] & known[1] & (F.col("size") > 0)).alias("complete"),
        (in_sat - out_sat).cast("decimal(38,0)").alias("fee"),
    )
    fee = F.when(F.col("complete") & (F.col("fee") >= 0), F.col("fee"))
    rates = (
        rows.select("_w", "size", fee.alias("fee"))
        .groupBy("_w", (F.col("fee").cast("double") / F.col("size")).alias("rate"))
        .agg(F.count("fee").alias("n"), F.count("*").alias("all"), F.sum("fee").alias("fees"))
    )
    window = Window.partitionBy("_w")
    ranked = rates.withColumn("until", F.sum("n").over(window.orderBy(F.asc_nulls_first("rate")))).withColumn(
        "priced", F.sum("n").over(window)
    )
    reached = [
        F.min(F.when(F.col("until") * 100 >= F.col("priced") * p, F.col("rate"))).alias(f"rate_p{p}") for p in PERCENTS
    ]
    totals = ranked.groupBy("_w").agg(
        F.sum("n").alias("priced"), F.sum(F.col("all") - F.col("n")).alias("unpriced"), to_btc(F.sum("fees")).alias("fees"), *reached
    )
    columns = [c for c in totals.columns if c != "_w"]
    return totals.select(*bucket_bounds(F.col("_w"), width), *columns).orderBy("window_start")
