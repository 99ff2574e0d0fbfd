"""The batch report: eight results over the whole archive, from one scan.

The archive is scanned and decoded once, and its unconfirmed transactions
are staged as a narrow Parquet table in the shared folder.  The staged
table cuts the lineage (a lost executor re-reads Parquet instead of
re-parsing JSON) and lets every result read only its columns: the activity
series reads timestamp, size and hash; the leg results read one leg list.
All eight results are then published by a single write, one topic per
result; each run republishes the full history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import DAY_MICROS, bucket_bounds, bucket_start, exact_sum, to_btc, to_messages
from ..operators import (
    activity,
    filter_unconfirmed,
    first_totals,
    hourly_totals,
    legs,
    normalize_transactions,
    rank_windows,
    series_from_totals,
    top_addresses,
    top_per_window,
    top_transactions,
    transaction_totals,
    volume,
)
from ..sources import Topics, scan_archive, write_topics
from ..workspace import fresh_folder, remove_own_folder, shared_root

# Topic names of the eight results, in the order they are described.
ACTIVITY_HOURLY_TOPIC = "groupTxByHour"
VOLUME_HOURLY_IN_TOPIC = "groupByHourInputs"
VOLUME_HOURLY_OUT_TOPIC = "groupByHourOutputs"
TOP_DAILY_IN_TOPIC = "topAddressInputsDay"
TOP_DAILY_OUT_TOPIC = "topAddressOutputsDay"
TOP_ALL_IN_TOPIC = "topAddresOutAll"
TOP_ALL_OUT_TOPIC = "topAddresInAll"
TOP_TX_TOPIC = "topTxValueAll"

REPORT_TOPICS = (
    ACTIVITY_HOURLY_TOPIC,
    VOLUME_HOURLY_IN_TOPIC,
    VOLUME_HOURLY_OUT_TOPIC,
    TOP_DAILY_IN_TOPIC,
    TOP_DAILY_OUT_TOPIC,
    TOP_ALL_IN_TOPIC,
    TOP_ALL_OUT_TOPIC,
    TOP_TX_TOPIC,
)


def archive_transactions(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalised unconfirmed transactions of ``date, hour, line`` archive rows; ``keep`` may name the first two."""
    return normalize_transactions(filter_unconfirmed(scan_archive(lines)), keep)


def report_results(
    transactions: DataFrame, as_of: dt.datetime | None = None, sort: bool = True
) -> dict[str, DataFrame]:
    """The eight report results keyed by topic, each from its own operator.

    Input totals and output totals are gross flows of each side; nothing
    nets one against the other.  The all-time list over inputs goes to
    ``topAddresOutAll`` (money out of an address) and the one over outputs
    to ``topAddresInAll``.  :func:`fused_results` computes the same rows
    with fewer passes; this form states each result on its own.
    """
    ins = legs(transactions, "inputs")
    outs = legs(transactions, "outputs")
    return {
        ACTIVITY_HOURLY_TOPIC: activity(transactions, "1 hour", sort=sort),
        VOLUME_HOURLY_IN_TOPIC: volume(ins, "1 hour", sort=sort),
        VOLUME_HOURLY_OUT_TOPIC: volume(outs, "1 hour", sort=sort),
        TOP_DAILY_IN_TOPIC: top_per_window(ins, "1 day", sort=sort),
        TOP_DAILY_OUT_TOPIC: top_per_window(outs, "1 day", sort=sort),
        TOP_ALL_IN_TOPIC: top_addresses(ins, as_of=as_of),
        TOP_ALL_OUT_TOPIC: top_addresses(outs, as_of=as_of),
        TOP_TX_TOPIC: top_transactions(outs, as_of=as_of),
    }


def _materialize(df: DataFrame, work: str | None, name: str, partition: str | None = None) -> DataFrame:
    """Compute ``df`` once: as Parquet under ``work``, else as a checkpoint."""
    if work is None:
        return df.checkpoint()
    path = f"{work.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def day_totals(transactions: DataFrame) -> DataFrame:
    """``side, start, address, sat``: exact amounts per leg side, UTC day and address.

    ``start`` is the day in microseconds, null for untimed legs.  Both sides are
    exploded in one pass.
    """

    def tagged(side: str):
        return F.transform(
            F.coalesce(side, F.array()), lambda leg: F.struct(F.lit(side).alias("side"), leg.alias("leg"))
        )

    both = transactions.select(
        "timestamp", F.explode(F.concat(tagged("inputs"), tagged("outputs"))).alias("_l")
    )
    return both.groupBy(
        F.col("_l.side").alias("side"),
        bucket_start(F.col("timestamp"), DAY_MICROS).alias("start"),
        F.col("_l.leg.address").alias("address"),
    ).agg(exact_sum(F.col("_l.leg.value_sat")).alias("sat"))


def hash_totals(totals: DataFrame) -> DataFrame:
    """``hash, sat``: exact output amounts per transaction hash, from per-transaction totals."""
    return totals.where(F.col("out_n") > 0).groupBy("hash").agg(F.sum("out_sat").alias("sat"))


def results_of_totals(
    hourly: DataFrame, days: DataFrame, hashes: DataFrame, as_of: dt.datetime | None = None, listed: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The eight results from hourly totals, :func:`day_totals` and :func:`hash_totals`.

    With ``listed`` (side, start), only those days have daily lists.
    """
    timed = days.where("start IS NOT NULL")
    if listed is not None:
        timed = timed.join(listed, ["side", "start"], "left_semi")
    daily = rank_windows(timed.withColumn("total", to_btc(F.col("sat"))), DAY_MICROS, by=("side",))
    overall = days.groupBy("side", "address").agg(to_btc(F.sum("sat")).alias("total"))
    first = first_totals(overall, as_of=as_of, by=("side",))

    def of_side(df: DataFrame, side: str) -> DataFrame:
        return df.where(F.col("side") == side).drop("side")

    return {
        ACTIVITY_HOURLY_TOPIC: series_from_totals(hourly, "activity"),
        VOLUME_HOURLY_IN_TOPIC: series_from_totals(hourly, "inputs"),
        VOLUME_HOURLY_OUT_TOPIC: series_from_totals(hourly, "outputs"),
        TOP_DAILY_IN_TOPIC: of_side(daily, "inputs"),
        TOP_DAILY_OUT_TOPIC: of_side(daily, "outputs"),
        TOP_ALL_IN_TOPIC: of_side(first, "inputs"),
        TOP_ALL_OUT_TOPIC: of_side(first, "outputs"),
        TOP_TX_TOPIC: first_totals(hashes.select("hash", to_btc(F.col("sat")).alias("total")), "hash", as_of=as_of),
    }


def fused_results(
    transactions: DataFrame, as_of: dt.datetime | None = None, work: str | None = None
) -> dict[str, DataFrame]:
    """The eight results of :func:`report_results`, with shared passes.

    The two shared aggregates are computed once and written before the
    results are derived from them: as Parquet under ``work`` (the
    ``(side, day, address)`` totals partitioned by side, so each result
    reads only its side, compressed) or, without ``work``, as checkpoints
    in the shared checkpoint folder.  Left to the optimizer, each topic's
    filter would be pushed below the aggregates and every topic would
    recompute its own; the written copies also survive the loss of an
    executor.

    * The three hourly series come from one aggregation of per-transaction
      totals, so no leg is exploded for them; a side's series keeps the
      windows that hold at least one of its legs.
    * Both leg sides are exploded once into ``(side, day, address)`` totals.
      They feed the daily leaderboards (timed days, limited per task before
      the shuffle) and the all-time lists (summed again per side and address).
    * The transaction list sums per-transaction output totals by hash.
    """
    shared_root(transactions.sparkSession)
    totals = transaction_totals(transactions)
    hourly = _materialize(hourly_totals(totals, "1 hour"), work, "hourly")
    days = _materialize(day_totals(transactions), work, "day_totals", partition="side")
    return results_of_totals(hourly, days, hash_totals(totals), as_of)


def _places(result: DataFrame) -> list[Column]:
    """Sort keys of a result: series by window, daily lists by newest day and rank, others by total."""
    key = next((F.col(c) for c in ("address", "hash") if c in result.columns), F.lit(None).cast("string"))
    if "rank" in result.columns:
        return [-F.unix_micros("window_start"), F.col("rank").cast("double"), key]
    if "window_start" in result.columns:
        return [F.unix_micros("window_start"), F.lit(0.0), key]
    return [F.lit(0).cast("long"), -F.col("total").cast("double"), key]


def report_messages(results: dict[str, DataFrame]) -> DataFrame:
    """``topic, value`` rows of the results, one JSON message per row, each topic in its result's order."""
    frames = []
    for topic, result in results.items():
        places = {f"_place{i}": place for i, place in enumerate(_places(result))}
        frames.append(to_messages(result.withColumns(places), keep=tuple(places)).withColumn("topic", F.lit(topic)))
    order = ["topic", *[F.asc_nulls_last(place) for place in places]]
    return reduce(DataFrame.unionByName, frames).orderBy(*order).select("topic", "value")


def run_report(
    spark: SparkSession,
    lines: DataFrame,
    topics: Topics,
    staging: str | None = None,
    as_of: dt.datetime | None = None,
) -> None:
    """Scan ``date, hour, line`` archive rows once and publish the eight topics.

    The narrow transaction table and the shared aggregates are written to
    ``staging`` (a folder that must not exist yet, kept afterwards) or, by
    default, to a new folder under the shared checkpoint folder that is
    removed once the topics are published.
    """
    own = staging is None
    folder = (fresh_folder(spark, "report-staging") if own else staging).rstrip("/")
    try:
        archive_transactions(lines).write.mode("errorifexists").parquet(f"{folder}/transactions")
        staged = spark.read.parquet(f"{folder}/transactions")
        write_topics(report_messages(fused_results(staged, as_of, work=folder)), topics)
    finally:
        if own:
            remove_own_folder(spark, folder)
