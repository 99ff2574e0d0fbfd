"""The report kept up to date from new archive folders only.

A store keeps, for each run, the totals of the folders it counted: per hour, per
side, day and address, and per transaction hash.  A later run reads only new
folders, writes their totals beside the others and publishes what changed, with the
shares of all runs.  The list of a run's folders is written last.  A run without it
never happened: its totals are not read and its folders are counted by the next run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hourly_totals, series_from_totals, transaction_totals
from ..sources import Topics, write_topics
from ..workspace import fresh_folder, remove_own_folder
from .report import (
    ACTIVITY_HOURLY_TOPIC,
    VOLUME_HOURLY_IN_TOPIC,
    VOLUME_HOURLY_OUT_TOPIC,
    archive_transactions,
    day_totals,
    hash_totals,
    report_messages,
    results_of_totals,
)

_FOLDERS = "date date, hour int, run string"


def counted_folders(spark: SparkSession, store: str) -> DataFrame:
    """``date, hour, run`` of every archive folder that a finished run has counted."""
    try:
        return spark.read.schema(_FOLDERS).parquet(f"{store.rstrip('/')}/folders")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _FOLDERS)


def update_report(spark: SparkSession, lines: DataFrame, store: str, topics: Topics, as_of: dt.datetime | None = None) -> None:
    """Count the new folders among ``date, hour, line`` archive rows and publish what they change.

    Folders that a run has counted are left out, so repeating a run changes no total.
    Count a folder once it is complete, and give ``lines`` as the range of
    hours since the last run, so that older folders aren't read at all.

    An hour or day is published whole if a new message falls in it, however late:
    the activity series for any timed transaction, the others for a timed leg of their side.
    The three all-time lists are always published.  Messages go out before the run
    is recorded; a run that fails in between publishes them again.
    """
    store, run, work = store.rstrip("/"), uuid.uuid4().hex, fresh_folder(spark, "report-update")
    counted = counted_folders(spark, store)
    runs = [run, *(r.run for r in counted.select("run").distinct().collect())]
    same = lines["date"].eqNullSafe(counted["date"]) & lines["hour"].eqNullSafe(counted["hour"])
    try:
        archive_transactions(lines.join(counted, same, "left_anti"), keep=("date", "hour")).write.parquet(work)
        transactions = spark.read.parquet(work)
        totals = transaction_totals(transactions)
        parts = {"hourly": hourly_totals(totals, "1 hour"), "days": day_totals(transactions), "hashes": hash_totals(totals)}
        for name, part in parts.items():
            part.write.parquet(f"{store}/{name}/run={run}")
        stored = {name: spark.read.schema(part.schema.add("run", "string")).parquet(f"{store}/{name}").where(F.col("run").isin(runs)) for name, part in parts.items()}
        write_topics(report_messages(_changed(stored, run, as_of)), topics)
        transactions.select("date", "hour").distinct().coalesce(1).write.parquet(f"{store}/folders/run={run}")
    finally:
        remove_own_folder(spark, work)


def _changed(stored: dict[str, DataFrame], run: str, as_of: dt.datetime | None) -> dict[str, DataFrame]:
    """The results with the shares of all runs, windows only where ``run`` has a share."""
    hourly, days, hashes = stored["hourly"], stored["days"], stored["hashes"]
    windows = ["window_start", "window_end"]
    # What this run brought marks a window as changed.
    new = [F.coalesce(F.sum(F.when(F.col("run") == run, F.col(n))), F.lit(0)).alias(f"new_{n}") for n in ("in_n", "out_n")]
    sums = [F.sum(c).alias(c) for c in hourly.columns if c not in (*windows, "run")]
    hours = hourly.groupBy(*windows).agg(*sums, *new, F.bool_or(F.col("run") == run).alias("touched")).where("touched")
    touched = F.bool_or((F.col("run") == run) & F.col("start").isNotNull())
    changed_days = days.groupBy("side", "start").agg(touched.alias("touched")).where("touched").drop("touched")
    results = results_of_totals(hours, days.groupBy("side", "start", "address").agg(F.sum("sat").alias("sat")), hashes.groupBy("hash").agg(F.sum("sat").alias("sat")), as_of, changed_days)
    return results | {
        VOLUME_HOURLY_IN_TOPIC: series_from_totals(hours.where("new_in_n > 0"), "inputs"),
        VOLUME_HOURLY_OUT_TOPIC: series_from_totals(hours.where("new_out_n > 0"), "outputs"),
    }
