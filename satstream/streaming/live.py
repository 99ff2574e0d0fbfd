"""Hourly series kept live over the raw topic stream.

One streaming aggregation keeps, per event-time window, the summed size and
hashed count of transactions and each side's leg count and satoshi sum.
The activity series and both volume series are read from it, so the topic
is decoded once and one small state store serves all three.

The aggregation runs in update mode without a watermark: a record arriving
hours late still updates its window, so the latest value of every window
always equals the batch series over the same records.  State holds one row
per window (a few thousand per year of hourly windows), so it stays small
without eviction.

Each micro-batch's changed windows are appended to ``<table>/batch=<id>``, as
one file, with the time of writing.  A stream with a new checkpoint reads the
topic from its start and numbers its batches anew; its rows are newer and win.
A batch replayed after a failure carries the same rows again, so the current
series, the newest row of each window (:func:`live_snapshot`), is unchanged
and nothing written earlier is ever removed.  A Kafka topic keyed by window
start, compacted, gives consumers the same view.  Between runs,
:func:`compact_live_table` writes the newest totals to a new table, where the
stream goes on with the same checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import to_btc
from ..operators import hourly_totals, series_from_totals, transaction_totals
from ..schema import RAW_TOPIC
from ..sources import Topics, read_topic_stream
from .fanout import transactions_of

SERIES = ("activity", "inputs", "outputs")

# Columns of one update row: a window and its totals.
_EXACT = T.DecimalType(38, 0)
LIVE_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("size_total", T.LongType()),
        T.StructField("hashed", T.LongType()),
        T.StructField("in_n", T.LongType()),
        T.StructField("in_sat", _EXACT),
        T.StructField("out_n", T.LongType()),
        T.StructField("out_sat", _EXACT),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("batch", T.LongType()),
    ]
)


def live_totals(records: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Per-window totals of a (streaming) frame of topic records."""
    return hourly_totals(transaction_totals(transactions_of(records)), duration)


def start_live_series(
    spark: SparkSession,
    source: Topics,
    table: str,
    checkpoint: str,
    duration: str = "1 hour",
    trigger: Mapping[str, object] | None = None,
    topic: str = RAW_TOPIC,
) -> StreamingQuery:
    """Start keeping the per-window totals of ``topic`` live in ``table``."""
    aggregated = live_totals(read_topic_stream(spark, source, topic), duration)
    root = table.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A shuffle, not a coalesce: the aggregation keeps its tasks.
        rows = batch.repartition(1).withColumn("written_at", F.current_timestamp())
        rows.write.mode("append").parquet(f"{root}/batch={batch_id}")

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def live_snapshot(spark: SparkSession, table: str, series: str) -> DataFrame:
    """One current series: each window's newest totals, oldest window first.

    Rows of one batch id are identical copies when that batch was replayed.
    A table without updates yet gives an empty series.
    """
    if series not in SERIES:
        raise ValueError(f"series must be one of {SERIES}, not {series!r}")
    return series_from_totals(_newest(spark, table), series).orderBy("window_start")


def live_hours(spark: SparkSession, table: str) -> DataFrame:
    """All current series side by side, one row per window.

    ``window_start, window_end, total_size, tx_count, volume_in, volume_out``; a
    volume (BTC) is null where no leg of its side falls in the window.
    """
    volumes = [F.when(F.col(f"{side}_n") > 0, to_btc(F.col(f"{side}_sat"))).alias(f"volume_{side}") for side in ("in", "out")]
    rows = _newest(spark, table)
    return rows.select("window_start", "window_end", F.col("size_total").alias("total_size"), F.col("hashed").alias("tx_count"), *volumes).orderBy("window_start")


def compact_live_table(spark: SparkSession, table: str, target: str) -> None:
    """Write the newest totals of each window of ``table`` to a new table ``target``.

    Run it while the stream is stopped, then start the stream with ``target``
    and its old checkpoint.  ``table`` is left as it is.
    """
    rows = _newest(spark, table).select("window_start", *[f.name for f in LIVE_TOTALS_SCHEMA.fields[1:-1]])
    rows.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/batch=-1")


def _newest(spark: SparkSession, table: str) -> DataFrame:
    try:
        updates = spark.read.schema(LIVE_TOTALS_SCHEMA).parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        updates = spark.createDataFrame([], LIVE_TOTALS_SCHEMA)
    values = [c for c in updates.columns if c not in ("window_start", "batch")]
    latest = updates.groupBy("window_start").agg(
        F.max_by(F.struct(*values), F.struct("written_at", "batch")).alias("_row")
    )
    return latest.select("window_start", *[F.col(f"_row.{c}").alias(c) for c in values])
