"""Named datasets over a folder of exported tables.

Each function takes a session and a folder holding ``feed_records``,
``feed_backlog`` and ``archive_lines`` as Parquet (the raw topic as a stream
source returns it, and the archive as an object listing read line by line)
and returns one dataset as a DataFrame.  Streaming datasets run their job
to completion (``availableNow``) against the folder transport, in a new
folder under the shared checkpoint folder, and return what it published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import operators as ops
from ..schema import HEADERS_TOPIC, INPUTS_TOPIC, OUTPUTS_TOPIC, RAW_TOPIC
from ..sources import (
    FolderTopics,
    archive_folder_lines,
    archive_listing_lines,
    published,
    scan_archive,
    topic_folder,
)
from ..streaming import (
    FANOUT_TOPICS,
    await_all,
    live_snapshot,
    run_fanout,
    start_archiver,
    start_fanout,
    start_live_series,
)
from ..workspace import fresh_folder
from .incremental import update_report
from .ledger import LEDGER, build_ledger
from .report import REPORT_TOPICS, archive_transactions, run_report

CATCH_UP = {"availableNow": True}

# Arrival hours read by the range scan: one UTC day of archive folders.
RANGE_START = dt.datetime(2025, 5, 10, 0)
RANGE_END = dt.datetime(2025, 5, 11, 0)

# Arrival hour from which the archive counts as new to a stored report.
SPLIT = dt.datetime(2025, 5, 22)

# Columns of the published rows, for reading their JSON messages back.
HEADER_COLUMNS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("hash", T.StringType()),
        T.StructField("size", T.IntegerType()),
    ]
)
INPUT_LEG_COLUMNS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("hash", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
OUTPUT_LEG_COLUMNS = T.StructType(
    INPUT_LEG_COLUMNS.fields + [T.StructField("processed_at", T.TimestampType())]
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One exported table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_topic(data_dir: str, name: str) -> str:
    """A stream-source path for one exported table file (a one-file glob)."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def feed_topics(data_dir: str, name: str = "feed_records") -> FolderTopics:
    """The raw topic served from an exported table of its records."""
    return FolderTopics(root=data_dir, paths={RAW_TOPIC: table_topic(data_dir, name)})


def feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalize_transactions(
        ops.filter_unconfirmed(ops.decode_records(table(spark, data_dir, "feed_records")))
    )


def archive_lines_of(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    return archive_listing_lines(table(spark, data_dir, "archive_lines"), start, end)


def archived_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_transactions(archive_lines_of(spark, data_dir))


def decoded_json(values: DataFrame, columns: T.StructType) -> DataFrame:
    """Rows of a published topic, parsed back from their JSON messages."""
    parsed = values.select(F.from_json("value", columns, {"timeZone": "UTC"}).alias("_row"))
    return parsed.select(*[F.col(f"_row.{f.name}").alias(f.name) for f in columns.fields])


# Topic records --------------------------------------------------------------


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid message of the raw topic, as flat envelope columns."""
    return ops.message_view(ops.decode_records(table(spark, data_dir, "feed_records")))


def filter_unconfirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages with op exactly ``utx``, as flat envelope columns."""
    return ops.message_view(
        ops.filter_unconfirmed(ops.decode_records(table(spark, data_dir, "feed_records")))
    )


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised transactions of the raw topic (narrow leg lists)."""
    return feed_transactions(spark, data_dir)


def tx_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tx_headers(feed_transactions(spark, data_dir))


def legs_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.legs_in(feed_transactions(spark, data_dir))


def legs_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.legs_out(feed_transactions(spark, data_dir))


# Archive ----------------------------------------------------------------------


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid archive lines with their arrival date and hour."""
    return ops.message_view(scan_archive(archive_lines_of(spark, data_dir)), keep=("date", "hour"))


def archive_scan_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = RANGE_START,
    end: dt.datetime = RANGE_END,
) -> DataFrame:
    """As :func:`archive_scan`, reading only the folders of ``[start, end)``."""
    lines = archive_lines_of(spark, data_dir, start, end)
    return ops.message_view(scan_archive(lines), keep=("date", "hour"))


def activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.activity(archived_transactions(spark, data_dir), "1 hour")


def fee_rates_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees and fee rates of the archived transactions per UTC hour."""
    return ops.fee_rates(archived_transactions(spark, data_dir), "1 hour")


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the jobs skip or count again, per hour of arrival on the raw topic."""
    return ops.topic_audit(table(spark, data_dir, "feed_records"))


def activity_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.activity(archived_transactions(spark, data_dir), "1 hour", "30 minutes")


def volume_hourly(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return ops.volume(ops.legs(archived_transactions(spark, data_dir), side), "1 hour")


def volume_hourly_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_hourly(spark, data_dir, "inputs")


def volume_hourly_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_hourly(spark, data_dir, "outputs")


def volume_sliding(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return ops.volume(ops.legs(archived_transactions(spark, data_dir), side), "1 hour", "30 minutes")


def volume_sliding_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_sliding(spark, data_dir, "inputs")


def volume_sliding_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_sliding(spark, data_dir, "outputs")


def top_addresses_daily_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_per_window(ops.legs(archived_transactions(spark, data_dir), "inputs"), "1 day")


def top_addresses_daily_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_per_window(ops.legs(archived_transactions(spark, data_dir), "outputs"), "1 day")


def top_addresses_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_addresses(ops.legs(archived_transactions(spark, data_dir), "inputs"))


def top_addresses_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_addresses(ops.legs(archived_transactions(spark, data_dir), "outputs"))


def top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_transactions(ops.legs(archived_transactions(spark, data_dir), "outputs"))


def batch_report(
    spark: SparkSession, data_dir: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Run the batch report over the archive and return its ``topic, value`` messages."""
    work = fresh_folder(spark, "batch_report")
    out = FolderTopics(root=f"{work}/topics")
    run_report(spark, archive_lines_of(spark, data_dir, start, end), out)
    return published(spark, out, REPORT_TOPICS)


def batch_report_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`batch_report`, over the archive folders of one day of arrival only."""
    return batch_report(spark, data_dir, RANGE_START, RANGE_END)


def report_incremental(spark: SparkSession, data_dir: str, split: dt.datetime = SPLIT) -> DataFrame:
    """Report on the folders before ``split``, then update the report from the later ones; returns the update's messages."""
    work = fresh_folder(spark, "report_incremental")
    for start, end in ((None, split), (split, None)):
        out = FolderTopics(root=f"{work}/topics-{'first' if start is None else 'update'}")
        update_report(spark, archive_lines_of(spark, data_dir, start, end), f"{work}/store", out)
    return published(spark, out, REPORT_TOPICS)


def _staged_transactions(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """The archived transactions, written once for jobs that read them several times."""
    archived_transactions(spark, data_dir).write.parquet(f"{work}/transactions")
    return spark.read.parquet(f"{work}/transactions")


def wallet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of each address's wallet and return what each wallet received, spent and kept."""
    work = fresh_folder(spark, "wallet_flows")
    ops.address_wallets(_staged_transactions(spark, data_dir, work)).write.parquet(f"{work}/addresses")
    return ops.wallet_flows(spark.read.parquet(f"{work}/addresses"))


def transaction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction of archive, topic and backlog once, with its number of copies."""
    work = fresh_folder(spark, "transaction_ledger")
    archive, *topics = (table(spark, data_dir, name) for name in ("archive_lines", "feed_records", "feed_backlog"))
    build_ledger(spark, archive, topics, work)
    return spark.read.parquet(f"{work}/{LEDGER}")


def active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and new addresses per UTC day, over archive, topic and backlog."""
    feeds = [table(spark, data_dir, name) for name in ("feed_records", "feed_backlog")]
    transactions = [ops.normalize_transactions(ops.filter_unconfirmed(ops.decode_records(feed))) for feed in feeds]
    return ops.active_addresses(archived_transactions(spark, data_dir).unionByName(transactions[0]).unionByName(transactions[1]))


def address_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address's movements with its running balance, from the ledger's transactions.

    They are written in ranges of addresses, so that a filter on one address reads a small part of the table.
    """
    statements = ops.address_statements(transaction_ledger(spark, data_dir))
    folder = fresh_folder(spark, "address_statements")
    order = ["address", "timestamp", "hash"]
    statements.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)
    return spark.read.parquet(folder)


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """When money of the largest spender could first have reached each other address."""
    transactions = _staged_transactions(spark, data_dir, fresh_folder(spark, "trace_funds"))
    return ops.trace_funds(transactions, ops.largest_spender(transactions))


# Streams ----------------------------------------------------------------------


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fan-out over the raw topic and return its ``topic, value`` messages."""
    work = fresh_folder(spark, "stream_fanout")
    out = FolderTopics(root=f"{work}/topics")
    run_fanout(spark, feed_topics(data_dir), out, f"{work}/checkpoints", CATCH_UP)
    return published(spark, out, FANOUT_TOPICS)


def stream_fanout_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fan-out's messages for compacted topics: ``topic, key, value``."""
    work = fresh_folder(spark, "stream_fanout_keyed")
    out = FolderTopics(root=f"{work}/topics")
    run_fanout(spark, feed_topics(data_dir), out, f"{work}/checkpoints", CATCH_UP, keyed=True)
    return published(spark, out, FANOUT_TOPICS, ("key", "value"))


def _fanout_topic(spark: SparkSession, data_dir: str, topic: str, columns: T.StructType) -> DataFrame:
    work = fresh_folder(spark, f"stream_{topic}")
    out = FolderTopics(root=f"{work}/topics")
    await_all(start_fanout(spark, feed_topics(data_dir), out, f"{work}/checkpoints", CATCH_UP, [topic]))
    return decoded_json(published(spark, out, [topic]), columns)


def stream_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fanout_topic(spark, data_dir, HEADERS_TOPIC, HEADER_COLUMNS)


def stream_legs_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fanout_topic(spark, data_dir, INPUTS_TOPIC, INPUT_LEG_COLUMNS)


def stream_legs_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fanout_topic(spark, data_dir, OUTPUTS_TOPIC, OUTPUT_LEG_COLUMNS)


def _archive_feed(spark: SparkSession, data_dir: str, work: str) -> str:
    root = f"{work}/archive"
    await_all([start_archiver(spark, feed_topics(data_dir), root, f"{work}/checkpoints/archive", CATCH_UP)])
    return root


def archive_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic and return the written lines as read back."""
    work = fresh_folder(spark, "archive_sink")
    root = _archive_feed(spark, data_dir, work)
    return archive_folder_lines(spark, topic_folder(root))


def topic_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic, then report from the written archive only."""
    work = fresh_folder(spark, "topic_to_report")
    root = _archive_feed(spark, data_dir, work)
    out = FolderTopics(root=f"{work}/topics")
    lines = archive_folder_lines(spark, topic_folder(root))
    run_report(spark, lines, out)
    return published(spark, out, REPORT_TOPICS)


def _live(spark: SparkSession, data_dir: str, series: str) -> DataFrame:
    work = fresh_folder(spark, f"live_{series}")
    await_all(
        [start_live_series(spark, feed_topics(data_dir), f"{work}/series", f"{work}/checkpoint", trigger=CATCH_UP)]
    )
    return live_snapshot(spark, f"{work}/series", series)


def stream_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, "activity")


def stream_volume_hourly_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, "inputs")


def stream_volume_hourly_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, "outputs")
