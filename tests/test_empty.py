"""No messages: every result is empty and keeps its schema."""

import tempfile

from satstream import operators as ops
from satstream.plans import REPORT_TOPICS, run_report
from satstream.sources import FolderTopics, archive_folder_lines, archive_listing_lines, published, topic_folder
from satstream.streaming import FANOUT_TOPICS, run_fanout, start_archiver

from .records import records


def _empty_topic(spark, root):
    topics = FolderTopics(root)
    records(spark, []).write.parquet(topics.path("transactions-raw"))
    return topics


def test_empty_report(spark):
    work = tempfile.mkdtemp(prefix="empty-report-")
    listing = spark.createDataFrame([], "object_key string, line_no int, line string")
    out = FolderTopics(f"{work}/out")
    run_report(spark, archive_listing_lines(listing), out)
    got = published(spark, out, REPORT_TOPICS)
    assert got.columns == ["topic", "value"] and got.count() == 0


def test_empty_fanout_and_archive(spark):
    work = tempfile.mkdtemp(prefix="empty-stream-")
    topics = _empty_topic(spark, f"{work}/in")
    out = FolderTopics(f"{work}/out")
    run_fanout(spark, topics, out, f"{work}/ck", {"availableNow": True})
    assert published(spark, out, FANOUT_TOPICS).count() == 0
    query = start_archiver(spark, topics, f"{work}/archive", f"{work}/ck-archive", {"availableNow": True})
    query.awaitTermination()
    lines = archive_folder_lines(spark, topic_folder(f"{work}/archive"))
    assert lines.columns == ["date", "hour", "line"] and lines.count() == 0


def test_empty_operators_keep_schemas(spark):
    tx = ops.normalize_transactions(ops.filter_unconfirmed(ops.decode_records(records(spark, []))))
    assert ops.activity(tx).columns == ["window_start", "window_end", "total", "count"]
    assert ops.top_per_window(ops.legs(tx, "inputs")).count() == 0
    assert ops.top_transactions(ops.legs(tx, "outputs")).columns == ["hash", "total", "processed_at"]


def test_empty_live_series(spark):
    from satstream.streaming import live_snapshot, start_live_series

    work = tempfile.mkdtemp(prefix="empty-live-")
    topics = _empty_topic(spark, f"{work}/in")
    start_live_series(spark, topics, f"{work}/series", f"{work}/ck", trigger={"availableNow": True}).awaitTermination()
    for series, columns in (("activity", 4), ("inputs", 3), ("outputs", 3)):
        got = live_snapshot(spark, f"{work}/series", series)
        assert got.count() == 0 and len(got.columns) == columns
