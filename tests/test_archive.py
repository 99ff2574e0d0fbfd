"""The hourly archive: writing by record time, reading back, range scans."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from satstream import operators as ops
from satstream.sources import (
    FolderTopics,
    archive_folder_lines,
    archive_listing_lines,
    scan_archive,
    topic_folder,
)
from satstream.streaming import archive_rows, start_archiver

from .records import record_rows, records, utc

CATCH_UP = {"availableNow": True}


def _topic(spark, root, messages, **kwargs):
    topics = FolderTopics(root=root)
    spark.createDataFrame(record_rows(messages, **kwargs), records(spark, []).schema).write.mode(
        "append"
    ).parquet(topics.path("transactions-raw"))
    return topics


def _archive(spark, topics, work, **kwargs):
    query = start_archiver(spark, topics, f"{work}/archive", f"{work}/checkpoint", CATCH_UP, **kwargs)
    query.awaitTermination()
    assert query.exception() is None
    return topic_folder(f"{work}/archive")


def test_rows_use_record_time_in_utc(spark):
    # A made-up message, stamped one second into the next hour.
    msgs = ['{"op":"utx","x":{"time":1609462799}}']
    rows = archive_rows(records(spark, msgs, start=utc(2021, 1, 1, 1, 0, 5))).collect()
    assert [(r.date, r.hour) for r in rows] == [("2021-01-01", "01")]


def test_line_breaks_become_spaces_and_null_values_are_skipped(spark):
    # Made-up values: one pretty-printed, one null, one broken on purpose.
    msgs = ['{"op":"utx",\r\n"x":{}}', None, "not json\nat all"]
    rows = archive_rows(records(spark, msgs)).collect()
    assert [r.line for r in rows] == ['{"op":"utx",  "x":{}}', "not json at all"]


def test_late_record_is_archived_by_arrival_and_reported_by_event_time(spark):
    work = tempfile.mkdtemp(prefix="archive-late-")
    msgs = ['{"op":"utx","x":{"hash":"late","time":1609462799,"size":10}}']
    topics = _topic(spark, f"{work}/topics", msgs, start=utc(2021, 1, 1, 1, 0, 5))
    folder = _archive(spark, topics, work)
    assert glob.glob(f"{folder}/date=2021-01-01/hour=01/*.txt")
    lines = archive_folder_lines(spark, folder)
    tx = ops.normalize_transactions(ops.filter_unconfirmed(scan_archive(lines)))
    got = ops.activity(tx, "1 hour").collect()
    assert [(r.window_start, r.total) for r in got] == [(dt.datetime(2021, 1, 1, 0), 10)]


def test_rotation_caps_lines_per_file(spark):
    work = tempfile.mkdtemp(prefix="archive-rotate-")
    msgs = [f'{{"op":"utx","x":{{"hash":"r{i}"}}}}' for i in range(7)]
    topics = _topic(spark, f"{work}/topics", msgs, start=utc(2021, 1, 1, 5))
    folder = _archive(spark, topics, work, max_lines_per_file=3)
    files = glob.glob(f"{folder}/date=2021-01-01/hour=05/*.txt")
    sizes = [sum(1 for _ in open(f)) for f in files]
    assert max(sizes) <= 3 and sum(sizes) == 7
    assert archive_folder_lines(spark, folder).count() == 7


def test_restart_writes_only_new_records(spark):
    work = tempfile.mkdtemp(prefix="archive-restart-")
    topics = _topic(spark, f"{work}/topics", ['{"op":"a"}', '{"op":"b"}'], start=utc(2021, 1, 1, 5))
    folder = _archive(spark, topics, work)
    _topic(spark, f"{work}/topics", ['{"op":"c"}'], start=utc(2021, 1, 1, 6), first_offset=2)
    _archive(spark, topics, work)
    lines = sorted(r.line for r in archive_folder_lines(spark, folder).collect())
    assert lines == ['{"op":"a"}', '{"op":"b"}', '{"op":"c"}']


def test_everything_is_archived_unfiltered(spark):
    work = tempfile.mkdtemp(prefix="archive-all-")
    # Made-up values, including a deliberately broken one and a null.
    msgs = ['{"op":"utx","x":{}}', '{"op":"block"}', "broken {", '{"op":"utx","x":{}}', None]
    topics = _topic(spark, f"{work}/topics", msgs)
    folder = _archive(spark, topics, work)
    assert archive_folder_lines(spark, folder).count() == 4


def _listing(spark):
    # A made-up object listing around one day of arrival folders.
    keys = [
        ("topics/transactions-raw/date=2025-05-09/hour=23/transactions-raw+0+1.json", 1, '{"op":"utx","x":{"hash":"before"}}'),
        ("topics/transactions-raw/date=2025-05-10/hour=00/transactions-raw+0+2.json", 1, '{"op":"utx","x":{"hash":"first","time":1746831540}}'),
        ("topics/transactions-raw/date=2025-05-10/hour=00/transactions-raw+0+2.json", 2, '{"op":"utx","x":{"hash":"first","time":1746831540}}'),
        ("topics/transactions-raw/date=2025-05-10/hour=23/transactions-raw+1+9.json", 1, '{"op":"block","x":{"hash":"last"}}'),
        ("topics/transactions-raw/date=2025-05-10/hour=23/transactions-raw+1+9.json", 2, '{"op":"utx","x":{"hash":"cut'),
        ("topics/transactions-raw/date=2025-05-11/hour=00/transactions-raw+0+3.json", 1, '{"op":"utx","x":{"hash":"after"}}'),
    ]
    return spark.createDataFrame(keys, "object_key string, line_no int, line string")


def test_range_scan_selects_arrival_folders(spark):
    lines = archive_listing_lines(_listing(spark), dt.datetime(2025, 5, 10), dt.datetime(2025, 5, 11))
    rows = ops.message_view(scan_archive(lines), keep=("date", "hour")).collect()
    assert sorted((str(r.date), r.hour, r.hash) for r in rows) == [
        ("2025-05-10", 0, "first"),
        ("2025-05-10", 0, "first"),
        ("2025-05-10", 23, "last"),
    ]


def test_range_bound_reaches_the_parquet_reader(spark):
    work = tempfile.mkdtemp(prefix="archive-listing-")
    _listing(spark).write.parquet(f"{work}/lines")
    listing = spark.read.parquet(f"{work}/lines")
    lines = archive_listing_lines(listing, dt.datetime(2025, 5, 10), dt.datetime(2025, 5, 11))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "StringContains(object_key,/date=2025-0" in plan
    assert lines.count() == 4


def test_folder_range_prunes_partitions(spark):
    work = tempfile.mkdtemp(prefix="archive-prune-")
    msgs = ['{"op":"utx","x":{"hash":"a"}}', '{"op":"utx","x":{"hash":"b"}}', '{"op":"utx","x":{"hash":"c"}}']
    topics = _topic(spark, f"{work}/topics", msgs, start=utc(2021, 1, 1, 22), step=dt.timedelta(hours=1))
    folder = _archive(spark, topics, work)
    lines = archive_folder_lines(spark, folder, dt.datetime(2021, 1, 1, 23), dt.datetime(2021, 1, 2, 0))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert [r.line for r in lines.collect()] == ['{"op":"utx","x":{"hash":"b"}}']
    assert os.path.isdir(f"{folder}/date=2021-01-02/hour=00")


def test_scan_keeps_other_ops_and_repeats(spark):
    lines = archive_listing_lines(_listing(spark))
    got = scan_archive(lines).groupBy("op").count().orderBy("op").collect()
    assert [(r.op, r["count"]) for r in got] == [("block", 1), ("utx", 4)]
    assert scan_archive(lines).where(F.col("date").isNull()).count() == 0


def test_keys_outside_the_layout_never_fail_the_scan(spark):
    # Made-up keys: one outside the folder layout, one with an impossible date.
    rows = [
        ("topics/transactions-raw/date=2025-05-10/hour=00/a.json", 1, "{}"),
        ("elsewhere/a.json", 1, "{}"),
        ("topics/transactions-raw/date=2025-13-45/hour=99/a.json", 1, "{}"),
    ]
    listing = spark.createDataFrame(rows, "object_key string, line_no int, line string")
    got = sorted(((str(r.date), r.hour) for r in archive_listing_lines(listing).collect()), key=repr)
    assert got == [("2025-05-10", 0), ("None", 99), ("None", None)]


def test_a_range_does_not_depend_on_what_precedes_the_folders(spark):
    keys = [f"{prefix}date=2025-05-10/hour=07/a.json" for prefix in ("topics/transactions-raw/", "other/", "/", "zz/topics/x/")]
    listing = spark.createDataFrame([(k, 1, "{}") for k in keys], "object_key string, line_no int, line string")
    day = dt.datetime(2025, 5, 10)
    assert archive_listing_lines(listing, day, day + dt.timedelta(days=1)).count() == 4
    assert archive_listing_lines(listing, day, day + dt.timedelta(hours=7)).count() == 0
    assert archive_listing_lines(listing, day).count() == archive_listing_lines(listing, None, day + dt.timedelta(days=1)).count() == 4
