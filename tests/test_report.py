"""The batch report publishes each result on its own topic."""

import datetime as dt
import json
import tempfile

import pytest

from satstream.plans import (
    REPORT_TOPICS,
    archive_transactions,
    fused_results,
    report_messages,
    report_results,
    run_report,
)
from satstream.plans import datasets
from satstream.plans.datasets import archived_transactions
from satstream.sources import FolderTopics, archive_listing_lines, published

from .arrowcmp import assert_same_rows
from .conftest import table_folder
from .records import EDGE_MESSAGES

AS_OF = dt.datetime(2024, 1, 1)


def _listing(spark):
    rows = [
        ("topics/transactions-raw/date=2021-01-01/hour=00/transactions-raw+0+0.json", i + 1, m)
        for i, m in enumerate(EDGE_MESSAGES)
    ]
    return spark.createDataFrame(rows, "object_key string, line_no int, line string")


def test_topics_carry_their_results(spark):
    work = tempfile.mkdtemp(prefix="report-")
    sink = FolderTopics(f"{work}/topics")
    lines = archive_listing_lines(_listing(spark))
    run_report(spark, lines, sink, staging=f"{work}/staged", as_of=AS_OF)
    got = {}
    for row in published(spark, sink, REPORT_TOPICS).collect():
        got.setdefault(row.topic, []).append(json.loads(row.value))
    assert set(got) == set(REPORT_TOPICS)
    assert [m["window"]["start"] for m in got["groupTxByHour"]] == [  # as published
        "2021-01-01T00:00:00.000Z",
        "2021-01-01T01:00:00.000Z",
        "2021-01-02T00:00:00.000Z",
    ]
    # Money out of an address (inputs) and into it (outputs).
    assert {m.get("address") for m in got["topAddresOutAll"]} == {"C", "A", "B", None}
    assert {m.get("address") for m in got["topAddresInAll"]} == {"E", "F", "D", "C", "A", None}
    # The daily list of outputs is computed from outputs.
    assert {m.get("address") for m in got["topAddressOutputsDay"]} == {"E", "D", "C", "A", "F", None}
    assert {m["hash"] for m in got["topTxValueAll"]} == {"t1", "t2", "t3", "t4", "t5"}
    assert all(m["processed_at"] == "2024-01-01T00:00:00.000Z" for m in got["topTxValueAll"])
    null_address = [m for m in got["topAddresOutAll"] if "address" not in m]
    assert null_address == [{"processed_at": "2024-01-01T00:00:00.000Z"}]


def test_results_cover_eight_topics(spark):
    tx = archive_transactions(archive_listing_lines(_listing(spark)))
    results = report_results(tx, AS_OF)
    assert list(results) == list(REPORT_TOPICS)
    assert results["groupByHourInputs"].count() == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fused_results_equal_separate_results(spark, data_root, scale):
    tx = archived_transactions(spark, table_folder(data_root, scale))
    separate = report_results(tx, AS_OF, sort=False)
    fused = fused_results(tx, AS_OF)
    for topic in REPORT_TOPICS:
        assert_same_rows(fused[topic].toArrow(), separate[topic].toArrow())


def test_fused_plan_reads_the_shared_aggregates(spark, data_root):
    tx = archived_transactions(spark, f"{data_root}/sf0.01")
    messages = report_messages(fused_results(tx, AS_OF))
    plan = messages._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") + plan.count("ExistingRDD") >= 7
    assert plan.count("from_json") <= 2
    assert sorted(r.topic for r in messages.select("topic").distinct().collect()) == sorted(REPORT_TOPICS)


def _without_run_time(df):
    rows = []
    for r in df.collect():
        value = json.loads(r.value)
        value.pop("processed_at", None)
        rows.append((r.topic, json.dumps(value, sort_keys=True)))
    return sorted(rows)


def test_report_from_the_archived_topic_equals_report_of_its_records(spark, data_root):
    folder = f"{data_root}/sf0.01"
    archived = datasets.topic_to_report(spark, folder)
    direct = report_messages(fused_results(datasets.feed_transactions(spark, folder)))
    assert _without_run_time(archived) == _without_run_time(direct)


def test_default_staging_is_removed_after_publishing(spark):
    import glob

    from satstream.workspace import shared_root

    root = shared_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/report-staging-*"))
    work = tempfile.mkdtemp(prefix="report-default-")
    run_report(spark, archive_listing_lines(_listing(spark)), FolderTopics(f"{work}/topics"), as_of=AS_OF)
    assert set(glob.glob(f"{root}/report-staging-*")) == before


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_fused_results_written_as_parquet_equal_separate_results(spark, data_root, scale):
    tx = archived_transactions(spark, table_folder(data_root, scale))
    work = tempfile.mkdtemp(prefix="fused-work-")
    fused = fused_results(tx, AS_OF, work=f"{work}/w")
    separate = report_results(tx, AS_OF, sort=False)
    for topic in REPORT_TOPICS:
        assert_same_rows(fused[topic].toArrow(), separate[topic].toArrow())
    plan = fused["topAddresInAll"]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(side" in plan and "(side" in plan
