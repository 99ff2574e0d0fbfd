"""Plan shapes of the batch datasets: what must never appear at scale."""

import pytest

from satstream.plans import datasets

BATCH_DATASETS = [
    "decode_messages",
    "filter_unconfirmed",
    "normalize_transactions",
    "tx_headers",
    "legs_in",
    "legs_out",
    "archive_scan",
    "archive_scan_range",
    "activity_hourly",
    "activity_sliding",
    "volume_hourly_in",
    "volume_hourly_out",
    "volume_sliding_in",
    "volume_sliding_out",
    "top_addresses_daily_in",
    "top_addresses_daily_out",
    "top_addresses_in",
    "top_addresses_out",
    "top_transactions",
]

FORBIDDEN = (
    "EvalPython",
    "PythonUDF",
    "BroadcastExchange",
    "BroadcastNestedLoopJoin",
    "CartesianProduct",
    "SortMergeJoin",
    "Collect",
)


@pytest.mark.parametrize("name", BATCH_DATASETS)
def test_plan_is_spark_native_and_parses_no_more_than_needed(spark, sf_small, name):
    plan = getattr(datasets, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, node
    # The second parse is only for messages with a text that looks like an object or list.
    assert plan.count("from_json(") == 2


@pytest.mark.parametrize("name", ["activity_hourly", "volume_hourly_in", "top_addresses_daily_out"])
def test_archive_scan_reads_only_the_line(spark, sf_small, name):
    plan = getattr(datasets, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_sliding_windows_aggregate_panes_before_expanding(spark, sf_small):
    plan = datasets.volume_sliding_out(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    assert plan.count("HashAggregate") >= 4


@pytest.mark.parametrize("name", ["top_addresses_daily_out", "top_addresses_in", "top_transactions", "volume_hourly_in", "activity_sliding"])
def test_aggregations_combine_map_side_before_the_shuffle(spark, sf_small, name):
    plan = getattr(datasets, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        below = lines[i + 1] if i + 1 < len(lines) else ""
        assert "partial_" in below or "WindowGroupLimit" in below, below
