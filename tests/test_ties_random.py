"""Random archives full of ties: every archive result equals the DuckDB reference.

The archive is generated at random for the test: a handful of round
amounts and a small address pool (with a case variant and nulls) make
totals tie within days and at the top-k cut.
"""

import json
import random

import duckdb
import pytest

from satstream.plans import datasets
from satstream.plans.reference_sql import BY_DATASET

from .arrowcmp import assert_same_rows

ARCHIVE_DATASETS = [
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

ADDRESSES = ["a1", "a2", "a3", "A1", "b1", "b2", None]
AMOUNTS = [100_000_000, 50_000_000, 200_000_000, 25_000_000, 0, None]
START = 1_735_689_600  # 2025-01-01 00:00:00 UTC


def _leg(rng):
    return {"addr": rng.choice(ADDRESSES), "value": rng.choice(AMOUNTS)}


def _line(rng, i):
    x = {"hash": rng.choice([f"t{i % 40}", None]), "size": rng.choice([200, 250, None])}
    if rng.random() < 0.95:
        x["time"] = START + rng.randrange(0, 60 * 86400)
    x["inputs"] = [{"prev_out": _leg(rng)} for _ in range(rng.randrange(0, 3))]
    x["out"] = [_leg(rng) for _ in range(rng.randrange(0, 4))]
    return json.dumps({"op": rng.choice(["utx"] * 9 + ["block"]), "x": x})


@pytest.fixture(scope="module")
def tied_archive(spark, tmp_path_factory):
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        hour = 1 + i // 100
        key = f"topics/transactions-raw/date=2025-01-0{1 + hour // 24}/hour={hour % 24:02d}/transactions-raw+0+{i // 100}.json"
        rows.append((key, i % 100 + 1, _line(rng, i)))
    folder = str(tmp_path_factory.mktemp("tied"))
    spark.createDataFrame(rows, "object_key string, line_no int, line string").write.parquet(
        f"{folder}/archive_lines.parquet"
    )
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW archive_lines AS SELECT * FROM read_parquet('{folder}/archive_lines.parquet/*.parquet')"
    )
    return folder, con


@pytest.mark.parametrize("name", ARCHIVE_DATASETS)
def test_tied_archive_matches_reference(spark, tied_archive, name):
    folder, con = tied_archive
    actual = getattr(datasets, name)(spark, folder).toArrow()
    expected = con.sql(BY_DATASET[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected, ignore=("processed_at",))


def test_ties_really_occur(tied_archive):
    _, con = tied_archive
    ties = con.sql(
        "SELECT count(*) FROM (SELECT window_start, rank FROM ("
        + BY_DATASET["top_addresses_daily_out"]
        + ") GROUP BY 1, 2 HAVING count(*) > 1)"
    ).fetchall()[0][0]
    assert ties > 0


def test_fused_report_matches_separate_results_under_ties(spark, tied_archive):
    import datetime as dt

    from satstream.plans import REPORT_TOPICS, fused_results, report_results

    folder, _ = tied_archive
    tx = datasets.archived_transactions(spark, folder)
    as_of = dt.datetime(2025, 3, 1)
    fused = fused_results(tx, as_of)
    separate = report_results(tx, as_of, sort=False)
    for topic in REPORT_TOPICS:
        assert_same_rows(fused[topic].toArrow(), separate[topic].toArrow())
