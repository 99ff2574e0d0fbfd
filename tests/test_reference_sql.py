"""Every dataset equals its DuckDB reference SQL on the exported tables."""

import duckdb
import pytest

from satstream.plans import datasets
from satstream.plans.reference_sql import BY_DATASET

from .arrowcmp import assert_same_rows
from .conftest import table_folder

TABLES = ("feed_records", "archive_lines")


def _reference(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.sql(sql).to_arrow_table()


@pytest.mark.parametrize("name", sorted(BY_DATASET))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, name, scale):
    folder = table_folder(data_root, scale)
    actual = getattr(datasets, name)(spark, folder).toArrow()
    expected = _reference(folder, BY_DATASET[name])
    assert_same_rows(actual, expected, ignore=("processed_at",))
