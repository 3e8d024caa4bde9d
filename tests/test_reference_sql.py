"""Jobs against the reference SQL that states their result (DuckDB)."""

from __future__ import annotations

import duckdb
import pytest

from editstream.plans import archive, delimited, feed, insights, topics
from editstream.plans.reference_sql import all_reference_sql
from tests.compare import assert_same_rows, spark_pandas
from tests.conftest import data_root

TABLES = ["feed_messages", "edit_archive", "line_messages", "counter_output"]
PLAN_MODULES = [feed, archive, topics, delimited, insights]


def job(name: str):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duckdb_result(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_job_matches_reference_sql(spark, name, scale):
    tables_dir = f"{data_root()}/{scale}"
    expected = duckdb_result(tables_dir, all_reference_sql()[name])
    actual = spark_pandas(job(name)(spark, tables_dir))
    assert_same_rows(actual, expected)
