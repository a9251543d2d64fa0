"""Every job with a SQL statement of its result returns the same rows as DuckDB.

Jobs that store tables or merge batch by batch run at the smallest scale; the others also
run at the next scale and on the odd copy of the tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from salesmart import jobs
from salesmart.jobs_sql import EXPECTED_SQL
from tests.conftest import assert_same_rows, data_dir, duck

STORING = {
    "bronze_ingest", "silver_refresh", "gold_refresh", "full_refresh_run", "profit_reports_sql",
    "preview_profit_reports", "profit_reconciliation", "rejected_rows_quarantine", "data_quality_summary",
    "order_lines_upsert", "product_dimension_upsert", "customer_dimension_upsert", "customer_history_scd2",
    "gold_incremental_refresh", "stored_aggregate_by_name", "sql_profit_by_year", "sql_profit_by_year_category",
    "sql_profit_by_customer", "sql_profit_by_customer_year", "refresh_without_dedupe",
}
LIGHT = sorted(set(EXPECTED_SQL) - STORING)


def check(spark, name, source):
    df = getattr(jobs, name)(spark, source)
    expected = duck(source).sql(EXPECTED_SQL[name])
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql_smallest_scale(spark, name):
    check(spark, name, data_dir("sf0.001"))


@pytest.mark.parametrize("name", LIGHT)
def test_job_matches_sql(spark, name):
    check(spark, name, data_dir("sf0.01"))


@pytest.mark.parametrize("name", LIGHT)
def test_job_matches_sql_on_odd_rows(spark, name):
    check(spark, name, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
