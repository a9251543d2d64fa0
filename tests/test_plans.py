"""Physical plans: native expressions only, pruned scans, pre-aggregation and bounded top-k."""

from __future__ import annotations

import contextlib
import io
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from salesmart import jobs
from salesmart.plans import refresh
from salesmart.sources.tables import Lakehouse
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
NATIVE_JOBS = [
    "clean_orders", "clean_customers", "clean_products", "silver_orders", "customer_dimension", "enriched_orders",
    "aggregated_profit", "profit_by_year", "profit_rollup", "top_customers_per_year", "profit_outlier_lines",
    "load_audit", "product_pairs_bought_together", "first_purchase_cohorts",
]


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_no_python_in_plan(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), text


def test_top_customers_limits_before_shuffle(spark):
    assert "WindowGroupLimit" in plan(jobs.top_customers_per_year(spark, data_dir("sf0.001")))


def test_aggregate_is_partial_before_shuffle(spark):
    text = plan(jobs.aggregated_profit(spark, data_dir("sf0.001")))
    assert "partial_sum" in text


def test_gold_reads_only_needed_silver_columns(spark, tmp_path):
    house = Lakehouse(str(tmp_path), bronze="p_bronze", silver="p_silver", gold="p_gold")
    from salesmart.sources.raw import read_raw_tables

    refresh.write_silver(spark, house, refresh.silver_tables(read_raw_tables(spark, data_dir("sf0.001"))))
    silver = refresh.read_silver(spark, house)
    from salesmart.operators import marts

    agg = marts.aggregated_profit(marts.enriched_orders(silver["orders"], silver["customers"], silver["products"]))
    text = plan(agg)
    assert "ReadSchema: struct<customer_id:string,customer_name:string>" in text
    assert "ReadSchema: struct<product_id:string,category:string,sub_category:string>" in text


def test_year_filter_prunes_partitions(spark, tmp_path):
    house = Lakehouse(str(tmp_path), bronze="q_bronze", silver="q_silver", gold="q_gold")
    from salesmart.sources.raw import read_raw_tables
    from salesmart.sources.tables import read_table

    refresh.write_silver(spark, house, refresh.silver_tables(read_raw_tables(spark, data_dir("sf0.001"))))
    df = read_table(spark, house, "silver", "orders").filter("order_year = 2022")
    assert "PartitionFilters: [isnotnull(order_year" in plan(df)


def test_profit_by_year_reads_only_what_it_needs(spark):
    reads = [x for x in plan(jobs.profit_by_year(spark, data_dir("sf0.001"))).splitlines() if "ReadSchema" in x and "row_id" in x]
    assert reads and not any(c in x for x in reads for c in ("ship_mode", "quantity", "price", "discount"))


def test_storing_jobs_can_run_together(spark):
    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(lambda job: job(spark, data_dir("sf0.001")).count(), [jobs.silver_refresh, jobs.full_refresh_run, jobs.gold_refresh, jobs.sql_profit_by_customer]))
    assert found[0] == 3 and found[1] == found[2] > 0 and found[3] > 0


def test_previews_sort_no_whole_report(spark):
    text = plan(jobs.preview_profit_reports(spark, data_dir("sf0.001")))
    assert text.count("TakeOrderedAndProject (") == 4 and "rangepartitioning" not in text


@pytest.mark.parametrize("name", ["silver_orders", "drop_duplicate_rows", "load_audit"])
def test_lines_are_held_in_partitions_sized_by_the_table(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "REPARTITION_BY_NUM" in text


@pytest.mark.parametrize("name", ["customer_order_summary", "first_purchase_cohorts"])
def test_lines_of_one_account_are_added_up_in_many_tasks(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert re.search(r"hashpartitioning\(customer_id#\d+, order_id#\d+, \d+\), REPARTITION_BY_COL", text)
