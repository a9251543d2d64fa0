"""Stored layers and merges: reruns replace, merges commute and replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart.operators import cleaning
from salesmart.plans import reconcile, refresh
from salesmart.sources.tables import Lakehouse, read_table, write_table
from tests.conftest import data_dir
from tests.test_tables import BUYER, CUSTOMER_SCHEMA, LAMP, LATER, LINE, ORDER_SCHEMA, PRODUCT_SCHEMA, table


def fresh_house(spark) -> Lakehouse:
    """A store of its own; the databases of the one before are dropped, which leaves its files."""
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"DROP DATABASE IF EXISTS t_{layer} CASCADE")
    return Lakehouse(tempfile.mkdtemp(prefix="lake-"), bronze="t_bronze", silver="t_silver", gold="t_gold")


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def products(spark):
    return table(spark, LAMP, PRODUCT_SCHEMA, {}, {"product_id": "LIG-FL-000000008", "sub_category": "Floor Lamps"})


def customers(spark):
    first, second = {"source_file": "c.xlsx"}, {"source_file": "d.xlsx", "ingested_at": LATER}
    return table(spark, BUYER, CUSTOMER_SCHEMA, first, first | {"customer_id": "QR-0000000020"}, second | {"email": "quill@mail.example"})


def orders(spark):
    first, second = {"source_file": "o1.json"}, {"source_file": "o2.json", "ingested_at": LATER}
    return table(
        spark, LINE, ORDER_SCHEMA, first, first, first | {"row_id": 71, "order_date": "soon"}, first | {"row_id": 72, "order_date": "3/4/2021"},
        second | {"profit": "7.25"}, second | {"row_id": 73, "product_id": "LIG-FL-000000008"},
    )


def raw(spark):
    return {"products": products(spark), "customers": customers(spark), "orders": orders(spark)}


def test_full_refresh_rerun_leaves_same_tables(spark):
    house = fresh_house(spark)
    first = refresh.full_refresh(spark, house, raw(spark)).collect()
    second = refresh.full_refresh(spark, house, raw(spark))
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second.collect()), key=str)
    for layer, table in [("bronze", "orders"), ("silver", "orders"), ("gold", "enriched_orders")]:
        assert read_table(spark, house, layer, table).count() == read_table(spark, house, layer, table).distinct().count() or layer == "bronze"
    assert read_table(spark, house, "bronze", "orders").count() == orders(spark).count()
    reports = spark.table(house.name("gold", "profit_reports"))
    assert {r["report"] for r in reports.select("report").distinct().collect()} == {"year", "year_category", "customer", "customer_year"}


def test_gold_refresh_fails_naming_missing_silver(spark):
    house = fresh_house(spark)
    with pytest.raises(FileNotFoundError, match=r"t_silver\.(products|customers|orders) not found"):
        refresh.gold_refresh(spark, house)


def test_bronze_ingest_keeps_raw_rows(spark):
    house = fresh_house(spark)
    src = data_dir("sf0.001")
    raw_tables = {n: spark.read.parquet(f"{src}/{t}.parquet") for n, t in [("products", "products_raw"), ("customers", "customers_raw"), ("orders", "order_lines_raw")]}
    summary = {r["dataset"]: (r["rows"], r["columns"]) for r in refresh.bronze_ingest(spark, house, raw_tables).collect()}
    for name, df in raw_tables.items():
        assert summary[name] == (df.count(), len(df.columns))
        assert same(read_table(spark, house, "bronze", name), df)


def test_missing_landed_table_names_dataset(spark, tmp_path):
    from salesmart import jobs

    with pytest.raises(FileNotFoundError, match=r"source '(products|customers|orders)' not found at .*_raw\.parquet"):
        jobs.full_refresh_run(spark, str(tmp_path))


def test_quarantine_reconciles(spark):
    house, rows = fresh_house(spark), raw(spark)
    rows["customers"] = rows["customers"].unionByName(table(spark, BUYER, CUSTOMER_SCHEMA, {"customer_id": "Total", "sheet": "Summary"}))
    rows["orders"] = rows["orders"].unionByName(table(spark, LINE, ORDER_SCHEMA, {"row_id": 79, "order_id": "  "}))
    stored = refresh.quarantine(spark, house, rows)
    assert sorted((r["dataset"], r["reason"]) for r in stored.collect()) == [("customers", "other_sheet"), ("orders", "missing_id")]


def test_catalog_name_of_another_table_is_left_alone(spark):
    first = fresh_house(spark)
    second = Lakehouse(tempfile.mkdtemp(prefix="lake-"), gold="t_gold")
    a, b = (spark.createDataFrame([(x,)], "x int") for x in (1, 2))
    write_table(spark, first, "gold", "wanted", a)
    with pytest.raises(ValueError, match="t_gold.wanted is in use"):
        write_table(spark, second, "gold", "wanted", b)
    a.write.mode("overwrite").saveAsTable("t_gold.managed")
    with pytest.raises(ValueError, match="t_gold.managed is in use"):
        write_table(spark, first, "gold", "managed", b)
    assert [r["x"] for r in spark.table("t_gold.wanted").collect() + spark.table("t_gold.managed").collect()] == [1, 1]


def test_reconciliation_reads_what_is_stored(spark):
    house = fresh_house(spark)
    refresh.full_refresh(spark, house, raw(spark))
    stages = {r["stage"]: r["total_profit"] for r in reconcile.reconcile_stored(spark, house).collect()}
    assert stages["enriched"] == stages["customer_year"] == stages["aggregated"]
    aggregate = refresh.read_aggregate(spark, house)
    write_table(spark, house, "gold", "aggregated_profit", aggregate.withColumn("total_profit", F.col("total_profit") + 0.01), "order_year")
    with pytest.raises(reconcile.ReconciliationError, match="disagree"):
        reconcile.reconcile_stored(spark, house)


def test_standardize_counts_what_the_cleaners_return(spark, monkeypatch):
    from salesmart.operators import quality

    counts = {r["dataset"]: (r["rows_in"], r["rows_out"]) for r in quality.standardize_report(raw(spark)).collect()}
    assert counts == {"products": (2, 2), "customers": (3, 3), "orders": (6, 6)}
    monkeypatch.setitem(cleaning.CLEANERS, "orders", lambda df: cleaning.clean_orders(df).filter("row_id = 73"))
    counts = {r["dataset"]: (r["rows_in"], r["rows_out"]) for r in quality.standardize_report(raw(spark)).collect()}
    assert counts["orders"] == (6, 1)


def test_refresh_with_repeats_counts_every_pair(spark):
    """One line of a customer with two rows and a product with three makes six gold lines."""
    house = fresh_house(spark)
    rows = {
        "products": table(spark, LAMP, PRODUCT_SCHEMA, {}, {}, {"category": "Lamps"}),
        "customers": table(spark, BUYER, CUSTOMER_SCHEMA, {}, {"ingested_at": LATER}),
        "orders": table(spark, LINE, ORDER_SCHEMA, {"profit": "10.005"}, {"row_id": 71, "customer_id": "nobody"}),
    }
    found = refresh.refresh_with_repeats(spark, house, rows).collect()
    assert {r["category"]: r["total_profit"] for r in found} == {"Lighting": 40.04, "Lamps": 20.02}
    assert read_table(spark, house, "gold", "enriched_orders").agg(F.sum("copies")).first()[0] == 6
    assert [read_table(spark, house, "silver", n).count() for n in ("products", "customers", "orders")] == [3, 2, 2]
