"""Recovered order lines, one gold layer for both order systems, and erasure of personal data. All rows here are made up."""

from __future__ import annotations

import datetime as dt
import glob

import duckdb
import pytest
from pyspark.sql import functions as F

from salesmart.operators import cleaning, dimensions, marts, recovery
from salesmart.plans import all_orders, erasure
from salesmart.sources.tables import read_table
from tests.test_layers import fresh_house, rows_of
from tests.test_tables import BUYER, CUSTOMER_SCHEMA, LAMP, LINE, ORDER_SCHEMA, PRODUCT_SCHEMA, table


def silver(spark, customers, products, orders):
    return (
        dimensions.silver_orders(cleaning.clean_orders(table(spark, LINE, ORDER_SCHEMA, *orders))),
        dimensions.customer_dimension(cleaning.clean_customers(table(spark, BUYER, CUSTOMER_SCHEMA, *customers))),
        dimensions.product_dimension(cleaning.clean_products(table(spark, LAMP, PRODUCT_SCHEMA, *products))),
    )


@pytest.mark.parametrize(
    "customer, product, recovered",
    [
        ("QR-0000000019", "LIG-DE-000000007", False),  # nothing to repair
        ("qr-0000000019", "LIG-DE-000000007", True),
        ("QR-0000000019", "lig-de-\t0000\xa000007", True),
        ("Qr -0000000019", "\x0blig-de-000000007", True),
        ("QR-0000000019", "DUP-1", False),  # two products are like it
        ("QR-0000000019", "dup-1", False),  # known as it stands
        ("qr-0000000019", "dup-1", True),  # the product is known, the customer is repaired
        ("QR-0000000019", "LIG-DE-9", False),  # like none
        ("\t", "LIG-DE-000000007", False),  # white space only: like nothing
        ("\xa0", "lig-de-000000007", True),  # known as it stands, odd as it is
        ("QR-00000000ı9", "lig-de-000000007", False),  # only ASCII letters change case
    ],
)
def test_ids_are_repaired(spark, customer, product, recovered):
    orders, customers, products = silver(
        spark, [{}, {"customer_id": "\xa0"}], [{}, {"product_id": "dup-1"}, {"product_id": "Dup-1"}], [{"customer_id": customer, "product_id": product}]
    )
    found = recovery.recovered_order_lines(orders, customers, products).collect()
    assert len(found) == recovered
    if recovered:
        assert (found[0]["written_customer_id"], found[0]["written_product_id"]) == (customer, product)
        assert marts.enriched_orders(orders, customers, products).count() == 0
        known = orders.withColumns({"customer_id": F.lit(found[0]["customer_id"]), "product_id": F.lit(found[0]["product_id"])})
        shared = ["row_id", "order_date", "customer_id", "product_id", "rounded_profit", "customer_name", "country", "category", "sub_category"]
        assert tuple(found[0][c] for c in shared) == tuple(marts.enriched_orders(known, customers, products).select(*shared).first())


def test_both_systems_in_one_fact(spark):
    house = fresh_house(spark)
    orders, customers, products = silver(spark, [{}], [{}], [{}, {"row_id": 71, "profit": "-0.005"}])
    fact = marts.enriched_orders(orders, customers, products)
    web = fact.filter("row_id = 70").drop("row_id").withColumns({"profit": F.lit(2.0), "rounded_profit": F.lit(2.0), "sales_channel": F.lit("App")})
    for _ in range(2):  # a rerun replaces the tables
        found = all_orders.refresh_all_orders(spark, house, fact, web.unionByName(web.withColumn("customer_name", F.lit(None).cast("string"))))
        assert rows_of(found) == sorted(
            [(2022, "Lighting", "Desk Lamps", None, 0.0, 2.0, 2.0), (2022, "Lighting", "Desk Lamps", "Marta Quill", 18.11, 2.0, 20.11)], key=str
        )
        master = read_table(spark, house, "gold", "all_orders")
        assert rows_of(master.select("order_system", "row_id", "order_id", "sales_channel")) == sorted(
            [("orders", 70, LINE["order_id"], None), ("orders", 71, LINE["order_id"], None), *[("web", None, LINE["order_id"], "App")] * 2], key=str
        )
        totals = read_table(spark, house, "gold", "profit_reports").groupBy("report").agg(F.round(F.sum("profit"), 2).alias("profit"))
        assert {r["profit"] for r in totals.collect()} == {22.11}
