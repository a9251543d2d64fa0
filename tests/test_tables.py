"""Cleaners, dimensions, joins and aggregates on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.operators import analytics, cleaning, dimensions, marts

PRODUCT_SCHEMA = (
    "product_id string, category string, sub_category string, product_name string, state string, "
    "price_per_product string, source_file string, ingested_at timestamp"
)
CUSTOMER_SCHEMA = (
    "customer_id string, customer_name string, email string, phone string, address string, segment string, "
    "country string, city string, state string, postal_code string, region string, sheet string, "
    "source_file string, ingested_at timestamp"
)
ORDER_SCHEMA = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, customer_id string, "
    "product_id string, quantity string, price string, discount double, profit string, source_file string, "
    "ingested_at timestamp"
)


# One valid row of each raw table; tests change one value at a time. All rows here are made up.
LAMP = dict(
    product_id="LIG-DE-000000007", category="Lighting", sub_category="Desk Lamps", product_name="Lumo Arc, 40 cm", state="Oregon",
    price_per_product="34.90", source_file="products/product_export_2022_03.csv", ingested_at=dt.datetime(2022, 4, 1, 6),
)
BUYER = dict(
    customer_id="QR-0000000019", customer_name="Marta Quill", email="marta@mail.example", phone="503.555.0188", address="4 Pier Road", segment="Corporate",
    country="United States", city="Salem", state="Oregon", postal_code="97301", region="West", sheet="Worksheet",
    source_file="customers/2022/customer_export_2022_03.xlsx", ingested_at=dt.datetime(2022, 4, 2, 6),
)
LINE = dict(
    row_id=70, order_id="SO-2022-000000031", order_date="9/5/2022", ship_date="12/05/2022", ship_mode="First Class", customer_id=BUYER["customer_id"],
    product_id=LAMP["product_id"], quantity="4", price="139.60", discount=0.25, profit="18.115", source_file="orders/2022/05/orders_2022-05-09.json",
    ingested_at=dt.datetime(2022, 5, 10, 3),
)
LATER = dt.datetime(2022, 9, 1, 6)


def table(spark, valid, schema, *changes):
    names = [field.split()[0] for field in schema.split(", ")]
    return spark.createDataFrame([tuple((valid | change)[n] for n in names) for change in changes], schema)


def cleaned_product(spark, **change):
    return cleaning.clean_products(table(spark, LAMP, PRODUCT_SCHEMA, change)).collect()


def cleaned_customer(spark, **change):
    return cleaning.clean_customers(table(spark, BUYER, CUSTOMER_SCHEMA, change)).collect()


def cleaned_line(spark, **change):
    return cleaning.clean_orders(table(spark, LINE, ORDER_SCHEMA, change)).collect()


@pytest.mark.parametrize("column, value", [("product_id", None), ("product_id", "    "), ("category", None), ("sub_category", None), ("product_name", None)])
def test_product_without_a_required_value_goes(spark, column, value):
    assert cleaned_product(spark, **{column: value}) == []


@pytest.mark.parametrize(
    "column, raw, clean",
    [("product_id", "  lig-1 ", "lig-1"), ("category", "", ""), ("state", "\tUtah ", "\tUtah"), ("price_per_product", "1299", 1299.0), ("price_per_product", " 12 ", 0.0), ("price_per_product", "-5.00", 0.0), ("price_per_product", None, 0.0)],
)
def test_product_values(spark, column, raw, clean):
    assert cleaned_product(spark, **{column: raw})[0][column] == clean


def test_product_dimension_takes_the_latest_load_then_the_smallest_row(spark):
    rows = table(spark, LAMP, PRODUCT_SCHEMA, {}, {"state": "Utah", "ingested_at": LATER}, {"state": "Idaho", "ingested_at": LATER}, {"product_id": "lig-de-000000007"})
    found = {r["product_id"]: r["state"] for r in dimensions.product_dimension(cleaning.clean_products(rows)).collect()}
    assert found == {LAMP["product_id"]: "Idaho", "lig-de-000000007": "Oregon"}


@pytest.mark.parametrize("change", [{"customer_id": None}, {"customer_id": " "}, {"customer_name": None}, {"sheet": "Summary"}])
def test_customer_rows_that_go(spark, change):
    assert cleaned_customer(spark, **change) == []


@pytest.mark.parametrize(
    "column, raw, clean",
    [("customer_name", "Zo\u00eb  O'Hara 2nd", "Zo OHara nd"), ("email", " Marta@Mail.Example ", "marta@mail.example"), ("phone", "+1-503-555-0188 x77", "503-555-0188"), ("phone", "555-0188", None), ("postal_code", "01930", 1930), ("postal_code", "none", None)],
)
def test_customer_values(spark, column, raw, clean):
    assert cleaned_customer(spark, **{column: raw})[0][column] == clean


@pytest.mark.parametrize("column", ["order_id", "customer_id", "product_id"])
@pytest.mark.parametrize("value", [None, "", "  "])
def test_line_without_an_id_goes(spark, column, value):
    assert cleaned_line(spark, **{column: value}) == []


@pytest.mark.parametrize(
    "column, raw, clean",
    [("order_date", "30/2/2021", None), ("order_date", "07/11/2023", dt.date(2023, 11, 7)), ("ship_date", "1/1/2020", dt.date(2020, 1, 1)), ("quantity", "many", 0), ("price", "n/a", 0.0), ("profit", "1.5e2", 150.0), ("discount", 1.01, 0.0), ("discount", 1.0, 1.0)],
)
def test_line_values(spark, column, raw, clean):
    assert cleaned_line(spark, **{column: raw})[0][column] == clean


def test_silver_keeps_the_line_loaded_last(spark):
    rows = table(spark, LINE, ORDER_SCHEMA, {}, {}, {"quantity": "6", "ingested_at": LATER}, {"row_id": 71, "ingested_at": None}, {"row_id": 71, "quantity": "9"})
    lines = cleaning.clean_orders(rows)
    assert {r["row_id"]: r["quantity"] for r in dimensions.silver_orders(lines).collect()} == {70: 6, 71: 9}
    assert cleaning.drop_duplicate_rows(lines).count() == 4


def test_missing_columns_fail_naming_table(spark):
    with pytest.raises(ValueError, match="orders: missing required columns .*profit"):
        cleaning.clean_orders(table(spark, LINE, ORDER_SCHEMA, {}).drop("profit"))
    with pytest.raises(ValueError, match="products"):
        cleaning.standardize({"products": table(spark, LAMP, PRODUCT_SCHEMA, {}).drop("state")})


def _gold(spark):
    """Three lines of the known buyer and lamp, one undated; one line of an unknown buyer."""
    lines = table(spark, LINE, ORDER_SCHEMA, {}, {"row_id": 71, "profit": "-2.5"}, {"row_id": 72, "order_date": "soon", "profit": "0.005"}, {"row_id": 73, "customer_id": "ZZ-0000000001"})
    silver = dimensions.silver_orders(cleaning.clean_orders(lines))
    cust = dimensions.customer_dimension(cleaning.clean_customers(table(spark, BUYER, CUSTOMER_SCHEMA, {})))
    prod = dimensions.product_dimension(cleaning.clean_products(table(spark, LAMP, PRODUCT_SCHEMA, {})))
    return silver, cust, prod, marts.enriched_orders(silver, cust, prod)


def test_lines_are_enriched_or_orphans(spark):
    silver, cust, prod, enriched = _gold(spark)
    assert {r["row_id"]: r["rounded_profit"] for r in enriched.collect()} == {70: 18.12, 71: -2.5, 72: 0.01}
    assert [r["row_id"] for r in analytics.orphan_order_lines(silver, cust, prod).collect()] == [73]


def test_top_customers_break_ties_by_id(spark):
    rows = [(i, f"O{i}", dt.date(2024, 1, 1), f"C{i:02d}", f"N{i}", 10.0 if i < 15 else 5.0) for i in range(20)]
    enriched = spark.createDataFrame(rows, "row_id long, order_id string, order_date date, customer_id string, customer_name string, rounded_profit double")
    top = analytics.top_customers_per_year(enriched).orderBy("rank").collect()
    assert [r["customer_id"] for r in top] == [f"C{i:02d}" for i in range(10)]
    assert [r["rank"] for r in top] == list(range(1, 11))


def test_product_pairs_count_orders_not_lines(spark):
    rows = [(1, "O1", "A"), (2, "O1", "A"), (3, "O1", "B"), (4, "O2", "A"), (5, "O2", "B"), (6, "O2", "C"), (7, "O3", "B"), (8, "O3", "C")]
    lines = spark.createDataFrame(rows, "row_id long, order_id string, product_id string")
    pairs = {(r[0], r[1]): r[2] for r in analytics.product_pairs_bought_together(lines).collect()}
    assert pairs == {("A", "B"): 2, ("B", "C"): 2}


def test_identity_links_are_transitive(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    from salesmart.operators.graph import customer_identity_links

    rows = [("A", "a@x", None), ("B", "a@x", "111-111-1111"), ("C", "", "111-111-1111"), ("D", "", None), ("E", None, "222-222-2222"), ("F", "", None)]
    dim = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    links = {r["customer_id"]: (r["person_id"], r["group_size"]) for r in customer_identity_links(dim).collect()}
    assert links == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1), "F": ("F", 1)}
