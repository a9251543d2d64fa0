"""Cleaners on typed and extended exports, with ANSI mode on and off."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from salesmart.functions import discount_or_zero, list_price_or_zero, postal_code_or_null, quantity_or_zero
from salesmart.functions.numbers import money_sum
from salesmart.operators.cleaning import clean_orders


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize(
    ("value", "price", "quantity", "postal"),
    [(1e7, 1e7, 10_000_000, 10_000_000), (-2.5, 0.0, -2, -2), (3e9, 3e9, 0, None), (float("nan"), 0.0, 0, None), (float("inf"), 0.0, 0, None), (None, 0.0, 0, None)],
)
def test_numbers_are_read_by_value(spark, ansi, value, price, quantity, postal):
    c = F.col("x")
    row = spark.createDataFrame([(value,)], "x double").select(list_price_or_zero(c), quantity_or_zero(c), postal_code_or_null(c)).first()
    assert tuple(row) == (price, quantity, postal)


@pytest.mark.parametrize(("text", "kept"), [(" 0.2 ", 0.2), ("20%", 0.0), ("n/a", 0.0), ("1.5", 0.0), (None, 0.0)])
def test_discount_text(spark, ansi, text, kept):
    assert spark.createDataFrame([(text,)], "x string").select(discount_or_zero(F.col("x"))).first()[0] == kept


def test_amounts_without_exact_cents_stop_the_job(spark, ansi):
    amounts = spark.createDataFrame([(1.25,), (None,), (1e300,)], "x double")
    assert amounts.filter("x < 2 OR x IS NULL").agg(money_sum(F.col("x"))).first()[0] == 1.25
    with pytest.raises(Exception, match="too large for an exact total"):
        amounts.agg(money_sum(F.col("x"))).collect()


def test_orders_without_line_ids_keep_their_own_columns(spark, ansi):
    schema = (
        "order_id string, order_date timestamp, ship_date date, ship_mode string, customer_id string, product_id string, "
        "quantity double, price double, discount string, profit double, gift boolean, source_file string"
    )
    rows = [(" W1 ", datetime(2024, 5, 6, 23, 30), date(2024, 5, 9), "Air", "C1", "P1", 2.5, 1e7, "0.1", -3.0, True, "f")]
    cleaned = clean_orders(spark.createDataFrame(rows, schema))
    assert cleaned.columns == [c.split()[0] for c in schema.split(", ")]
    assert tuple(cleaned.first()) == ("W1", date(2024, 5, 6), date(2024, 5, 9), "Air", "C1", "P1", 2, 1e7, 0.1, -3.0, True, "f")
