"""Column rules on small rows built here, including odd ones, compared by key."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions import (
    amount_or_zero,
    clean_name,
    day_first_date,
    discount_or_zero,
    list_price_or_zero,
    normalize_email,
    normalize_phone,
    postal_code_or_null,
    quantity_or_zero,
    round_money,
    trim_spaces,
)
from salesmart.functions.headers import normalize_header, normalize_headers


def apply(spark, rule, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"k int, v {dtype}")
    rows = df.select("k", rule(F.col("v")).alias("out")).collect()
    return {r["k"]: r["out"] for r in rows}


def test_headers():
    assert normalize_header(" Sub-Category ") == "sub_category"
    assert normalize_header("Postal  Code") == "postal__code"
    assert normalize_header("Price/Unit") == "price/unit"
    with pytest.raises(ValueError, match="collide|both normalize"):
        normalize_headers(["Order ID", "order_id"], "orders")


def test_trim_keeps_tabs_and_nbsp(spark):
    out = apply(spark, trim_spaces, ["  a b  ", "\ta\t", " x ", "   ", None])
    assert out == {0: "a b", 1: "\ta\t", 2: " x ", 3: "", 4: None}


def test_email(spark):
    out = apply(spark, normalize_email, ["  John@Example.COM ", "ÅSA@X.SE", "no-at-sign", "", None])
    assert out == {0: "john@example.com", 1: "åsa@x.se", 2: "no-at-sign", 3: "", 4: None}


def test_names(spark):
    values = ["John@#$ Doe", "Jo9 O'Lin", "Zoë  Lin", "   ", "9 Ann", "a\t\tb\nc", None]
    out = apply(spark, clean_name, values)
    assert out == {0: "John Doe", 1: "Jo OLin", 2: "Zo Lin", 3: "", 4: "Ann", 5: "a b c", 6: None}


def test_phones(spark):
    values = [
        "123.456.7890", "(999)-999-9999 x123", "9876543210", "+1-800-123-4567", "517.555.0152 x9",
        "555-0152", "#N/A", "", None, "212555123499", "1 406 555 0108", "5175550152#12", "X5175550152",
    ]
    out = apply(spark, normalize_phone, values)
    assert out == {
        0: "123-456-7890", 1: "999-999-9999", 2: "987-654-3210", 3: "800-123-4567", 4: "517-555-0152",
        5: None, 6: None, 7: None, 8: None, 9: "212-555-1234", 10: "406-555-0108", 11: "517-555-0152", 12: None,
    }


def test_postal_codes(spark):
    values = ["10001", "02134", "12345.0", "12345-6789", "none", "", None, " 60616 ", "-12.9", "99999999999"]
    out = apply(spark, postal_code_or_null, values)
    assert out == {0: 10001, 1: 2134, 2: 12345, 3: None, 4: None, 5: None, 6: None, 7: 60616, 8: -12, 9: None}


def test_list_prices(spark):
    values = ["99.99", "100", "n/a", "-5.00", "1.2e2", "$9.99", ".50", "1,299.00", "", " 12", None, "7."]
    out = apply(spark, list_price_or_zero, values)
    assert out == {0: 99.99, 1: 100.0, 2: 0.0, 3: 0.0, 4: 0.0, 5: 0.0, 6: 0.0, 7: 0.0, 8: 0.0, 9: 0.0, 10: 0.0, 11: 0.0}


def test_amounts(spark):
    values = ["-12.5", "1.5e2", "7", " 3.25 ", "n/a", "NaN", "Infinity", "$12.50", "1,234.50", "", None, "1e400", "12.345"]
    out = apply(spark, amount_or_zero, values)
    assert out == {
        0: -12.5, 1: 150.0, 2: 7.0, 3: 3.25, 4: 0.0, 5: 0.0, 6: 0.0, 7: 0.0, 8: 0.0, 9: 0.0, 10: 0.0, 11: 0.0, 12: 12.345,
    }


def test_quantities(spark):
    values = ["2", "2.7", "-3", " 4 ", "many", "", None, "-2.7", "99999999999"]
    out = apply(spark, quantity_or_zero, values)
    assert out == {0: 2, 1: 2, 2: -3, 3: 4, 4: 0, 5: 0, 6: 0, 7: -2, 8: 0}


def test_discounts(spark):
    values = [0.15, 1.2, -0.1, None, 1.0, 0.0, float("nan"), 20.0, -0.0]
    out = apply(spark, discount_or_zero, values, "double")
    assert out == {0: 0.15, 1: 0.0, 2: 0.0, 3: 0.0, 4: 1.0, 5: 0.0, 6: 0.0, 7: 0.0, 8: 0.0}
    assert str(out[8]) == "0.0"


def test_dates(spark):
    values = ["1/1/2024", "15/1/2024", "31/2/2024", "03/07/2022", "2022-07-03", "3/7/22", " 3/7/2022", "7/13/2022", "unknown", "", None]
    out = apply(spark, day_first_date, values)
    d = dt.date
    assert out == {
        0: d(2024, 1, 1), 1: d(2024, 1, 15), 2: None, 3: d(2022, 7, 3), 4: None, 5: None, 6: None, 7: None,
        8: None, 9: None, 10: None,
    }


def test_rounding_halves_away_from_zero(spark):
    values = [12.345, -1.505, 1.005, 100.1267, 50.4589, -0.001, 0.0, 2.675]
    out = apply(spark, round_money, values, "double")
    assert out == {0: 12.35, 1: -1.51, 2: 1.01, 3: 100.13, 4: 50.46, 5: 0.0, 6: 0.0, 7: 2.68}
    assert str(out[5]) == "0.0"


# ---------------------------------------------------------------- properties

texts = st.one_of(st.none(), st.text(max_size=30))
PROPS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@PROPS
@given(st.lists(texts, min_size=1, max_size=20))
def test_string_rules_are_idempotent(spark, values):
    for rule in (trim_spaces, normalize_email, clean_name):
        once = apply(spark, rule, values)
        twice = apply(spark, rule, list(once.values()))
        assert once == twice


@PROPS
@given(st.lists(texts, min_size=1, max_size=20))
def test_phones_are_null_or_well_formed(spark, values):
    out = apply(spark, normalize_phone, values)
    for v in out.values():
        assert v is None or (len(v) == 12 and v[3] == "-" and v[7] == "-" and v.replace("-", "").isdigit())
    again = apply(spark, normalize_phone, list(out.values()))
    assert again == out


@PROPS
@given(st.lists(texts, min_size=1, max_size=20))
def test_numeric_rules_never_raise_and_keep_laws(spark, values):
    prices = apply(spark, list_price_or_zero, values)
    assert all(v is not None and v >= 0 for v in prices.values())
    amounts = apply(spark, amount_or_zero, values)
    assert all(v is not None for v in amounts.values())
    quantities = apply(spark, quantity_or_zero, values)
    assert all(v is not None for v in quantities.values())
    apply(spark, postal_code_or_null, values)
    apply(spark, day_first_date, values)


@PROPS
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)), min_size=1, max_size=20))
def test_discounts_in_unit_interval(spark, values):
    out = apply(spark, discount_or_zero, values, "double")
    assert all(0.0 <= v <= 1.0 for v in out.values())


@PROPS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6), min_size=1, max_size=20))
def test_rounding_laws(spark, values):
    out = apply(spark, round_money, values, "double")
    for i, v in enumerate(values):
        assert abs(out[i] - v) <= 0.005 + 1e-9
    assert apply(spark, round_money, list(out.values()), "double") == out


def test_rules_ignore_ansi_mode(spark):
    values = ["bad", "2.7", "1e3", None, "31/2/2024"]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(
                (
                    apply(spark, quantity_or_zero, values),
                    apply(spark, amount_or_zero, values),
                    apply(spark, day_first_date, values),
                    apply(spark, postal_code_or_null, values),
                )
            )
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
