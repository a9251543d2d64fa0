"""Numeric rules: validated casts with defaults, discount reset and money rounding.

Every parse goes through a full-text pattern and ``try_cast``, so results do not depend on
ANSI mode and bad text never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# List price: one or more ASCII digits, optionally a dot and one or more digits, nothing else.
LIST_PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# Amount: optional sign, digits with optional fraction (or a bare fraction), optional exponent,
# inside optional outer white space.
AMOUNT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# Integer text with an optional fraction to truncate, inside optional outer white space.
INTEGER_PART_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*\z"


_INF = float("inf")


def _finite_or_null(x: Column) -> Column:
    """``x`` when finite, else NULL. NaN sorts above infinity in Spark, so one comparison covers both;
    ``x`` is evaluated once because it sits in the always-evaluated condition."""
    return F.when(F.abs(x) < F.lit(_INF), x)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _is_number(c: Column) -> Column:
    """Whether the column has a numeric type. Spark settles this when it plans, so no row is tested."""
    return F.typeof(c).rlike("^(tinyint|smallint|int|bigint|float|double|decimal)")


def _parsed_list_price(c: Column) -> Column:
    t, number = _as_text(c), c.try_cast("double")
    stated = F.when(_is_number(c), F.when(number >= 0, number + F.lit(0.0)))
    return _finite_or_null(stated.when(t.rlike(LIST_PRICE_PATTERN), t.try_cast("double")))


def list_price_valid(c: Column) -> Column:
    """True for a plain unsigned decimal with a finite value, as untrimmed text or as a number."""
    return _parsed_list_price(c).isNotNull()


def list_price_or_zero(c: Column) -> Column:
    """Plain unsigned decimal text, or a number of at least 0, gives its value; everything else (NULL included) gives 0.0."""
    return F.coalesce(_parsed_list_price(c), F.lit(0.0))


# Outer white space around amounts: space, tab, line feed, carriage return, form feed, vertical tab.
AMOUNT_SPACE = " \t\n\r\f\u000b"


def _parsed_amount(c: Column) -> Column:
    t = _as_text(c)
    number = F.when(_is_number(c), c.try_cast("double"))
    return _finite_or_null(number.when(t.rlike(AMOUNT_PATTERN), F.trim(t, F.lit(AMOUNT_SPACE)).try_cast("double")))


def amount_valid(c: Column) -> Column:
    """True when the text, without outer white space, is a signed decimal (optional exponent) with a finite value."""
    return _parsed_amount(c).isNotNull()


def amount_or_zero(c: Column) -> Column:
    """Signed decimal text with optional exponent gives its finite value; anything else gives 0.0."""
    return F.coalesce(_parsed_amount(c), F.lit(0.0))


def integer_part_or_null(c: Column) -> Column:
    """Integer part of a number, or of integer or plain decimal text, truncated toward zero, when it fits in 32 bits."""
    return F.when(_is_number(c), c.try_cast("int")).otherwise(F.regexp_extract(_as_text(c), INTEGER_PART_PATTERN, 1).try_cast("int"))


def postal_code_or_null(c: Column) -> Column:
    """Postal code text to its integer part; ZIP+4, words, empty text and NULL give NULL."""
    return integer_part_or_null(c)


def quantity_or_zero(c: Column) -> Column:
    """Quantity text to an integer (truncating a fraction); invalid, NULL or out of range gives 0."""
    return F.coalesce(integer_part_or_null(c), F.lit(0))


def discount_or_zero(c: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Keep a discount, a number or an amount as text, within ``[low, high]``; otherwise reset (not clamp) to 0.0."""
    d = _parsed_amount(c)
    return F.when(d.between(low, high), d + F.lit(0.0)).otherwise(F.lit(0.0))


def round_money(c: Column, places: int = 2) -> Column:
    """Round half away from zero on the shortest decimal text of the value; -0.0 becomes 0.0."""
    return F.round(c, places) + F.lit(0.0)


# Amounts from here on have no exact cents in a double.
AMOUNT_LIMIT = 9e13


def cents(c: Column) -> Column:
    """Whole cents of an amount already rounded to two places, as an exact ``bigint``.

    An amount of ``AMOUNT_LIMIT`` or more stops the job, in ANSI mode or not; a total would be wrong.
    """
    too_large = F.raise_error(F.concat(F.lit("amount too large for an exact total in cents: "), c.cast("string")))
    return F.when(F.abs(c) >= F.lit(AMOUNT_LIMIT), too_large).otherwise(F.round(c * F.lit(100.0)).cast("bigint"))


def from_cents(c: Column) -> Column:
    """Exact cent total back to a double (the nearest double to the decimal amount)."""
    return c.cast("double") / F.lit(100.0)


def money_sum(c: Column) -> Column:
    """Exact sum of amounts rounded to cents, returned as double."""
    return from_cents(F.sum(cents(c)))
