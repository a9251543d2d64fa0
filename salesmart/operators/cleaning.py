"""Silver cleaners for the three sources.

Each cleaner is one projection (``withColumns``) plus one filter, so Catalyst collapses the whole
chain into a single codegen stage over the scan. A table missing a column its cleaner needs
fails naming the table and the columns; uncleaned data is never passed on. Columns that a cleaner
does not know pass through unchanged, before the loader's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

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
    trim_spaces,
)
from salesmart.functions.dates import utc_date
from salesmart.functions.headers import with_normalized_headers
from salesmart.session import dealt

# Sheet of the customer workbook that holds customer rows.
CUSTOMER_SHEET = "Worksheet"

PRODUCT_COLUMNS = ["product_id", "category", "sub_category", "product_name", "state", "price_per_product"]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "email", "phone", "address", "segment",
    "country", "city", "state", "postal_code", "region",
]
ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "product_id", "quantity", "price", "discount", "profit",
]
LOADER_COLUMNS = ["source_file", "ingested_at"]


def require_columns(df: DataFrame, columns: list[str], table: str) -> None:
    """Fail when ``df`` lacks any of ``columns``, naming the table and what is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing required columns {missing}")


def present(c: Column) -> Column:
    """An id that is neither NULL nor empty after trimming outer spaces."""
    return F.coalesce(trim_spaces(c) != "", F.lit(False))


def _passthrough(df: DataFrame, columns: list[str]) -> list[str]:
    return [c for c in df.columns if c not in [*columns, *LOADER_COLUMNS]] + [c for c in LOADER_COLUMNS if c in df.columns]


def _date_rule(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.col(name)
    if isinstance(dtype, T.TimestampType):
        return utc_date(F.col(name))
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(name)
    return day_first_date(F.col(name))


def _phone_rule(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.NumericType):
        return normalize_phone(F.col(name).cast("bigint").cast("string"))
    return normalize_phone(F.col(name))


def clean_products(df: DataFrame) -> DataFrame:
    """Trim text, validate list prices, drop rows lacking an id, category, sub-category or name."""
    require_columns(df, PRODUCT_COLUMNS, "products")
    keep = present(F.col("product_id"))
    for c in ["category", "sub_category", "product_name"]:
        keep = keep & F.col(c).isNotNull()
    cleaned = df.filter(keep).withColumns(
        {
            **{c: trim_spaces(F.col(c)) for c in ["product_id", "category", "sub_category", "product_name", "state"]},
            "price_per_product": list_price_or_zero(F.col("price_per_product")),
        }
    )
    return cleaned.select(*PRODUCT_COLUMNS, *_passthrough(df, PRODUCT_COLUMNS))


def customer_sheet(df: DataFrame, sheet: str = CUSTOMER_SHEET) -> DataFrame:
    """Rows of the customer sheet; a table without a ``sheet`` column is all customer rows."""
    if "sheet" in df.columns:
        return df.filter(F.col("sheet") == sheet)
    return df


def clean_customers(df: DataFrame, sheet: str = CUSTOMER_SHEET) -> DataFrame:
    """Keep the customer sheet; normalize names, e-mails, phones and postal codes; require id and name."""
    require_columns(df, CUSTOMER_COLUMNS, "customers")
    rows = customer_sheet(df, sheet).filter(present(F.col("customer_id")) & F.col("customer_name").isNotNull())
    cleaned = rows.withColumns(
        {
            **{c: trim_spaces(F.col(c)) for c in ["customer_id", "address", "segment", "country", "city", "state", "region"]},
            "customer_name": clean_name(F.col("customer_name")),
            "email": normalize_email(F.col("email")),
            "phone": _phone_rule(rows, "phone"),
            "postal_code": postal_code_or_null(F.col("postal_code")),
        }
    )
    return cleaned.select(*CUSTOMER_COLUMNS, *_passthrough(df.drop("sheet"), CUSTOMER_COLUMNS))


def drop_missing_required(df: DataFrame) -> DataFrame:
    """Raw order lines carrying an order id, a customer id and a product id (spaces-only counts as missing)."""
    require_columns(df, ["order_id", "customer_id", "product_id"], "orders")
    return df.filter(present(F.col("order_id")) & present(F.col("customer_id")) & present(F.col("product_id")))


def clean_orders(df: DataFrame) -> DataFrame:
    """Trim ids, parse dates and numbers with defaults, reset invalid discounts, require three ids.

    There is no chronology check: ship dates before order dates and NULL dates stay. Exports without
    a ``row_id`` are accepted and stay without one.
    """
    require_columns(df, ORDER_COLUMNS[1:], "orders")
    rows = drop_missing_required(df)
    cleaned = rows.withColumns(
        {
            **{c: trim_spaces(F.col(c)) for c in ["order_id", "customer_id", "product_id", "ship_mode"]},
            "order_date": _date_rule(rows, "order_date"),
            "ship_date": _date_rule(rows, "ship_date"),
            "quantity": quantity_or_zero(F.col("quantity")),
            "price": amount_or_zero(F.col("price")),
            "discount": discount_or_zero(F.col("discount")),
            "profit": amount_or_zero(F.col("profit")),
            **({"row_id": F.col("row_id").cast("bigint")} if "row_id" in df.columns else {}),
        }
    )
    return cleaned.select(*[c for c in ORDER_COLUMNS if c in df.columns], *_passthrough(df, ORDER_COLUMNS))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (NULLs equal), in partitions of bounded size."""
    return dealt(df, *df.columns).dropDuplicates()


CLEANERS = {
    "products": clean_products,
    "customers": clean_customers,
    "orders": clean_orders,
}


def standardize(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Normalize headers of every table, then apply the cleaner matching its name.

    Tables with no cleaner get header normalization only.
    """
    out = {}
    for name, df in tables.items():
        df = with_normalized_headers(df, name)
        cleaner = CLEANERS.get(name)
        out[name] = cleaner(df) if cleaner else df
    return out
