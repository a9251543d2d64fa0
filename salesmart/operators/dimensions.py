"""Keep one current row per key: silver order lines and the curated product and customer dimensions.

Dimensions settle ties by all columns, with one grouped ``min`` over an ordering struct, so a
hot key shrinks to one row per input partition before the shuffle and no task holds all rows of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import dealt

_PICK = "_pick"


def _null_last_key(columns: list[str]) -> list[Column]:
    """Sort fields that order each column ascending with NULLs last."""
    fields = []
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return fields


def latest_per_key(df: DataFrame, key: str | list[str], order_by: str = "ingested_at") -> DataFrame:
    """One row per ``key``: rows with the latest ``order_by`` win; among those, the smallest row
    comparing columns in output order (binary text, numeric order), NULLs last.

    Rows with a NULL ``order_by`` lose to any row with a value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in df.columns if c not in keys]
    pick = F.struct(
        F.col(order_by).isNull().alias("t_null"),
        (F.lit(0) - F.unix_micros(F.col(order_by))).alias("t_desc"),
        *_null_last_key(columns),
    )
    chosen = df.groupBy(*keys).agg(F.min(pick).alias(_PICK))
    return chosen.select(
        *[F.col(c) if c in keys else F.col(f"{_PICK}.v{columns.index(c)}").alias(c) for c in df.columns]
    )


def product_dimension(clean_products_df: DataFrame) -> DataFrame:
    """One cleaned row per product id (ids compared exactly), latest export winning."""
    return latest_per_key(clean_products_df, "product_id")


def customer_dimension(clean_customers_df: DataFrame) -> DataFrame:
    """One cleaned row per customer id (trimmed, case kept), latest workbook winning."""
    return latest_per_key(clean_customers_df, "customer_id")


def silver_orders(clean_orders_df: DataFrame) -> DataFrame:
    """One current version per row id: the cleaned line of the latest load.

    Exact repeats collapse and a line re-sent in a later file replaces the earlier version. Lines of one
    load with one row id are copies, so only these two columns decide and the scan reads no more than
    what is asked for. Rows are sorted after the shuffle only, in partitions of bounded size.
    """
    newest = Window.partitionBy("row_id").orderBy(F.col("ingested_at").desc_nulls_last())
    return dealt(clean_orders_df, "row_id").withColumn(_PICK, F.row_number().over(newest)).filter(F.col(_PICK) == 1).drop(_PICK)
