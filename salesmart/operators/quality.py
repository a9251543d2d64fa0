"""Data quality: what cleaning rejects, nulls, defaults or supersedes, per source file and id.

Every count is a grouped aggregate over the raw rows; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import day_first_date, normalize_phone, postal_code_or_null
from salesmart.functions.headers import normalize_headers
from salesmart.functions.numbers import amount_valid, integer_part_or_null, list_price_valid
from salesmart.operators.analytics import utc_date
from salesmart.operators.cleaning import CUSTOMER_SHEET, present, standardize
from salesmart.session import dealt

DATASETS = ("products", "customers", "orders")

# Checks reported per dataset, in report order.
QUALITY_CHECKS = {
    "products": ["missing_id", "missing_field", "price_defaulted"],
    "customers": ["other_sheet", "missing_id", "missing_field", "phone_nulled", "postal_nulled"],
    "orders": [
        "missing_id", "order_date_nulled", "ship_date_nulled", "price_defaulted", "profit_defaulted",
        "quantity_defaulted", "discount_reset", "superseded",
    ],
}


def rejection_reason(dataset: str, df: DataFrame) -> Column:
    """First reason the dataset's cleaner drops a raw row, or NULL when it keeps it."""
    if dataset == "products":
        return (
            F.when(~present(F.col("product_id")), "missing_id")
            .when(
                F.col("category").isNull() | F.col("sub_category").isNull() | F.col("product_name").isNull(),
                "missing_field",
            )
        )
    if dataset == "customers":
        return (
            F.when(F.coalesce(F.col("sheet") != CUSTOMER_SHEET, F.lit(True)), "other_sheet")
            .when(~present(F.col("customer_id")), "missing_id")
            .when(F.col("customer_name").isNull(), "missing_field")
        )
    if dataset == "orders":
        return F.when(
            ~(present(F.col("order_id")) & present(F.col("customer_id")) & present(F.col("product_id"))),
            "missing_id",
        )
    raise ValueError(f"unknown dataset {dataset!r}")


def row_key(dataset: str) -> Column:
    """Raw identity of a rejected row: product id, customer id, or row id as decimal text."""
    return {"products": F.col("product_id"), "customers": F.col("customer_id")}.get(
        dataset, F.col("row_id").cast("string")
    )


def rejected_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw row a cleaner rejects, with its first reason; repeats kept."""
    parts = []
    for name in DATASETS:
        df = raw[name]
        parts.append(
            df.select(
                F.lit(name).alias("dataset"),
                row_key(name).alias("row_key"),
                rejection_reason(name, df).alias("reason"),
                "source_file",
            ).filter(F.col("reason").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _flag(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _not_null_invalid(raw: Column, valid: Column) -> Column:
    return raw.isNotNull() & ~F.coalesce(valid, F.lit(False))


def quality_counts(raw: dict[str, DataFrame], clean_rows: DataFrame | None = None, silver_rows: DataFrame | None = None) -> DataFrame:
    """Rows per dataset and check; every check is returned, zero counts included.

    Drop checks count raw rows under their first reason. Value checks count kept rows whose raw
    value is present but invalid. ``superseded`` is cleaned order lines minus silver order lines.
    """
    rows = []

    p = raw["products"].withColumn("_r", rejection_reason("products", raw["products"]))
    price = F.col("price_per_product")
    prod = p.agg(
        _flag(F.col("_r") == "missing_id").alias("missing_id"),
        _flag(F.col("_r") == "missing_field").alias("missing_field"),
        _flag(F.col("_r").isNull() & _not_null_invalid(price, list_price_valid(price))).alias("price_defaulted"),
    )
    rows.append(_unpivot(prod, "products"))

    c = raw["customers"].withColumn("_r", rejection_reason("customers", raw["customers"]))
    cust = c.agg(
        _flag(F.col("_r") == "other_sheet").alias("other_sheet"),
        _flag(F.col("_r") == "missing_id").alias("missing_id"),
        _flag(F.col("_r") == "missing_field").alias("missing_field"),
        _flag(F.col("_r").isNull() & F.col("phone").isNotNull() & normalize_phone(F.col("phone")).isNull()).alias("phone_nulled"),
        _flag(F.col("_r").isNull() & F.col("postal_code").isNotNull() & postal_code_or_null(F.col("postal_code")).isNull()).alias("postal_nulled"),
    )
    rows.append(_unpivot(cust, "customers"))

    o = raw["orders"].withColumn("_r", rejection_reason("orders", raw["orders"]))
    kept = F.col("_r").isNull()

    def amount_invalid(name: str) -> Column:
        return kept & _not_null_invalid(F.col(name), amount_valid(F.col(name)))

    d = F.col("discount").cast("double")
    orders = o.agg(
        _flag(F.col("_r") == "missing_id").alias("missing_id"),
        _flag(kept & F.col("order_date").isNotNull() & day_first_date(F.col("order_date")).isNull()).alias("order_date_nulled"),
        _flag(kept & F.col("ship_date").isNotNull() & day_first_date(F.col("ship_date")).isNull()).alias("ship_date_nulled"),
        _flag(amount_invalid("price")).alias("price_defaulted"),
        _flag(amount_invalid("profit")).alias("profit_defaulted"),
        _flag(kept & F.col("quantity").isNotNull() & integer_part_or_null(F.col("quantity")).isNull()).alias("quantity_defaulted"),
        _flag(kept & d.isNotNull() & (F.isnan(d) | ~d.between(0.0, 1.0))).alias("discount_reset"),
        _flag(kept).alias("_kept"),
    )
    if silver_rows is not None:
        silver_n = silver_rows.agg(F.count(F.lit(1)).alias("_silver"))
        orders = orders.crossJoin(silver_n)
    else:
        orders = orders.withColumn("_silver", F.col("_kept"))
    orders = orders.withColumn("superseded", (F.col("_kept") - F.col("_silver")).cast("bigint")).drop("_kept", "_silver")
    rows.append(_unpivot(orders, "orders"))

    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _unpivot(one_row: DataFrame, dataset: str) -> DataFrame:
    checks = QUALITY_CHECKS[dataset]
    return one_row.select(
        F.lit(dataset).alias("dataset"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in checks])).alias("s"),
    ).select("dataset", "s.check", "s.rows")


def load_audit(raw: dict[str, DataFrame], late_days: int = 7) -> DataFrame:
    """Per dataset and source file: load time, rows, exact repeats and (orders only) late lines.

    Repeats come from one grouping on all columns (in partitions of bounded size), then a second grouping
    per file over the much smaller distinct-row counts.
    """
    parts = []
    for name in DATASETS:
        df = raw[name]
        distinct_rows = dealt(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        if name == "orders":
            late = F.datediff(utc_date(F.col("ingested_at")), day_first_date(F.col("order_date"))) > late_days
            late_sum = F.sum(F.when(late, F.col("_n")).otherwise(0)).cast("bigint")
        else:
            late_sum = F.lit(None).cast("bigint")
        per_file = distinct_rows.groupBy("source_file").agg(
            F.max("ingested_at").alias("loaded_at"),
            F.sum("_n").cast("bigint").alias("rows"),
            (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
            late_sum.alias("late_lines"),
        )
        parts.append(per_file.select(F.lit(name).alias("dataset"), "source_file", "loaded_at", "rows", "repeated_rows", "late_lines"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_dimension_ids(clean_products_df: DataFrame, clean_customers_df: DataFrame) -> DataFrame:
    """Product and customer ids with two or more distinct cleaned rows (load columns ignored)."""
    parts = []
    for name, df, key in (("products", clean_products_df, "product_id"), ("customers", clean_customers_df, "customer_id")):
        attrs = [c for c in df.columns if c not in ("source_file", "ingested_at")]
        per_id = df.groupBy(key).agg(
            F.countDistinct(F.struct(*attrs)).alias("versions"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("ingested_at").alias("loads"),
        )
        parts.append(
            per_id.filter(F.col("versions") >= 2).select(
                F.lit(name).alias("dataset"), F.col(key).alias("id"), "versions", "rows", "loads"
            )
        )
    return parts[0].unionByName(parts[1])


def header_report(spark: SparkSession, raw_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per raw table and column: 1-based position, stored header and normalized header.

    Only schemas are read; the result is built from metadata, not data.
    """
    rows = []
    for table, df in raw_tables.items():
        for i, (orig, new) in enumerate(zip(df.columns, normalize_headers(df.columns, table)), start=1):
            rows.append((table, i, orig, new))
    return spark.createDataFrame(
        rows, "table_name string, position int, original_name string, normalized_name string"
    )


def standardize_report(landed: dict[str, DataFrame]) -> DataFrame:
    """Rows in (all raw rows) and out (cleaned rows, repeats kept) per dataset.

    Headers are normalized and the cleaners run over the tables; rows in are observed on the way, so each table is
    read once. A table lacking a column its cleaner needs fails naming it.
    """
    seen = {name: Observation(f"{name} rows") for name in landed}
    cleaned = standardize({name: df.observe(seen[name], F.count(F.lit(1)).alias("rows")) for name, df in landed.items()})
    rows = [(name, seen[name], df.count()) for name, df in cleaned.items()]
    return next(iter(landed.values())).sparkSession.createDataFrame(
        [(name, observed.get["rows"], out) for name, observed, out in rows], "dataset string, rows_in bigint, rows_out bigint"
    )
