"""Full refresh: raw sources to bronze, silver and gold tables and the four profit reports.

Each layer is built from the stored layer before it, so every layer is read back from Parquet
(column-pruned, with pushed-down filters) rather than recomputed from the raw files. Silver
order lines and both gold tables are partitioned by order year, which lets the incremental
jobs rewrite only the years a batch touches. Tables change from version to version, so a run that stops
leaves the last whole one of each, and a rerun replaces them all.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.headers import with_normalized_headers
from salesmart.operators import marts, quality, reports
from salesmart.operators.cleaning import CLEANERS, clean_customers, clean_orders, clean_products
from salesmart.operators.dimensions import customer_dimension, product_dimension, silver_orders
from salesmart.sources.files import Source, extract_sources
from salesmart.sources.tables import Lakehouse, append_rows, current, read_table, replace_values, write_table

SILVER_ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id",
    "quantity", "price", "discount", "profit", "source_file", "ingested_at",
]
PRODUCT_COLUMNS = [
    "product_id", "category", "sub_category", "product_name", "state", "price_per_product", "source_file", "ingested_at",
]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "email", "phone", "address", "segment", "country", "city", "state",
    "postal_code", "region", "source_file", "ingested_at",
]
AGGREGATE_COLUMNS = ["order_year", "category", "sub_category", "customer_name", "total_profit"]
YEAR = "order_year"
DATASETS = ("products", "customers", "orders")
SILVER_TABLES = {"products": PRODUCT_COLUMNS, "customers": CUSTOMER_COLUMNS, "orders": SILVER_ORDER_COLUMNS}


def with_year(orders: DataFrame) -> DataFrame:
    """Add the partition column: calendar year of the order date (NULL for undated lines)."""
    return orders.withColumn(YEAR, F.year("order_date").cast("int"))


def stored_summary(spark: SparkSession, house: Lakehouse, layer: str, tables: list[str], with_columns: bool) -> DataFrame:
    """Stored row count (and column count) per table, read back from storage."""
    parts = []
    for t in tables:
        df = read_table(spark, house, layer, t)
        cols = [F.lit(len(df.columns)).cast("int").alias("columns")] if with_columns else []
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("dataset"), "rows", *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- bronze


def bronze_ingest(spark: SparkSession, house: Lakehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Store each raw source unchanged (repeats, all sheets and dirt included); report what was stored."""
    for name in DATASETS:
        write_table(spark, house, "bronze", name, raw[name])
    return stored_summary(spark, house, "bronze", list(DATASETS), with_columns=True)


def add_bronze_files(spark: SparkSession, house: Lakehouse, dataset: str, rows: DataFrame) -> None:
    """Store the rows of some export files; what bronze has of the same files is replaced, so files can come in any order, or twice."""
    files = [r[0] for r in rows.select("source_file").distinct().collect()]
    replace_values(spark, house, "bronze", dataset, rows, "source_file", files)


def read_bronze(spark: SparkSession, house: Lakehouse) -> dict[str, DataFrame]:
    return {n: with_normalized_headers(read_table(spark, house, "bronze", n), n) for n in DATASETS}


# ---------------------------------------------------------------- silver


def silver_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Product and customer dimensions and current order lines from normalized raw tables."""
    return {
        "products": product_dimension(clean_products(raw["products"])),
        "customers": customer_dimension(clean_customers(raw["customers"])),
        "orders": silver_orders(clean_orders(raw["orders"])),
    }


def write_silver(spark: SparkSession, house: Lakehouse, silver: dict[str, DataFrame]) -> None:
    write_table(spark, house, "silver", "products", silver["products"])
    write_table(spark, house, "silver", "customers", silver["customers"])
    write_table(spark, house, "silver", "orders", with_year(silver["orders"]), YEAR)


def silver_refresh(spark: SparkSession, house: Lakehouse) -> DataFrame:
    """Build the three silver tables from the stored bronze tables and store them."""
    write_silver(spark, house, silver_tables(read_bronze(spark, house)))
    return stored_summary(spark, house, "silver", list(DATASETS), with_columns=False)


def read_silver(spark: SparkSession, house: Lakehouse) -> dict[str, DataFrame]:
    """The stored silver tables under their table columns; a missing one fails naming it."""
    return {n: read_table(spark, house, "silver", n, cols) for n, cols in SILVER_TABLES.items()}


# ---------------------------------------------------------------- gold


def silver_versions(spark: SparkSession, house: Lakehouse) -> dict[str, int]:
    """The current version of each silver table, which gold tables note as what they were built from."""
    found = {n: current(spark, house, "silver", n) for n in SILVER_TABLES}
    return {n: v.number for n, v in found.items() if v}


def write_gold(spark: SparkSession, house: Lakehouse) -> None:
    """Build both gold tables from the stored silver tables; the aggregate reads the stored fact."""
    built_from = silver_versions(spark, house)
    enriched = marts.build_gold(read_silver(spark, house))["enriched_orders"]
    write_table(spark, house, "gold", "enriched_orders", with_year(enriched), YEAR)
    aggregate = marts.aggregated_profit(read_table(spark, house, "gold", "enriched_orders"))
    write_table(spark, house, "gold", "aggregated_profit", aggregate.select(*AGGREGATE_COLUMNS), YEAR, built_from)


def read_aggregate(spark: SparkSession, house: Lakehouse) -> DataFrame:
    return read_table(spark, house, "gold", "aggregated_profit", AGGREGATE_COLUMNS)


def gold_refresh(spark: SparkSession, house: Lakehouse) -> DataFrame:
    """Build and store both gold tables from the stored silver tables; return the stored aggregate."""
    write_gold(spark, house)
    return read_aggregate(spark, house)


# ---------------------------------------------------------------- reports


def report_tables(spark: SparkSession, house: Lakehouse) -> DataFrame:
    """The four profit reports in SQL over the stored gold aggregate, tagged by report."""
    return reports.profit_reports_sql(spark, house.name("gold", "aggregated_profit"))


def full_refresh(spark: SparkSession, house: Lakehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Raw sources to bronze, silver, gold and the stored reports, replacing earlier outputs.

    Returns the stored gold aggregate.
    """
    bronze_ingest(spark, house, raw)
    silver_refresh(spark, house)
    gold_refresh(spark, house)
    write_table(spark, house, "gold", "profit_reports", report_tables(spark, house))
    return read_aggregate(spark, house)


def refresh_from_files(spark: SparkSession, house: Lakehouse, sources: dict[str, Source], base: str) -> DataFrame:
    """Product CSV files, customer workbooks and order JSON files to all layers; returns the stored profit reports.

    Rows take their ``source_file``, relative to the folder ``base``, and their load time from the files, so
    the order in which files are read doesn't matter. A missing source fails before anything is stored, naming dataset
    and path; a file that can't be read whole fails the run by name, and bronze keeps what it had.
    """
    full_refresh(spark, house, extract_sources(spark, sources, base))
    return read_table(spark, house, "gold", "profit_reports")


def refresh_with_repeats(spark: SparkSession, house: Lakehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Silver and gold tables that keep repeated and superseded records; returns the stored aggregate.

    Each order row counts once for every pair of a customer row and a product row with its ids. Beside the usual
    refresh this shows how much profit repeats add.
    """
    for name, clean in CLEANERS.items():
        write_table(spark, house, "silver", name, clean(raw[name]))
    silver = read_silver(spark, house)
    enriched = marts.enriched_with_repeats(silver["orders"], silver["customers"], silver["products"])
    write_table(spark, house, "gold", "enriched_orders", with_year(enriched), YEAR)
    aggregate = marts.aggregated_profit_with_repeats(read_table(spark, house, "gold", "enriched_orders"))
    write_table(spark, house, "gold", "aggregated_profit", aggregate.select(*AGGREGATE_COLUMNS), YEAR)
    return read_aggregate(spark, house)


# ---------------------------------------------------------------- quality tables


class QuarantineMismatch(AssertionError):
    """Quarantined rows plus cleaned rows do not add up to the raw rows."""


def quarantine(spark: SparkSession, house: Lakehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Store every raw row the cleaners reject, with its reason, and return the stored table.

    Fails when, for a dataset, stored quarantined rows plus the cleaner's rows differ from the
    raw rows; only three per-dataset counts reach the driver for that check.
    """
    write_table(spark, house, "silver", "quarantine", quality.rejected_rows(raw))
    stored = read_table(spark, house, "silver", "quarantine")
    parts = []
    for name in DATASETS:
        q = stored.filter(F.col("dataset") == name).agg(F.count(F.lit(1)).alias("n"))
        c = CLEANERS[name](raw[name]).agg(F.count(F.lit(1)).alias("n"))
        r = raw[name].agg(F.count(F.lit(1)).alias("n"))
        parts.append(q.crossJoin(c.withColumnRenamed("n", "c")).crossJoin(r.withColumnRenamed("n", "r")).select(
            F.lit(name).alias("dataset"), "n", "c", "r"
        ))
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2]).collect()
    bad = [(row["dataset"], row["n"], row["c"], row["r"]) for row in counts if row["n"] + row["c"] != row["r"]]
    if bad:
        raise QuarantineMismatch(f"quarantined + cleaned != raw for (dataset, quarantined, cleaned, raw): {bad}")
    return stored


def quality_summary(spark: SparkSession, house: Lakehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Append this run's per-check quality counts, stamped with the run's time, to the stored
    summary; return this run's dataset, check and rows."""
    silver = silver_orders(clean_orders(raw["orders"]))
    run_at = datetime.now(timezone.utc)
    counts = quality.quality_counts(raw, silver_rows=silver).withColumn("run_at", F.lit(run_at))
    append_rows(spark, house, "silver", "quality_summary", counts)
    stored = read_table(spark, house, "silver", "quality_summary")
    return stored.filter(F.col("run_at") == F.lit(run_at)).select("dataset", "check", "rows")
