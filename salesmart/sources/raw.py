"""Raw landed tables: the three source exports as the loader stores them (one Parquet table each)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.headers import with_normalized_headers

# Dataset name -> landed raw table name.
RAW_TABLES = {
    "products": "products_raw",
    "customers": "customers_raw",
    "orders": "order_lines_raw",
}


def _table(dataset: str) -> str:
    """Datasets beyond the three exports, such as ``web_orders``, are stored as ``<dataset>_raw``."""
    return RAW_TABLES.get(dataset, f"{dataset}_raw")


def read_landed(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """One landed raw table exactly as stored; a missing table fails naming dataset and path."""
    path = f"{source_dir}/{_table(dataset)}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"source {dataset!r} not found at {path}") from e
        raise


def read_raw(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """One landed raw table under normalized headers."""
    return with_normalized_headers(read_landed(spark, source_dir, dataset), _table(dataset))


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All three landed raw tables by dataset name."""
    return {name: read_raw(spark, source_dir, name) for name in RAW_TABLES}
