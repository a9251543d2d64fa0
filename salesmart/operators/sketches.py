"""Approximate aggregates with small, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.marts import with_order_year

# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most 1/accuracy of the group's lines.
QUANTILE_ACCURACY = 10_000


def customer_sketches_per_year(enriched: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of customer ids per order year; sketches of partitions or days union exactly."""
    return with_order_year(enriched).groupBy("order_year").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch")
    )


def approx_distinct_customers_per_year(enriched: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per order year (NULL year included) from HLL sketches."""
    return customer_sketches_per_year(enriched, lg_k).select(
        "order_year", F.hll_sketch_estimate("sketch").cast("double").alias("customers_estimate")
    )


def approx_profit_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Lines and approximate p50, p90 and p99 of rounded line profit per category."""
    q = F.percentile_approx("rounded_profit", [0.5, 0.9, 0.99], accuracy)
    agg = enriched.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return agg.select(
        "category", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
