"""One gold fact and one aggregate over the lines of both order systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.numbers import money_sum
from salesmart.operators import marts
from salesmart.plans import refresh
from salesmart.sources.tables import Lakehouse, read_table, write_table

SYSTEM = "order_system"
ORDERS, WEB = "orders", "web"


def master_lines(orders: DataFrame, web_orders: DataFrame) -> DataFrame:
    """All lines of both gold facts with the system they came from; a column that one of them lacks is NULL there.

    Lines are never matched between systems, so equal order ids don't merge.
    """
    return orders.withColumn(SYSTEM, F.lit(ORDERS)).unionByName(web_orders.withColumn(SYSTEM, F.lit(WEB)), allowMissingColumns=True)


def aggregated_profit(master: DataFrame) -> DataFrame:
    """The gold aggregate with each system's exact profit beside the total; 0 where a group has no lines of a system."""
    of = lambda system: money_sum(F.when(F.col(SYSTEM) == system, F.col("rounded_profit")).otherwise(F.lit(0.0)))
    return marts.with_order_year(master).groupBy(*marts.AGGREGATE_KEYS).agg(
        of(ORDERS).alias("order_profit"), of(WEB).alias("web_profit"), money_sum(F.col("rounded_profit")).alias("total_profit")
    )


def refresh_all_orders(spark: SparkSession, house: Lakehouse, orders: DataFrame, web_orders: DataFrame) -> DataFrame:
    """Store the master fact, its aggregate and the four profit reports over all sales; returns the stored aggregate.

    The aggregate is made from the stored fact and the reports from the stored aggregate. A rerun replaces all three.
    """
    write_table(spark, house, "gold", "all_orders", refresh.with_year(master_lines(orders, web_orders)), refresh.YEAR)
    aggregate = aggregated_profit(read_table(spark, house, "gold", "all_orders"))
    write_table(spark, house, "gold", "aggregated_profit", aggregate, refresh.YEAR)
    write_table(spark, house, "gold", "profit_reports", refresh.report_tables(spark, house))
    return read_table(spark, house, "gold", "aggregated_profit", aggregate.columns)
