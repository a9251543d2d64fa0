"""Order lines whose ids were mistyped: matched to the one customer or product that differs only in case or white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import round_money

_SMALL, _LARGE = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WHITE = "\t\n\x0b\x0c\r \xa0"


def folded_id(c: Column) -> Column:
    """An id with a-z as A-Z and without white space, no-break spaces and inner ones included."""
    return F.translate(c, _SMALL + _WHITE, _LARGE)


def _matched(lines: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Lines with the id that is meant by ``written_<key>``, and the dimension's columns.

    An id that the dimension has is taken as it stands; any other must be like exactly one. So a line
    matches one row at most, and one join on the folded id settles both cases.
    """
    folded, written = F.col("_folded"), F.col(f"written_{key}")
    alike = F.count(F.lit(1)).over(Window.partitionBy("_folded"))
    known = dimension.withColumn("_folded", folded_id(F.col(key))).withColumn("_alike", alike)
    found = lines.withColumn("_folded", folded_id(written)).join(known, "_folded")
    return found.filter((written == F.col(key)) | ((F.col("_alike") == 1) & (folded != ""))).drop("_folded", "_alike")


def recovered_order_lines(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines missing from the gold fact that belong in it once their ids are repaired.

    Both ids must be known after repair, and one of them at least was not before. Ids that are like several known ones stay
    unknown, as do ids of white space only.
    """
    lines = orders.select(
        "row_id", "order_date", F.col("customer_id").alias("written_customer_id"), F.col("product_id").alias("written_product_id"),
        round_money(F.col("profit")).alias("rounded_profit"),
    )
    with_customer = _matched(lines, customers.select("customer_id", "customer_name", "country"), "customer_id")
    repaired = _matched(with_customer, products.select("product_id", "category", "sub_category"), "product_id").filter(
        (F.col("customer_id") != F.col("written_customer_id")) | (F.col("product_id") != F.col("written_product_id"))
    )
    return repaired.select(
        "row_id", "order_date", "written_customer_id", "written_product_id", "customer_id", "product_id",
        "rounded_profit", "customer_name", "country", "category", "sub_category",
    )
