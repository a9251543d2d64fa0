"""Gold layer: the enriched order fact and the profit aggregate.

Dimensions grow with the business, so no join is forced to broadcast: adaptive execution
turns a join into a broadcast at run time when a side turns out small, and otherwise splits
skewed keys (one account can hold a tenth of all lines) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import cents, from_cents, round_money
from salesmart.functions.numbers import money_sum

ENRICHED_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id",
    "quantity", "price", "discount", "profit", "source_file", "ingested_at",
    "rounded_profit", "customer_name", "country", "category", "sub_category",
]
AGGREGATE_KEYS = ["order_year", "category", "sub_category", "customer_name"]


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with a known customer (exact id match), with customer name and country."""
    dim = customers.select("customer_id", "customer_name", "country")
    return orders.select("row_id", "customer_id").join(dim, "customer_id", "inner").select(
        "row_id", "customer_id", "customer_name", "country"
    )


def join_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with a known product (exact id match), with category and sub-category."""
    dim = products.select("product_id", "category", "sub_category")
    return orders.select("row_id", "product_id").join(dim, "product_id", "inner").select(
        "row_id", "product_id", "category", "sub_category"
    )


def enriched_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, extra_customer_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Current order lines matching both a customer and a product, with rounded profit and labels.

    Both dimensions carry a ``state`` column, so each is narrowed to the columns the fact needs
    before joining; the scan then reads only those columns. ``extra_customer_columns`` (such as
    region and segment) ride along in the same join, so no analysis joins the fact twice. Order columns
    beyond the usual ones are kept, unless they bear the name of a column that is added here.
    """
    cust = customers.select("customer_id", "customer_name", "country", *extra_customer_columns)
    prod = products.select("product_id", "category", "sub_category")
    others = [c for c in orders.columns if c not in [*ENRICHED_COLUMNS, "order_year", *extra_customer_columns]]
    order_cols = [c for c in [*ENRICHED_COLUMNS[:11], *others, *ENRICHED_COLUMNS[11:13]] if c in orders.columns]
    joined = orders.select(*order_cols).join(cust, "customer_id", "inner").join(prod, "product_id", "inner")
    return joined.withColumn("rounded_profit", round_money(F.col("profit"))).select(
        *order_cols, "rounded_profit", "customer_name", "country", "category", "sub_category", *extra_customer_columns
    )


def dealt_by_order(enriched: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the lines, dealt out by customer and order.

    Grouped by customer as the join with the customers leaves them, all lines of one account would stay in one task,
    however many they are. Dealt out, they are added up in many, and the join can split them as well.
    """
    return enriched.select("customer_id", "order_id", *columns).repartition("customer_id", "order_id")


def with_order_year(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("order_year", F.year("order_date").cast("int"))


def aggregated_profit(enriched: DataFrame) -> DataFrame:
    """Exact profit (sum of rounded line profits, in cents) by order year, category, sub-category
    and customer name. NULL and empty texts and a NULL year are groups of their own."""
    return (
        with_order_year(enriched)
        .groupBy(*AGGREGATE_KEYS)
        .agg(money_sum(F.col("rounded_profit")).alias("total_profit"))
    )


def _distinct_rows(dimension: DataFrame, columns: list[str], count: str) -> DataFrame:
    return dimension.groupBy(*columns).agg(F.count(F.lit(1)).alias(count))


def enriched_with_repeats(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with every customer row and every product row of its ids, however often an id is there.

    Gold lines that would be equal are one row, with their number in ``copies``: a line of a product that was exported a
    hundred times unchanged is still one row.
    """
    customers = _distinct_rows(customers, ["customer_id", "customer_name", "country"], "_customer_rows")
    products = _distinct_rows(products, ["product_id", "category", "sub_category"], "_product_rows")
    joined = orders.join(customers, "customer_id").join(products, "product_id")
    copies = F.col("_customer_rows") * F.col("_product_rows")
    return joined.withColumns({"rounded_profit": round_money(F.col("profit")), "copies": copies}).select(*ENRICHED_COLUMNS, "copies")


def aggregated_profit_with_repeats(enriched: DataFrame) -> DataFrame:
    """:func:`aggregated_profit` over lines that count ``copies`` times; totals beyond a ``bigint`` of cents are exact as well."""
    total = F.sum(cents(F.col("rounded_profit")).cast("decimal(20,0)") * F.col("copies").cast("decimal(18,0)"))
    return with_order_year(enriched).groupBy(*AGGREGATE_KEYS).agg(from_cents(total).alias("total_profit"))


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Both gold tables from the three silver tables; a missing input fails naming it."""
    for name in ("orders", "customers", "products"):
        if name not in silver:
            raise KeyError(f"silver table {name!r} is missing")
    enriched = enriched_orders(silver["orders"], silver["customers"], silver["products"])
    return {"enriched_orders": enriched, "aggregated_profit": aggregated_profit(enriched)}
