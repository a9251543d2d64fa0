"""How figures looked over time: profit as once reported, prices in force, and days between orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import cents, from_cents
from salesmart.functions.dates import utc_date
from salesmart.operators.dimensions import latest_per_key
from salesmart.operators.marts import enriched_orders, with_order_year


def _load_month() -> Column:
    return F.trunc(utc_date(F.col("ingested_at")), "month")


def profit_as_reported(clean_lines: DataFrame, loads: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and profit of each order year as they stood at the end of each month in ``loads``.

    A version of a line counts from its load month until the month of the next version. Each adds its
    profit in the one month and takes it back in the other, so lines are read once, whatever the
    number of months, and running totals are taken over one row per month and year.
    """
    versions = Window.partitionBy("row_id").orderBy("ingested_at")
    lines = clean_lines.withColumn("load_month", _load_month()).withColumn("replaced", F.lead("load_month").over(versions))
    lines = lines.filter(F.col("replaced").isNull() | (F.col("replaced") != F.col("load_month")))
    dated = with_order_year(enriched_orders(lines, customers, products)).withColumn("c", cents(F.col("rounded_profit")))
    comes = F.struct(F.col("load_month"), F.lit(1).alias("n"), F.col("c"))
    goes = F.struct(F.col("replaced").alias("load_month"), F.lit(-1).alias("n"), (-F.col("c")).alias("c"))
    changes = (
        dated.select("order_year", F.inline(F.array(comes, goes)))
        .filter(F.col("load_month").isNotNull())
        .groupBy("order_year", "load_month")
        .agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    )
    months = Window.partitionBy("order_year").orderBy("load_month")
    running = changes.select(
        "order_year",
        F.col("load_month").alias("since"),
        F.lead("load_month").over(months).alias("until"),
        F.col("c").alias("changed"),
        F.sum("n").over(months).alias("lines"),
        F.sum("c").over(months).alias("total"),
    )
    every = loads.select(_load_month().alias("m")).agg(F.sort_array(F.collect_set("m")).alias("months"))  # one row
    valid = F.filter("months", lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return (
        running.filter("lines > 0")
        .crossJoin(every)
        .withColumn("load_month", F.explode(valid))
        .select(
            "load_month",
            "order_year",
            "lines",
            from_cents(F.col("total")).alias("profit"),
            from_cents(F.when(F.col("load_month") == F.col("since"), F.col("changed")).otherwise(0)).alias("change"),
        )
    )


def charged_vs_list_price(lines: DataFrame, clean_products_df: DataFrame) -> DataFrame:
    """What each dated line was charged beside its product's list price in force on the order date.

    The price is that of the latest export on or before that day, or of the first export if there is
    none; exports that state no price are passed over. A product's prices, one for each export, travel
    as one row, so the join makes no more rows than there are lines.
    """
    loads = latest_per_key(clean_products_df, ["product_id", "ingested_at"]).filter("price_per_product != 0")
    prices = loads.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("ingested_at", utc_date(F.col("ingested_at")).alias("day"), F.col("price_per_product").alias("price")))).alias("prices")
    )
    known = F.filter("prices", lambda p: p["day"] <= F.col("order_date"))
    in_force = F.coalesce(F.try_element_at(known, F.lit(-1)), F.col("prices")[0])["price"]
    expected = F.col("list_price") * F.col("quantity") * (F.lit(1.0) - F.col("discount"))
    return (
        lines.filter(F.col("order_date").isNotNull())
        .select("row_id", "product_id", "order_date", "quantity", "discount", "price")
        .join(prices, "product_id")
        .withColumn("list_price", in_force)
        .withColumn("expected_price", expected)
        .select(
            "row_id", "product_id", "order_date", "list_price", "expected_price", "price",
            F.when(F.col("expected_price") != 0, F.col("price") / F.col("expected_price")).alias("realization"),
        )
    )


def repeat_purchase_interval(enriched: DataFrame) -> DataFrame:
    """Days between consecutive orders of a customer, per ``segment``: counts, mean and exact median.

    Orders are first counted by customer and day; orders of one day are no days apart. So the window
    runs over a customer's days, however many orders there are, and the median over counts.
    """
    orders = enriched.filter(F.col("order_date").isNotNull()).groupBy("segment", "customer_id", "order_id").agg(F.min("order_date").alias("day"))
    days = orders.groupBy("segment", "customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("day").over(Window.partitionBy("segment", "customer_id").orderBy("day"))
    gap = F.struct(F.date_diff("day", "before").alias("days"), F.lit(1).cast("bigint").alias("times"))
    same_day = F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("times"))
    gaps = (
        days.withColumn("before", before)
        .select("segment", F.inline(F.array(gap, same_day)))
        .filter("days IS NOT NULL AND times > 0")
        .groupBy("segment", "days")
        .agg(F.sum("times").alias("times"))
        .groupBy(F.col("segment").alias("s"))
        .agg(
            F.sum("times").alias("intervals"),
            (F.sum(F.col("days") * F.col("times")) / F.sum("times")).alias("avg_days"),
            F.percentile("days", 0.5, F.col("times")).alias("median_days"),
        )
    )
    buyers = (
        days.groupBy("segment", "customer_id").agg(F.sum("n").alias("n"))
        .groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") > 1).alias("repeat_customers"))
    )
    return buyers.join(gaps, F.col("segment").eqNullSafe(F.col("s")), "left").select(
        "segment", "customers", "repeat_customers", F.coalesce("intervals", F.lit(0)).alias("intervals"), "avg_days", "median_days"
    )


def promotion_profit_by_channel(fact: DataFrame) -> DataFrame:
    """Profit of web order lines by sales channel and by kind of discount: promotional, negotiated or none."""
    coded = F.coalesce(F.trim("promotion_code") != "", F.lit(False))
    kind = F.when(F.col("discount") == 0, "none").when(coded, "promotional").otherwise("negotiated")
    sums = fact.groupBy(F.lower(F.trim("sales_channel")).alias("channel"), kind.alias("discount_kind")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("total_price"),
        from_cents(F.sum(cents(F.col("rounded_profit")))).alias("total_profit"),
        F.avg(F.when(F.col("rounded_profit") < 0, 1.0).otherwise(0.0)).alias("loss_rate"),
    )
    margin = F.when(F.col("total_price") != 0, F.col("total_profit") / F.col("total_price"))
    return sums.select("channel", "discount_kind", "lines", "total_price", "total_profit", margin.alias("margin"), "loss_rate")
