"""Profit analytics over the gold fact and the silver tables.

All profit totals are exact: lines are rounded to cents, summed as ``bigint`` cents and turned
back into doubles at the end. Every aggregate pre-aggregates map-side, and multi-level results
(rollup, cube) expand the small pre-aggregate rather than the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import cents, from_cents, round_money
from salesmart.functions.dates import utc_date
from salesmart.functions.numbers import money_sum
from salesmart.operators.marts import dealt_by_order, with_order_year

UTC_DAY_LAG = 7


def _dated(enriched: DataFrame) -> DataFrame:
    return with_order_year(enriched.filter(F.col("order_date").isNotNull()))


def namesake_customers(customers: DataFrame) -> DataFrame:
    """Cleaned names held by two or more customer ids, with all the ids sorted (binary order)."""
    return (
        customers.groupBy("customer_name")
        .agg(F.count("customer_id").alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .filter(F.col("customers") >= 2)
    )


def profit_rollup(enriched: DataFrame) -> DataFrame:
    """Profit and lines by (year, category, sub-category), (year, category), year and grand total.

    ``level`` counts the grouped columns. The rollup expands the pre-aggregate, not the lines.
    """
    base = (
        with_order_year(enriched)
        .groupBy("order_year", "category", "sub_category")
        .agg(F.sum(cents(F.col("rounded_profit"))).alias("c"), F.count(F.lit(1)).alias("n"))
    )
    rolled = base.rollup("order_year", "category", "sub_category").agg(
        F.sum("c").alias("c"), F.sum("n").alias("lines"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"),
        "order_year",
        "category",
        "sub_category",
        from_cents(F.col("c")).alias("total_profit"),
        F.col("lines").cast("bigint").alias("lines"),
    )


def top_customers_per_year(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most profitable customers of each order year (ties by customer id).

    ``row_number() <= n`` is planned with a partial per-partition group limit before the shuffle,
    so a year with millions of customers sends only ``n`` candidates per partition to its task.
    """
    per_customer = (
        _dated(enriched)
        .groupBy("order_year", "customer_id", "customer_name")
        .agg(F.sum(cents(F.col("rounded_profit"))).alias("c"))
    )
    w = Window.partitionBy("order_year").orderBy(F.col("c").desc(), F.col("customer_id").asc())
    return (
        per_customer.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(
            "order_year",
            F.col("rank").cast("int").alias("rank"),
            "customer_id",
            "customer_name",
            from_cents(F.col("c")).alias("profit"),
        )
    )


def loss_making_products(enriched: DataFrame) -> DataFrame:
    """Products whose lines lose money in total, with lines, units, sales and profit."""
    per_product = enriched.groupBy("product_id", "category", "sub_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("price").alias("total_price"),
        F.sum(cents(F.col("rounded_profit"))).alias("c"),
    )
    return per_product.filter(F.col("c") < 0).select(
        "product_id", "category", "sub_category", "lines", "units", "total_price",
        from_cents(F.col("c")).alias("total_profit"),
    )


def margin_by_category(enriched: DataFrame) -> DataFrame:
    """Lines, sales, exact profit and margin (profit / sales, NULL without sales) per sub-category."""
    agg = enriched.groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("total_price"),
        money_sum(F.col("rounded_profit")).alias("total_profit"),
    )
    return agg.withColumn(
        "margin", F.when(F.col("total_price") != 0, F.col("total_profit") / F.col("total_price"))
    )


def monthly_profit_running_total(enriched: DataFrame) -> DataFrame:
    """Monthly lines and profit with year-to-date and all-time running totals.

    The running windows run over the monthly aggregate (one row per calendar month), never
    over lines.
    """
    monthly = (
        enriched.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(cents(F.col("rounded_profit"))).alias("c"))
    )
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month",
        "lines",
        from_cents(F.col("c")).alias("profit"),
        from_cents(F.sum("c").over(ytd)).alias("ytd_profit"),
        from_cents(F.sum("c").over(running)).alias("running_profit"),
    )


def category_profit_growth(enriched: DataFrame) -> DataFrame:
    """Year-over-year profit growth per category: (profit - prior) / |prior|, NULL without a prior."""
    yearly = _dated(enriched).groupBy("category", "order_year").agg(F.sum(cents(F.col("rounded_profit"))).alias("c"))
    prior = yearly.select(
        F.col("category").alias("p_category"), (F.col("order_year") + 1).alias("p_year"), F.col("c").alias("p_c")
    )
    joined = yearly.join(
        prior,
        F.col("category").eqNullSafe(F.col("p_category")) & (F.col("order_year") == F.col("p_year")),
        "left",
    )
    return joined.select(
        "category",
        "order_year",
        from_cents(F.col("c")).alias("profit"),
        from_cents(F.col("p_c")).alias("prior_profit"),
        F.when((F.col("p_c").isNotNull()) & (F.col("p_c") != 0), (F.col("c") - F.col("p_c")) / F.abs(F.col("p_c"))).alias(
            "growth"
        ),
    )


def ship_delay_by_mode(orders: DataFrame) -> DataFrame:
    """Delay from order to shipping per ship mode, over lines with both dates; negative delays count."""
    dated = orders.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()).withColumn(
        "days", F.datediff("ship_date", "order_date")
    )
    return dated.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("days").alias("avg_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
        F.sum(F.when(F.col("days") < 0, 1).otherwise(0)).cast("bigint").alias("early_lines"),
    )


def customer_order_summary(enriched: DataFrame) -> DataFrame:
    """Lifetime orders, lines, first and last order dates, sales and exact profit per customer."""
    lines = dealt_by_order(enriched, "customer_name", "order_date", "price", "rounded_profit")
    return lines.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("price").alias("total_price"),
        money_sum(F.col("rounded_profit")).alias("total_profit"),
    )


# Discount bands: name, lower bound (exclusive), upper bound (inclusive); `none` is exactly zero.
DISCOUNT_BANDS = [("low", 0.0, 0.2), ("mid", 0.2, 0.4), ("high", 0.4, 1.0)]


def discount_band(d: Column) -> Column:
    band = F.when(d == 0, F.lit("none"))
    for name, low, high in DISCOUNT_BANDS:
        band = band.when((d > low) & (d <= high), F.lit(name))
    return band


def discount_band_profit(enriched: DataFrame) -> DataFrame:
    """Lines, sales and profit per discount band, with profit per line."""
    agg = enriched.groupBy(discount_band(F.col("discount")).alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("total_price"),
        money_sum(F.col("rounded_profit")).alias("total_profit"),
    )
    return agg.withColumn("profit_per_line", F.col("total_profit") / F.col("lines"))


def order_totals(orders: DataFrame) -> DataFrame:
    """Current lines rolled up to whole orders."""
    return orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("price").alias("total_price"),
        money_sum(round_money(F.col("profit"))).alias("total_profit"),
        F.max("discount").alias("max_discount"),
    )


def first_purchase_cohorts(enriched: DataFrame) -> DataFrame:
    """Active customers, retention and profit per (cohort year of first purchase, order year)."""
    per_year = (
        _dated(dealt_by_order(enriched, "order_date", "rounded_profit"))
        .groupBy("customer_id", "order_year")
        .agg(F.sum(cents(F.col("rounded_profit"))).alias("c"))
    )
    cohort = per_year.groupBy("customer_id").agg(F.min("order_year").alias("cohort_year"))
    sizes = cohort.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        per_year.join(cohort, "customer_id")
        .groupBy("cohort_year", "order_year")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("c").alias("c"))
    )
    return active.join(sizes, "cohort_year").select(
        "cohort_year",
        "order_year",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        from_cents(F.col("c")).alias("profit"),
    )


def distinct_customers_per_year(enriched: DataFrame) -> DataFrame:
    """Exact distinct customer ids, names and orders per order year (NULL year included)."""
    return with_order_year(enriched).groupBy("order_year").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("customer_name").alias("names"),
        F.countDistinct("order_id").alias("orders"),
    )


def late_arriving_lines(orders: DataFrame, days: int = UTC_DAY_LAG) -> DataFrame:
    """Lines whose load (UTC date of ``ingested_at``) came more than ``days`` after the order date."""
    lag = F.datediff(utc_date(F.col("ingested_at")), F.col("order_date"))
    return (
        orders.filter(F.col("order_date").isNotNull())
        .withColumn("lag_days", lag.cast("int"))
        .filter(F.col("lag_days") > days)
        .select("row_id", "order_id", "order_date", "ingested_at", "lag_days")
    )


def profit_outlier_lines(enriched: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Lines whose rounded profit lies more than ``threshold`` median absolute deviations from
    their sub-category's median.

    Medians are exact. Both are taken from the number of lines per sub-category and cent value, over whole cents
    so the midpoint of two cents is exact too; only the few medians are joined to the lines.
    """
    lines = enriched.select("row_id", "sub_category", "rounded_profit", cents(F.col("rounded_profit")).alias("c"))
    values = lines.groupBy("sub_category", "c").agg(F.count(F.lit(1)).alias("n"))
    median = values.groupBy(F.col("sub_category").alias("g")).agg(F.percentile("c", 0.5, F.col("n")).alias("m"))
    deviations = values.join(median, F.col("sub_category").eqNullSafe(F.col("g")))
    typical = deviations.groupBy("g").agg(F.first("m").alias("m"), F.percentile(F.abs(F.col("c") - F.col("m")), 0.5, F.col("n")).alias("d"))
    scored = lines.join(typical.filter("d > 0"), F.col("sub_category").eqNullSafe(F.col("g")))
    return scored.filter(F.abs(F.col("c") - F.col("m")) > threshold * F.col("d")).select(
        "row_id",
        "sub_category",
        "rounded_profit",
        (F.col("m") / 100.0).alias("median"),
        (F.col("d") / 100.0).alias("mad"),
        ((F.col("c") - F.col("m")) / F.col("d")).alias("score"),
    )


def profit_by_region_segment(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and exact profit over the full cube of customer region and segment.

    ``grouping`` is 0 for (region, segment), 1 for region, 2 for segment and 3 for the total.
    When the fact already carries region and segment (see ``enriched_orders``), it is not joined
    again.
    """
    if {"region", "segment"} <= set(enriched.columns):
        lines = enriched.select("region", "segment", "rounded_profit")
    else:
        lines = enriched.select("customer_id", "rounded_profit").join(
            customers.select("customer_id", "region", "segment"), "customer_id"
        )
    base = (
        lines.groupBy("region", "segment")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("rounded_profit"))).alias("c"))
    )
    cubed = base.cube("region", "segment").agg(
        F.grouping_id().alias("g"), F.sum("n").alias("lines"), F.sum("c").alias("c")
    )
    return cubed.select(
        F.col("g").cast("int").alias("grouping"),
        "region",
        "segment",
        F.col("lines").cast("bigint").alias("lines"),
        from_cents(F.col("c")).alias("total_profit"),
    )


def product_pairs_bought_together(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered pairs of distinct products sharing an order, counted by distinct orders.

    Lines are first reduced to distinct (order, product), so repeated lines of a product
    never multiply pairs; the self-join then runs per order and adaptive execution splits an
    order hot enough to skew its partition.
    """
    baskets = orders.select("order_id", "product_id").dropDuplicates()
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


def orphan_order_lines(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines the gold join drops, flagged by which dimension lacks their id."""
    cust = customers.select("customer_id", F.lit(True).alias("_has_c"))
    prod = products.select("product_id", F.lit(True).alias("_has_p"))
    flagged = (
        orders.select("row_id", "customer_id", "product_id")
        .join(cust, "customer_id", "left")
        .join(prod, "product_id", "left")
        .select(
            "row_id",
            "customer_id",
            "product_id",
            F.col("_has_c").isNull().alias("missing_customer"),
            F.col("_has_p").isNull().alias("missing_product"),
        )
    )
    return flagged.filter(F.col("missing_customer") | F.col("missing_product"))


def profit_by_state(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and exact profit per customer state (as cleaned) and order year; the fact is joined
    to the customers only when it does not already carry their state."""
    if "state" in enriched.columns:
        lines = enriched.select("state", "order_date", "rounded_profit")
    else:
        lines = enriched.select("customer_id", "order_date", "rounded_profit").join(
            customers.select("customer_id", "state"), "customer_id"
        )
    return (
        with_order_year(lines)
        .groupBy("state", "order_year")
        .agg(F.count(F.lit(1)).alias("lines"), money_sum(F.col("rounded_profit")).alias("total_profit"))
    )


def product_price_history(clean_products_df: DataFrame) -> DataFrame:
    """Each product's list price per export load, with the previous load's price and the change.

    A load is first reduced to one row per product (the smallest cleaned row), so the window runs
    over one product's loads, never over lines.
    """
    from salesmart.operators.dimensions import latest_per_key

    per_load = latest_per_key(clean_products_df, ["product_id", "ingested_at"])
    w = Window.partitionBy("product_id").orderBy("ingested_at")
    prev = F.lag("price_per_product").over(w)
    return per_load.select(
        "product_id",
        "ingested_at",
        "source_file",
        "price_per_product",
        prev.alias("previous_price"),
        (F.col("price_per_product") - prev).alias("price_change"),
    )
