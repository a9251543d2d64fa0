"""Ready-to-run jobs over a folder of landed raw tables.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds ``products_raw``,
``customers_raw`` and ``order_lines_raw`` as Parquet, and returns a lazy DataFrame.
Jobs that store tables keep them in a folder and databases of their own beneath the session's storage root, unless
the caller names others (``house``); a rerun replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import collapse_whitespace, strip_non_letters
from salesmart.functions import (
    amount_or_zero,
    clean_name,
    day_first_date,
    discount_or_zero,
    list_price_or_zero,
    normalize_email,
    normalize_phone,
    postal_code_or_null,
    quantity_or_zero,
    round_money,
    trim_spaces,
)
from salesmart.operators import analytics, cleaning, dimensions, graph, history, marts, models, quality, recovery, reports, sketches
from salesmart.operators.cleaning import customer_sheet
from salesmart.plans import all_orders, erasure, merges, reconcile, refresh
from salesmart.sources.raw import RAW_TABLES, read_landed, read_raw
from salesmart.sources.tables import Lakehouse, read_table, write_table


# ---------------------------------------------------------------- shared layers


def _clean(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    return cleaning.CLEANERS[dataset](read_raw(spark, source_dir, dataset))


def _silver(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        "products": dimensions.product_dimension(_clean(spark, source_dir, "products")),
        "customers": dimensions.customer_dimension(_clean(spark, source_dir, "customers")),
        "orders": dimensions.silver_orders(_clean(spark, source_dir, "orders")),
    }


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return marts.enriched_orders(s["orders"], s["customers"], s["products"])


def _aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.aggregated_profit(_enriched(spark, source_dir))


# ---------------------------------------------------------------- column rules on raw rows


def _customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_sheet(read_raw(spark, source_dir, "customers"))


def trim_text_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text value of the customer rows without outer spaces; tabs and inner spacing kept."""
    df = read_raw(spark, source_dir, "customers")
    return df.select(
        *[trim_spaces(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
    )


def normalize_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer e-mails trimmed and lower-cased, beside the raw text."""
    return _customer_rows(spark, source_dir).select(
        trim_spaces(F.col("customer_id")).alias("customer_id"),
        "email",
        normalize_email(F.col("email")).alias("email_clean"),
    )


def clean_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names scrubbed to ASCII letters and single spaces, beside the raw text."""
    return _customer_rows(spark, source_dir).select(
        trim_spaces(F.col("customer_id")).alias("customer_id"),
        "customer_name",
        clean_name(F.col("customer_name")).alias("name_clean"),
    )


def normalize_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer phones as NNN-NNN-NNNN or NULL, beside the raw text."""
    return _customer_rows(spark, source_dir).select(
        trim_spaces(F.col("customer_id")).alias("customer_id"),
        "phone",
        normalize_phone(F.col("phone")).alias("phone_clean"),
    )


def parse_postal_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer postal codes as integers, NULL when not a number."""
    return _customer_rows(spark, source_dir).select(
        trim_spaces(F.col("customer_id")).alias("customer_id"),
        "postal_code",
        postal_code_or_null(F.col("postal_code")).alias("postal_code_int"),
    )


def parse_list_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product list prices: plain unsigned decimals kept, everything else 0.0."""
    return read_raw(spark, source_dir, "products").select(
        trim_spaces(F.col("product_id")).alias("product_id"),
        "price_per_product",
        list_price_or_zero(F.col("price_per_product")).alias("price_value"),
    )


def parse_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and ship dates parsed day first; anything else NULL."""
    return read_raw(spark, source_dir, "orders").select(
        "row_id",
        "order_date",
        "ship_date",
        day_first_date(F.col("order_date")).alias("order_day"),
        day_first_date(F.col("ship_date")).alias("ship_day"),
    )


def parse_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line price and profit parsed to numbers, defaulting to 0.0."""
    return read_raw(spark, source_dir, "orders").select(
        "row_id",
        "price",
        "profit",
        amount_or_zero(F.col("price")).alias("price_value"),
        amount_or_zero(F.col("profit")).alias("profit_value"),
    )


def parse_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line quantities as integers, defaulting to 0."""
    return read_raw(spark, source_dir, "orders").select(
        "row_id", "quantity", quantity_or_zero(F.col("quantity")).alias("quantity_value")
    )


def reset_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discounts kept within [0, 1], anything else reset to 0.0."""
    return read_raw(spark, source_dir, "orders").select(
        "row_id", "discount", discount_or_zero(F.col("discount")).alias("discount_value")
    )


def round_line_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's parsed profit and its value rounded to cents, halves away from zero."""
    profit = amount_or_zero(F.col("profit"))
    return read_raw(spark, source_dir, "orders").select(
        "row_id", profit.alias("profit_value"), round_money(profit).alias("rounded_profit")
    )


# ---------------------------------------------------------------- cleaners and silver


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "products")


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "customers")


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "orders")


def drop_missing_required(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.drop_missing_required(read_raw(spark, source_dir, "orders"))


def drop_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(_clean(spark, source_dir, "orders"))


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["orders"]


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.product_dimension(_clean(spark, source_dir, "products"))


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.customer_dimension(_clean(spark, source_dir, "customers"))


# ---------------------------------------------------------------- gold and reports


def join_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return marts.join_customers(s["orders"], s["customers"])


def join_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return marts.join_products(s["orders"], s["products"])


def enriched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _enriched(spark, source_dir)


def aggregated_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _aggregate(spark, source_dir)


def profit_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_year(_aggregate(spark, source_dir))


def profit_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_year_category(_aggregate(spark, source_dir))


def profit_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_customer(_aggregate(spark, source_dir))


def profit_by_customer_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_customer_year(_aggregate(spark, source_dir))


# ---------------------------------------------------------------- analytics


def namesake_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.namesake_customers(customer_dimension(spark, source_dir))


def profit_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.profit_rollup(_enriched(spark, source_dir))


def top_customers_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_customers_per_year(_enriched(spark, source_dir))


def loss_making_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.loss_making_products(_enriched(spark, source_dir))


def margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.margin_by_category(_enriched(spark, source_dir))


def monthly_profit_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_profit_running_total(_enriched(spark, source_dir))


def category_profit_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_profit_growth(_enriched(spark, source_dir))


def ship_delay_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ship_delay_by_mode(silver_orders(spark, source_dir))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_order_summary(_enriched(spark, source_dir))


def discount_band_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.discount_band_profit(_enriched(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.order_totals(silver_orders(spark, source_dir))


def first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.first_purchase_cohorts(_enriched(spark, source_dir))


def distinct_customers_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.distinct_customers_per_year(_enriched(spark, source_dir))


def late_arriving_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_arriving_lines(silver_orders(spark, source_dir))


def profit_outlier_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.profit_outlier_lines(_enriched(spark, source_dir))


def profit_by_region_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    enriched = marts.enriched_orders(s["orders"], s["customers"], s["products"], ("region", "segment"))
    return analytics.profit_by_region_segment(enriched, s["customers"])


def product_pairs_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_pairs_bought_together(silver_orders(spark, source_dir))


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analytics.orphan_order_lines(s["orders"], s["customers"], s["products"])


def customer_identity_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.customer_identity_links(customer_dimension(spark, source_dir))


def approx_distinct_customers_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_per_year(_enriched(spark, source_dir))


def approx_profit_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_profit_quantiles(_enriched(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_segments(_enriched(spark, source_dir))


def loss_line_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    enriched = marts.enriched_orders(s["orders"], s["customers"], s["products"], ("segment",))
    return models.loss_line_classifier(enriched, s["customers"])


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.category_demand_forecast(_enriched(spark, source_dir))


# ---------------------------------------------------------------- data quality


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, name) for name in quality.DATASETS}


def normalize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {table: read_landed(spark, source_dir, name) for name, table in RAW_TABLES.items()}
    return quality.header_report(spark, tables)


def standardize_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.standardize_report(_raw_as_loaded(spark, source_dir))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.load_audit(_raw(spark, source_dir))


def duplicate_dimension_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_dimension_ids(clean_products(spark, source_dir), clean_customers(spark, source_dir))


# ---------------------------------------------------------------- stored layers


def _raw_as_loaded(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Raw tables exactly as landed, stored headers and all."""
    return {name: read_landed(spark, source_dir, name) for name in RAW_TABLES}


def bronze_ingest(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Store each raw source unchanged as a bronze table; report stored rows and columns."""
    return refresh.bronze_ingest(spark, house or Lakehouse.for_job(spark, "bronze_ingest"), _raw_as_loaded(spark, source_dir))


def silver_refresh(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Store bronze, then build and store the three silver tables from it; report stored rows."""
    house = house or Lakehouse.for_job(spark, "silver_refresh")
    refresh.bronze_ingest(spark, house, _raw_as_loaded(spark, source_dir))
    return refresh.silver_refresh(spark, house)


def gold_refresh(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Store bronze and silver, then build and store gold from stored silver; return the stored aggregate."""
    house = house or Lakehouse.for_job(spark, "gold_refresh")
    refresh.bronze_ingest(spark, house, _raw_as_loaded(spark, source_dir))
    refresh.silver_refresh(spark, house)
    return refresh.gold_refresh(spark, house)


def full_refresh_run(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Bronze, silver, gold and the stored reports in one run; returns the stored gold aggregate."""
    return refresh.full_refresh(spark, house or Lakehouse.for_job(spark, "full_refresh_run"), _raw_as_loaded(spark, source_dir))


def _stored_aggregate(spark: SparkSession, source_dir: str, job: str) -> str:
    house = Lakehouse.for_job(spark, job)
    write_table(spark, house, "gold", "aggregated_profit", _aggregate(spark, source_dir), "order_year")
    return house.name("gold", "aggregated_profit")


def profit_reports_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the gold aggregate, then answer the four reports in SQL over the stored table."""
    return reports.profit_reports_sql(spark, _stored_aggregate(spark, source_dir, "profit_reports_sql"))


def preview_profit_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ten rows of each SQL report in its key order."""
    table = _stored_aggregate(spark, source_dir, "preview_profit_reports")
    return reports.preview_reports(reports.profit_reports_sql(spark, table, in_order=False))


def profit_reconciliation(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Store silver and gold, then compare profit totals per stage from stored silver lines to each report; fails when a law does not hold."""
    house = house or Lakehouse.for_job(spark, "profit_reconciliation")
    refresh.write_silver(spark, house, _silver(spark, source_dir))
    refresh.write_gold(spark, house)
    return reconcile.reconcile_stored(spark, house)


def refresh_without_dedupe(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Silver and gold with repeated and superseded records kept, to compare their profit with the usual refresh."""
    return refresh.refresh_with_repeats(spark, house or Lakehouse.for_job(spark, "refresh_without_dedupe"), _raw(spark, source_dir))


def rejected_rows_quarantine(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Store every raw row the cleaners reject, with its reason; return the stored table."""
    return refresh.quarantine(spark, house or Lakehouse.for_job(spark, "rejected_rows_quarantine"), _raw(spark, source_dir))


def data_quality_summary(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Store and return the per-check quality counts of this run."""
    return refresh.quality_summary(spark, house or Lakehouse.for_job(spark, "data_quality_summary"), _raw(spark, source_dir))


# ---------------------------------------------------------------- merges


def _load_batches(df: DataFrame, grain: str) -> list[DataFrame]:
    """Split rows into batches of whole source files, grouped by the load ``grain`` of their files
    (``file``, ``month``, ``quarter`` or ``year``); the list of batch labels is small metadata."""
    label = {
        "file": F.col("source_file"),
        "month": F.date_format("ingested_at", "yyyy-MM"),
        "quarter": F.concat(F.year("ingested_at").cast("string"), F.lit("Q"), F.quarter("ingested_at").cast("string")),
        "year": F.year("ingested_at").cast("string"),
    }[grain]
    tagged = df.withColumn("_batch", label)
    names = sorted(r[0] for r in tagged.select("_batch").distinct().collect())
    return [tagged.filter(F.col("_batch") == n).drop("_batch") for n in names]


def order_lines_upsert(spark: SparkSession, source_dir: str, house: Lakehouse | None = None, grain: str = "year") -> DataFrame:
    """Merge order files into the stored silver order table, newest batch first, then replay the
    oldest batch; the result equals the silver order lines whatever the order."""
    house = house or Lakehouse.for_job(spark, "order_lines_upsert")
    batches = _load_batches(clean_orders(spark, source_dir), grain)
    ordered = list(reversed(batches))
    merges.reset_table(spark, house, "silver", "orders")
    for b in ordered + ordered[-1:]:
        merges.merge_order_lines(spark, house, b)
    return read_table(spark, house, "silver", "orders", refresh.SILVER_ORDER_COLUMNS)


def _dimension_upsert(spark: SparkSession, source_dir: str, dataset: str, key: str, house: Lakehouse | None) -> DataFrame:
    house = house or Lakehouse.for_job(spark, f"{dataset}_upsert")
    batches = _load_batches(_clean(spark, source_dir, dataset), "file")
    ordered = list(reversed(batches))
    merges.reset_table(spark, house, "silver", dataset)
    for b in ordered + ordered[-1:]:
        merges.merge_dimension(spark, house, dataset, b, key)
    return read_table(spark, house, "silver", dataset, refresh.SILVER_TABLES[dataset])


def product_dimension_upsert(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Merge product exports into the stored product dimension, latest load of each id winning."""
    return _dimension_upsert(spark, source_dir, "products", "product_id", house)


def customer_dimension_upsert(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Merge customer workbooks into the stored customer dimension, latest load of each id winning."""
    return _dimension_upsert(spark, source_dir, "customers", "customer_id", house)


HISTORY_COLUMNS = [
    "customer_id", "customer_name", "email", "phone", "address", "segment", "country", "city", "state",
    "postal_code", "region", "valid_from", "valid_to", "is_current",
]


def customer_history_scd2(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Customer attribute history, built incrementally as workbooks arrive (in load order)."""
    house = house or Lakehouse.for_job(spark, "customer_history_scd2")
    merges.reset_table(spark, house, "silver", "customer_loads")
    merges.reset_table(spark, house, "silver", "customer_history")
    for b in _load_batches(clean_customers(spark, source_dir), "file"):
        merges.add_customer_workbooks(spark, house, b)
    return read_table(spark, house, "silver", "customer_history", HISTORY_COLUMNS)


def gold_incremental_refresh(spark: SparkSession, source_dir: str, house: Lakehouse | None = None, grain: str = "quarter", cutoff: str = "2023-01-01") -> DataFrame:
    """Load order files before ``cutoff`` as one batch, then each later group of files as a batch,
    rewriting only the gold aggregate years each batch touches; returns the stored aggregate."""
    house = house or Lakehouse.for_job(spark, "gold_incremental_refresh")
    s = _silver(spark, source_dir)
    write_table(spark, house, "silver", "products", s["products"])
    write_table(spark, house, "silver", "customers", s["customers"])
    merges.reset_table(spark, house, "silver", "orders")
    merges.reset_table(spark, house, "gold", "aggregated_profit")
    lines = clean_orders(spark, source_dir)
    early = lines.filter(F.col("ingested_at") < F.lit(cutoff).cast("timestamp"))
    later = lines.filter(F.col("ingested_at") >= F.lit(cutoff).cast("timestamp"))
    merges.apply_order_batch(spark, house, early)
    for b in _load_batches(later, grain):
        merges.apply_order_batch(spark, house, b)
    return refresh.read_aggregate(spark, house)


# ---------------------------------------------------------------- further analytics


def profit_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and exact profit per customer state and order year."""
    s = _silver(spark, source_dir)
    enriched = marts.enriched_orders(s["orders"], s["customers"], s["products"], ("state",))
    return analytics.profit_by_state(enriched, s["customers"])


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's list price per export load with the change from the previous load."""
    return analytics.product_price_history(clean_products(spark, source_dir))


def profit_as_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order year's profit as it stood at the end of every load month, and its change since the month before."""
    products, customers = (dimension(_clean(spark, source_dir, name)) for name, dimension in
                           [("products", dimensions.product_dimension), ("customers", dimensions.customer_dimension)])
    return history.profit_as_reported(clean_orders(spark, source_dir), read_raw(spark, source_dir, "orders"), customers, products)


def charged_vs_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each line was charged beside the list price in force when it was ordered."""
    return history.charged_vs_list_price(silver_orders(spark, source_dir), clean_products(spark, source_dir))


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between consecutive orders of each customer, summarized per segment."""
    s = _silver(spark, source_dir)
    return history.repeat_purchase_interval(marts.enriched_orders(s["orders"], s["customers"], s["products"], ("segment",)))


def _web_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(cleaning.clean_orders(read_raw(spark, source_dir, "web_orders")))


def web_orders_refresh(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Clean the web shop's typed order lines, enrich them and store them as a gold table of their own."""
    customers = dimensions.customer_dimension(_clean(spark, source_dir, "customers"))
    products = dimensions.product_dimension(_clean(spark, source_dir, "products"))
    fact = marts.enriched_orders(_web_lines(spark, source_dir), customers, products)
    house = house or Lakehouse.for_job(spark, "web_orders_refresh")
    write_table(spark, house, "gold", "web_orders", fact)
    return read_table(spark, house, "gold", "web_orders", fact.columns)


def promotion_profit_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """What promotional and negotiated discounts earn or lose in each channel of the web shop."""
    return history.promotion_profit_by_channel(web_orders_refresh(spark, source_dir))


def all_orders_refresh(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Store one gold fact over both order systems, its aggregate and the four reports; returns the stored aggregate."""
    s = _silver(spark, source_dir)
    facts = [marts.enriched_orders(lines, s["customers"], s["products"]) for lines in (s["orders"], _web_lines(spark, source_dir))]
    return all_orders.refresh_all_orders(spark, house or Lakehouse.for_job(spark, "all_orders_refresh"), *facts)


def recovered_order_lines(spark: SparkSession, source_dir: str, house: Lakehouse | None = None) -> DataFrame:
    """Store the order lines that gold lacks only because an id differs from a known one in case or white space."""
    s = _silver(spark, source_dir)
    house = house or Lakehouse.for_job(spark, "recovered_order_lines")
    write_table(spark, house, "gold", "recovered_orders", recovery.recovered_order_lines(s["orders"], s["customers"], s["products"]))
    return read_table(spark, house, "gold", "recovered_orders")


def inactive_customer_erasure(spark: SparkSession, source_dir: str, house: Lakehouse | None = None, cutoff: str = "2022-01-01") -> DataFrame:
    """Build all layers, then erase the personal data of customers who ordered nothing since ``cutoff`` from each of them."""
    house = house or Lakehouse.for_job(spark, "inactive_customer_erasure")
    refresh.full_refresh(spark, house, _raw_as_loaded(spark, source_dir))
    return erasure.erase_inactive_customers(spark, house, cutoff, (_web_lines(spark, source_dir),))


# ---------------------------------------------------------------- single steps of the layers


def strip_non_letters_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names with every character but ASCII letters and white space deleted."""
    return _customer_rows(spark, source_dir).select(
        trim_spaces(F.col("customer_id")).alias("customer_id"),
        "customer_name",
        strip_non_letters(F.col("customer_name")).alias("letters_only"),
    )


def collapse_whitespace_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names with each white-space run turned into one space."""
    return _customer_rows(spark, source_dir).select(
        trim_spaces(F.col("customer_id")).alias("customer_id"),
        "customer_name",
        collapse_whitespace(F.col("customer_name")).alias("collapsed"),
    )


def order_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar year of each gold line's order date (NULL for undated lines)."""
    return marts.with_order_year(_enriched(spark, source_dir)).select("row_id", "order_date", "order_year")


def stored_aggregate_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the gold aggregate, then read it back through the catalog by its name."""
    return spark.table(_stored_aggregate(spark, source_dir, "stored_aggregate_by_name")).select(*refresh.AGGREGATE_COLUMNS)


def _sql_report(spark: SparkSession, source_dir: str, report: str) -> DataFrame:
    r = reports.REPORT_BY_NAME[report]
    df = reports.sql_report(spark, _stored_aggregate(spark, source_dir, f"sql_{report}"), report)
    return df.withColumnRenamed("profit", r.measure)


def sql_profit_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per order year, as SQL over the stored gold aggregate."""
    return _sql_report(spark, source_dir, "year")


def sql_profit_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per order year and category, as SQL over the stored gold aggregate."""
    return _sql_report(spark, source_dir, "year_category")


def sql_profit_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per customer name, as SQL over the stored gold aggregate."""
    return _sql_report(spark, source_dir, "customer")


def sql_profit_by_customer_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per customer name and order year, as SQL over the stored gold aggregate."""
    return _sql_report(spark, source_dir, "customer_year")
