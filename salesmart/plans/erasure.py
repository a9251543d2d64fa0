"""Erasure of the personal data of customers who stopped ordering, in every stored layer.

Names become empty rather than NULL, because cleaning drops customers without a name and their profit with them. So
profit per year and category stays what it was, also when all layers are built anew from the changed bronze tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import normalize_header, trim_spaces
from salesmart.functions.dates import utc_date
from salesmart.operators import marts, reports
from salesmart.plans import refresh
from salesmart.sources.tables import Lakehouse, current, forget_replaced, read_table, table_exists, write_table

ERASED = ("email", "phone", "address")
ACTIVITY = "customer_activity"


class ProfitChanged(AssertionError):
    """Profit per year and category differs from what it was before the erasure."""


def customer_activity(customers: DataFrame, orders: list[DataFrame], cutoff: str) -> DataFrame:
    """``customer_id``, ``last_active`` and ``erased``, whether that is before ``cutoff``.

    A customer's last activity is the latest dated order under exactly that id in any of the order tables,
    or else the day the customer was loaded. Orders shrink to one row per customer before they are joined.
    """
    placed = reduce(DataFrame.unionByName, [o.select("customer_id", "order_date") for o in orders])
    last = placed.groupBy("customer_id").agg(F.max("order_date").alias("last_order"))
    active = customers.join(last, "customer_id", "left").withColumn("last_active", F.coalesce("last_order", utc_date(F.col("ingested_at"))))
    return active.select("customer_id", "last_active", F.coalesce(F.col("last_active") < F.lit(cutoff).cast("date"), F.lit(False)).alias("erased"))


def without_personal_data(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` with the names of ``erased`` customers empty and their contact data NULL; ids may be padded, and a NULL name stays."""
    named = {normalize_header(c): F.col(f"`{c}`") for c in rows.columns}
    gone = erased.select(F.col("customer_id").alias("_erased_id"))
    changed, is_gone = rows.join(gone, trim_spaces(named["customer_id"]) == F.col("_erased_id"), "left"), F.col("_erased_id").isNotNull()

    def value(column: str):
        name, own = normalize_header(column), F.col(f"`{column}`")
        if name == "customer_name":
            own = F.when(is_gone & own.isNotNull(), F.lit("")).otherwise(own)
        elif name in ERASED:
            own = F.when(~is_gone, own)
        return own.alias(column)

    return changed.select(*map(value, rows.columns))


def erase_inactive_customers(spark: SparkSession, house: Lakehouse, cutoff: str, other_orders: tuple[DataFrame, ...] = ()) -> DataFrame:
    """Erase customers whose last order is before ``cutoff`` from the stored bronze, silver and gold tables.

    ``other_orders`` are cleaned lines of further order systems, which count as activity too. Returns the stored customer
    dimension with ``last_active`` and ``erased``. Who is erased is stored first, so a run that stopped part way can be repeated. Whole
    tables are rewritten, as a part left in place would keep old names in its files. Files that this process wrote go once they are replaced; those of
    earlier runs stay until you remove them.
    """
    silver = refresh.read_silver(spark, house)
    write_table(spark, house, "silver", ACTIVITY, customer_activity(silver["customers"], [silver["orders"], *other_orders], cutoff))
    activity = read_table(spark, house, "silver", ACTIVITY)
    erased = activity.filter("erased")
    before = reports.profit_by_year_category(refresh.read_aggregate(spark, house)).collect()  # one row per year and category

    for layer, table in (("bronze", "customers"), ("silver", "customers"), ("gold", "enriched_orders")):
        version = current(spark, house, layer, table)
        rows = without_personal_data(read_table(spark, house, layer, table), erased)
        write_table(spark, house, layer, table, rows, version.partition, version.notes, version)
    aggregate = marts.aggregated_profit(read_table(spark, house, "gold", "enriched_orders")).select(*refresh.AGGREGATE_COLUMNS)
    if reports.profit_by_year_category(aggregate).collect() != before:
        raise ProfitChanged("profit per year and category changed; the stored aggregate was left as it was")
    write_table(spark, house, "gold", "aggregated_profit", aggregate, refresh.YEAR, refresh.silver_versions(spark, house))
    changed = [("bronze", "customers"), ("silver", "customers"), ("gold", "enriched_orders"), ("gold", "aggregated_profit")]
    if table_exists(spark, house, "gold", "profit_reports"):
        write_table(spark, house, "gold", "profit_reports", refresh.report_tables(spark, house))
        changed.append(("gold", "profit_reports"))
    for layer, table in changed:
        forget_replaced(spark, house, layer, table)
    return read_table(spark, house, "silver", "customers", refresh.CUSTOMER_COLUMNS).join(activity, "customer_id")
