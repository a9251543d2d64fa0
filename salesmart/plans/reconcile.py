"""Profit reconciliation from current order lines through the gold tables to every report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import cents, round_money
from salesmart.operators import analytics, reports
from salesmart.plans.refresh import read_aggregate, read_silver
from salesmart.sources.tables import Lakehouse, read_table

STAGES = ["silver", "enriched", "aggregated", "year", "year_category", "customer", "customer_year"]
RESULT_SCHEMA = "stage string, lines bigint, total_profit double"


class ReconciliationError(AssertionError):
    """A reconciliation law does not hold."""


def stage_totals(
    silver: DataFrame, enriched: DataFrame, aggregate: DataFrame, tagged_reports: DataFrame, orphans: DataFrame
) -> DataFrame:
    """Exact cent totals (and line counts where defined) per stage, plus the orphan lines' total."""
    def one(df: DataFrame, stage: str, amount, with_lines: bool) -> DataFrame:
        lines = F.count(F.lit(1)) if with_lines else F.lit(None).cast("bigint")
        return df.agg(lines.alias("lines"), F.coalesce(F.sum(cents(amount)), F.lit(0)).alias("c")).select(
            F.lit(stage).alias("stage"), "lines", "c"
        )

    parts = [
        one(silver, "silver", round_money(F.col("profit")), True),
        one(enriched, "enriched", F.col("rounded_profit"), True),
        one(aggregate, "aggregated", F.col("total_profit"), False),
    ]
    for report in STAGES[3:]:
        parts.append(one(tagged_reports.filter(F.col("report") == report), report, F.col("profit"), False))
    orphan_lines = silver.join(orphans.select("row_id"), "row_id", "left_semi")
    parts.append(one(orphan_lines, "orphans", round_money(F.col("profit")), True))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_laws(totals: dict[str, int]) -> None:
    """All stages but ``silver`` agree; silver minus enriched equals the orphan lines' profit."""
    gold = {s: totals[s] for s in STAGES[1:]}
    if len(set(gold.values())) != 1:
        raise ReconciliationError(f"stage totals (cents) disagree: {gold}")
    if totals["silver"] - totals["enriched"] != totals["orphans"]:
        raise ReconciliationError(
            f"silver {totals['silver']} - enriched {totals['enriched']} != orphan lines {totals['orphans']} (cents)"
        )


def profit_reconciliation(
    silver: DataFrame, enriched: DataFrame, aggregate: DataFrame, tagged_reports: DataFrame, orphans: DataFrame
) -> DataFrame:
    """One row per stage with its lines and exact total; raises ``ReconciliationError`` when a law fails.

    Only the eight one-row totals reach the driver.
    """
    rows = stage_totals(silver, enriched, aggregate, tagged_reports, orphans).collect()
    totals = {r["stage"]: int(r["c"]) for r in rows}
    check_laws(totals)
    spark = silver.sparkSession
    result = [(r["stage"], r["lines"], int(r["c"]) / 100) for r in rows if r["stage"] in STAGES]
    result.sort(key=lambda r: STAGES.index(r[0]))
    return spark.createDataFrame(result, RESULT_SCHEMA)


def reconcile_stored(spark: SparkSession, house: Lakehouse) -> DataFrame:
    """Reconcile the stored tables with each other, as they are, up to the SQL reports over the stored aggregate."""
    silver = read_silver(spark, house)
    orphans = analytics.orphan_order_lines(silver["orders"], silver["customers"], silver["products"])
    tagged = reports.profit_reports_sql(spark, house.name("gold", "aggregated_profit"))
    return profit_reconciliation(silver["orders"], read_table(spark, house, "gold", "enriched_orders"), read_aggregate(spark, house), tagged, orphans)
