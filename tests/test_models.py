"""Sketches against exact answers, and models against held-out data or brute force."""

from __future__ import annotations

import datetime as dt
import random
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import sketches
from tests.conftest import data_dir


def test_approx_distinct_within_five_percent(spark):
    src = data_dir("sf0.01")
    approx = {r["order_year"]: r["customers_estimate"] for r in jobs.approx_distinct_customers_per_year(spark, src).collect()}
    exact = {r["order_year"]: r["customers"] for r in jobs.distinct_customers_per_year(spark, src).collect()}
    assert set(approx) == set(exact)
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n


def test_approx_distinct_on_many_ids(spark):
    rows = spark.range(200_000).select(
        (F.col("id") % 3 + 2020).cast("int").alias("y"), F.concat(F.lit("C"), (F.col("id") % 50_000).cast("string")).alias("customer_id")
    ).withColumn("order_date", F.make_date("y", F.lit(1), F.lit(1)))
    est = {r["order_year"]: r["customers_estimate"] for r in sketches.approx_distinct_customers_per_year(rows).collect()}
    exact = {r["y"]: r["n"] for r in rows.groupBy("y").agg(F.countDistinct("customer_id").alias("n")).collect()}
    for y, n in exact.items():
        assert abs(est[y] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    random.seed(3)
    rows = [(c, round(random.gauss(0, 50), 2)) for c in ("A", "B", "") for _ in range(3000)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "category string, rounded_profit double")
    out = {r["category"]: r for r in sketches.approx_profit_quantiles(df).collect()}
    for cat in ("A", "B", ""):
        values = sorted(v for c, v in rows if c == cat)
        n = len(values)
        assert out[cat]["lines"] == n
        for p, key in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[cat][key]
            assert sum(1 for x in values if x < v) <= (p + 0.01) * n
            assert sum(1 for x in values if x <= v) >= (p - 0.01) * n
            assert values[0] <= v <= values[-1]
    assert out[None]["p50"] == 1.0


def test_outliers_match_brute_force(spark):
    random.seed(5)
    rows = [(i, "S1" if i % 2 else "S2", round(random.gauss(10, 2), 2)) for i in range(400)] + [(1000, "S1", 500.0), (1001, "S2", -300.0)]
    df = spark.createDataFrame(rows, "row_id long, sub_category string, rounded_profit double")
    from salesmart.operators.analytics import profit_outlier_lines

    got = {r["row_id"] for r in profit_outlier_lines(df).collect()}

    def median(xs):
        xs = sorted(xs)
        n = len(xs)
        return xs[n // 2] if n % 2 else (xs[n // 2 - 1] + xs[n // 2]) / 2

    want = set()
    for s in ("S1", "S2"):
        vals = [(i, v) for i, c, v in rows if c == s]
        m = median([v for _, v in vals])
        d = median([abs(v - m) for _, v in vals])
        want |= {i for i, v in vals if d > 0 and abs(v - m) > 5 * d + 1e-9}
    assert got == want and {1000, 1001} <= got


def test_segments_cover_every_customer(spark):
    src = data_dir("sf0.001")
    seg = jobs.customer_segments(spark, src)
    summary = jobs.customer_order_summary(spark, src)
    assert seg.count() == summary.count()
    assert {r["segment"] for r in seg.collect()} <= {1, 2, 3, 4}
