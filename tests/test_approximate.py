"""Approximate aggregates stay within their stated error of the exact answers."""

import math
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from placetrail.plans import jobs


def test_sketch_active_users_within_five_percent(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    exact = jobs.weekly_active_users(spark, d)
    approx = jobs.approx_weekly_active_users(spark, d)
    both = exact.join(approx, ["region_id", "week"], "full")
    assert both.where(F.col("active_users").isNull() | F.col("approx_users").isNull()).count() == 0
    worst = both.select(F.max(F.abs(F.col("approx_users") - F.col("active_users")) / F.col("active_users"))).first()[0]
    assert worst <= 0.05


def test_distance_quantiles_are_ranked_values(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    q = {r["city"]: r for r in jobs.distance_to_city_quantiles(spark, d).collect()}
    ec = jobs.detail_table(spark, d).where(F.col("city").isNotNull())
    ranked = ec.select(
        "city", "dist", F.row_number().over(Window.partitionBy("city").orderBy("dist")).alias("rank")
    )
    spans = {
        (r["city"], r["dist"]): (r["lo"], r["hi"])
        for r in ranked.groupBy("city", "dist").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi")).collect()
    }
    for city, row in q.items():
        n = row["events"]
        for p, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo, hi = spans[(city, value)]
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
