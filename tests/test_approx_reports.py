"""Approximate reports against exact answers computed in the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from leaselens.operators import reports
from leaselens.plans.curation import curated_history

from conftest import sf_dir


def test_distinct_units_within_five_percent(spark):
    curated = curated_history(spark, sf_dir("sf0.01"))
    approx = reports.approx_distinct_units_by_city_day(curated)
    exact = curated.filter(F.col("city").isNotNull()).groupBy("city", "day_recorded").agg(
        F.count_distinct("unique_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = approx.join(exact, ["city", "day_recorded"]).collect()
    assert joined and all(abs(r["units"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)
    assert all(r["listings"] == r["n"] for r in joined)


def test_quantiles_within_one_percent_of_rank(spark):
    curated = curated_history(spark, sf_dir("sf0.01"))
    approx = {(r["city"], r["beds"]): r for r in reports.approx_rent_quantiles_by_city_beds(curated).collect()}
    rows = curated.filter(F.col("city").isNotNull() & F.col("beds").isNotNull() & F.col("price").isNotNull())
    groups = rows.groupBy("city", "beds").agg(F.sort_array(F.collect_list("price")).alias("p")).collect()
    for g in groups:
        prices = np.array(g["p"])
        n = len(prices)
        got = approx[(g["city"], g["beds"])]
        assert got["listings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = np.searchsorted(prices, got[col], side="left")
            hi = np.searchsorted(prices, got[col], side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
