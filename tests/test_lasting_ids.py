from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from leaselens.operators import reports
from leaselens.plans.curation import curated_history, unified_history
from leaselens.plans.reference_sql import UNIFIED_CTE
from leaselens.plans.timelines import store_by_unit, timeline_of, unit_timelines
from leaselens.plans.unit_registry import UnitRegistry, history_with_lasting_ids

from compare import assert_same, spark_rows
from conftest import duckdb_over, sf_dir

LASTING_IDS_SQL = f"""
WITH {UNIFIED_CTE},
kept AS (SELECT *, regexp_replace(building_id, '^\\s+|\\s+$', '', 'g') AS building, regexp_replace(unit_id, '^\\s+|\\s+$', '', 'g') AS unit
         FROM unified WHERE building_id IS NOT NULL AND unit_id IS NOT NULL AND coalesce(move_in_date NOT IN ('Walk-up', 'Level'), true)),
complexes AS (SELECT url, row_number() OVER (ORDER BY min(day_recorded) NULLS LAST, url) AS complex_number FROM kept GROUP BY url),
first_days AS (SELECT url, building, unit, sq_ft, min(price) AS min_price, min(day_recorded) AS day FROM kept GROUP BY ALL),
units AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY day NULLS LAST, building, unit, sq_ft NULLS LAST) AS unit_number FROM first_days)
SELECT file_version, line_no, k.url, day_recorded, building_id, unit_id, complex_number, unit_number, price, min_price, price - min_price AS min_price_delta
FROM kept k JOIN complexes USING (url) JOIN units u ON u.url = k.url AND u.building = k.building AND u.unit = k.unit AND u.sq_ft IS NOT DISTINCT FROM k.sq_ft"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_numbers_follow_the_first_days(spark, scratch_dir, folder):
    path = sf_dir(folder)
    assert_same(history_with_lasting_ids(unified_history(spark, path), UnitRegistry(spark, scratch_dir)), duckdb_over(path), LASTING_IDS_SQL)


def test_numbers_stay_when_days_are_added_and_complexes_drop_out(spark, scratch_dir):
    unified = unified_history(spark, sf_dir("sf0.001")).filter("day_recorded < DATE '2021-12-10'")
    at_once = spark_rows(history_with_lasting_ids(unified, UnitRegistry(spark, f"{scratch_dir}/all")).drop("min_price", "min_price_delta"))
    gone = unified.agg(F.min("url")).first()[0]
    for days in ["day_recorded < DATE '2021-12-01'", "day_recorded >= DATE '2021-12-01'"]:
        found = history_with_lasting_ids(unified.filter(days), UnitRegistry(spark, f"{scratch_dir}/daily")).drop("min_price", "min_price_delta")
        assert set(spark_rows(found)) <= set(at_once)
    later = history_with_lasting_ids(unified.filter(F.col("url") != gone), UnitRegistry(spark, f"{scratch_dir}/daily"))
    assert set(spark_rows(later.drop("min_price", "min_price_delta"))) <= set(at_once)


def test_timelines_hold_each_units_history(spark, scratch_dir):
    curated = curated_history(spark, sf_dir("odd"))
    records = store_by_unit(unit_timelines(curated), f"t{uuid.uuid4().hex}", f"{scratch_dir}/records", [])
    unit = reports.busiest_unit(curated).first()[0]
    # The plan names the buckets only while this setting is off; they are skipped in either case.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    plan = timeline_of(records, unit)._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of" in plan
    lookup = timeline_of(records, unit)
    columns = ["day_recorded", "price", "move_in_date", "est_vacancy"]
    assert spark_rows(lookup) == spark_rows(reports.unit_history(curated, unit).select(*columns))
    rows = records.collect()
    assert sum(len(r.timeline) for r in rows) == curated.count() and len(rows) == curated.select("unique_id").distinct().count()
    for r in rows:
        days = [e.day_recorded for e in r.timeline if e.day_recorded]
        assert days == sorted(days) and (not days or (r.first_day, r.last_day) == (days[0], days[-1]))
        assert r.last_price == next((e.price for e in reversed(r.timeline) if e.price is not None), None)


def test_questions_per_unit_need_no_shuffle(spark, scratch_dir):
    curated = curated_history(spark, sf_dir("sf0.001")).select("unique_id", "day_recorded", "price")
    stored = store_by_unit(curated, f"h{uuid.uuid4().hex}", f"{scratch_dir}/history", ["day_recorded"], buckets=4)
    lowest = stored.groupBy("unique_id").agg(F.min("price").alias("min_price"))
    assert "Exchange" not in stored.join(lowest.hint("merge"), "unique_id")._jdf.queryExecution().executedPlan().toString()
