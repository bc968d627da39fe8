"""Lookup columns are added without gathering the rows of a frequent key."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from leaselens.operators.history import attach_complex_info
from leaselens.operators.lookup import join_lookup
from leaselens.operators.offers import attach_discounts


def _rows(spark):
    # Six of ten rows have no key, three share one, and "d" is not in the lookup.
    key = F.when(F.col("id") % 10 < 6, None).when(F.col("id") % 10 < 9, "a").when(F.col("id") % 20 == 9, "b").otherwise("d")
    return spark.range(400).select("id", key.alias("key"), F.array(F.lit("x")).alias("words"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("broadcast_rows", [0, 3, 4])
def test_every_row_is_kept_and_repeated_keys_give_more(spark, broadcast_rows):
    lookup = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "key string, value int")
    found = join_lookup(_rows(spark), lookup, "key", broadcast_rows).groupBy("key", "value").count().collect()
    assert {tuple(r) for r in found} == {(None, None, 240), ("a", 1, 120), ("b", 2, 20), ("b", 3, 20), ("d", None, 20)}


def test_rows_of_a_key_are_dealt_over_the_copies(spark):
    lookup = spark.createDataFrame([("a", 1)], "key string, value int").repartition(2)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(join_lookup(_rows(spark), lookup, "key", 0))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt_by = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert dealt_by and all("_copy" in keys for keys in dealt_by)


def test_offers_and_catalog_leave_rows_where_they_are(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        offers = spark.createDataFrame([("a", 1.0, 2.0)], "special_offer string, month_discount double, move_in_discount double")
        catalog = spark.createDataFrame([("a", "A", "B", "C")], "url string, apartment_name string, city string, address string")
        rows = _rows(spark)
        for joined in (attach_discounts(rows.withColumnRenamed("key", "special_offer"), offers),
                       attach_complex_info(rows.withColumnRenamed("key", "url"), catalog)):
            assert "hashpartitioning" not in _plan(joined)
            assert joined.count() == 400
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
