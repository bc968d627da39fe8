"""Stored days that end up without rows, and constant variables. The pages are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leaselens.operators.reports import complex_vacancy_price_correlations
from leaselens.plans.collection import replace_snapshot_day
from leaselens.schemas import LISTING_PAGES
from leaselens.sources.catalog import read_catalog
from leaselens.sources.tables import read_table
from conftest import sf_dir

EMPTY = "<html><body></body></html>"


def a_page(spark):
    folder = sf_dir("sf0.001")
    page = read_table(spark, folder, "listing_pages").filter("html LIKE '%unit-expanded-card%'").orderBy("page_id").first()
    return read_catalog(spark, folder), page


def later_and_empty(spark, page):
    row = page.asDict() | {"page_id": page.page_id + 10**6, "fetched_at": page.fetched_at + dt.timedelta(hours=1), "html": EMPTY}
    return spark.createDataFrame([tuple(row[c] for c in LISTING_PAGES.fieldNames())], LISTING_PAGES)


def test_a_later_empty_fetch_clears_the_stored_day(spark, scratch_dir):
    catalog, page = a_page(spark)
    pages = spark.createDataFrame([page], LISTING_PAGES)
    path = scratch_dir + "/snapshot"
    assert replace_snapshot_day(spark, path, pages, catalog, page.day_recorded).count() > 0
    pages = pages.union(later_and_empty(spark, page))
    assert replace_snapshot_day(spark, path, pages, catalog, page.day_recorded).count() == 0


def test_constant_variables_have_no_correlation(spark):
    rows = spark.range(4000).repartition(7).select(
        (F.col("id") % 40).cast("string").alias("url"), F.lit("x").alias("apartment_name"),
        (0.1 + (F.col("id") % 40) / 7).alias("est_vacancy"), (F.col("id") * 37 % 101).alias("min_price_delta"))
    got = complex_vacancy_price_correlations(rows).collect()
    assert len(got) == 40 and all(r.pairs == 100 and r.correlation is None for r in got)
