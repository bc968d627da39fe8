"""The collection job: stored complex pages + catalog -> daily listing snapshot.

Query functions take ``(spark, data_dir)``. Pages are parsed where they are read. Where a table
has fewer row groups than the cluster has cores, ``page_partitions`` spreads them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.operators import extract
from leaselens.schemas import COLLECTED_SNAPSHOT
from leaselens.session import materialize
from leaselens.sources.catalog import read_catalog
from leaselens.sources.files import read_day_partitioned, replace_days, work_dir
from leaselens.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str, page_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    pages = read_table(spark, data_dir, "listing_pages")
    if page_partitions:
        pages = pages.repartition(page_partitions, "page_id")
    return pages, read_catalog(spark, data_dir)


def collected_cards(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cards of the used pages. The parsed sections feed both the vacancy count and the
    snapshot rows, so they are kept once and every page is parsed once."""
    return extract.unit_cards(materialize(extract.used_sections(pages, catalog)))


def snapshot_from_pages(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """The daily snapshot of every (url, day) in ``pages``."""
    return extract.collect_daily_snapshot(collected_cards(pages, catalog), catalog)


def extract_bedroom_sections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bedroom sections 0..3 of each used page, with card counts and waitlist flags."""
    pages, catalog = _inputs(spark, data_dir)
    return extract.bedroom_sections(extract.used_sections(pages, catalog))


def extract_unit_cards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price, spec and amenity text of every card of non-waitlisted sections."""
    pages, catalog = _inputs(spark, data_dir)
    return collected_cards(pages, catalog)


def extract_id_markers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building and unit ids aligned to cards by position."""
    pages, catalog = _inputs(spark, data_dir)
    return collected_cards(pages, catalog).select("page_id", "bedroom_type", "card_pos", "building_id", "unit_id")


def parse_unit_specs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lease term, beds, baths, area, floor and move-in text of every card."""
    pages, catalog = _inputs(spark, data_dir)
    return extract.parse_unit_specs(collected_cards(pages, catalog))


def estimate_vacancy_query(spark: SparkSession, data_dir: str, page_partitions: int | None = None) -> DataFrame:
    """Cards per complex and day over the complex's units, with the day's complex number."""
    pages, catalog = _inputs(spark, data_dir, page_partitions)
    return extract.estimate_vacancy(collected_cards(pages, catalog), catalog)


def unit_identity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity string and cleaned floor label of every snapshot card."""
    pages, catalog = _inputs(spark, data_dir)
    return extract.unit_identity(collected_cards(pages, catalog), catalog)


def misparsed_floor_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards dropped from the snapshot because their floor is layout debris."""
    pages, catalog = _inputs(spark, data_dir)
    return extract.misparsed_floor_rows(collected_cards(pages, catalog))


def page_parse_failures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used pages that yield no listing rows, with the reason."""
    pages, catalog = _inputs(spark, data_dir)
    return extract.page_parse_failures(pages, catalog, extract.used_sections(pages, catalog))


def duplicate_page_fetches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complexes and days stored more than once, with the fetch that is used."""
    pages, _ = _inputs(spark, data_dir)
    return extract.duplicate_page_fetches(pages)


def pages_outside_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages of urls the catalog does not list."""
    pages, catalog = _inputs(spark, data_dir)
    return extract.pages_outside_catalog(pages, catalog)


def collect_daily_snapshot_query(spark: SparkSession, data_dir: str, page_partitions: int | None = None) -> DataFrame:
    """The daily listing snapshot built from every stored page, stored by day."""
    pages, catalog = _inputs(spark, data_dir, page_partitions)
    folder = f"{work_dir(spark, 'collection')}/snapshot"
    return store_days(pages, catalog, folder).select(*extract.SNAPSHOT_OUTPUT)


# ---- stored snapshot -------------------------------------------------------------------------

def collect_days(pages: DataFrame, catalog: DataFrame, days) -> DataFrame:
    """The snapshot of the given collection days only. A day's complex numbers and vacancy
    depend on that day's pages alone, so the day filter is pushed to the page scan."""
    day_pages = pages.filter(F.col("day_recorded").isin(list(days)))
    return snapshot_from_pages(day_pages, catalog)


def store_days(pages: DataFrame, catalog: DataFrame, snapshot_path: str) -> DataFrame:
    """Collect ``pages`` into the stored snapshot, replacing every day they hold, and return
    the stored snapshot."""
    days = [r.day_recorded for r in pages.select("day_recorded").distinct().collect()]
    replace_days(snapshot_from_pages(pages, catalog), snapshot_path, days)
    return read_day_partitioned(pages.sparkSession, snapshot_path, COLLECTED_SNAPSHOT)


def replace_snapshot_day(spark: SparkSession, snapshot_path: str, pages: DataFrame, catalog: DataFrame,
                         day) -> DataFrame:
    """Upsert one collection day into the stored snapshot: the day is rebuilt from all of its
    pages and only its partition is overwritten, so a re-run replaces rather than duplicates
    it and every other day stays as stored. Returns the stored snapshot."""
    replace_days(collect_days(pages, catalog, [day]), snapshot_path, [day])
    return read_day_partitioned(spark, snapshot_path, COLLECTED_SNAPSHOT).select(*extract.SNAPSHOT_OUTPUT)
