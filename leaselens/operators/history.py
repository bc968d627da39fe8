"""The curated unit-day history and the views and quarantines derived from it.

Scale notes. Every step is a narrow projection or filter except three:

* the offer dictionary (a distinct-offer aggregation, joined back; see ``operators.offers``);
* each unit's minimum price: an aggregation by ``unique_id`` (partially aggregated on the map
  side, so a unit with a huge number of rows still ships one row per task) joined back to the
  rows, instead of an unordered window that would put all of a unit's rows in one task;
* the catalog join, which leaves the rows where they are or deals a hot complex over many
  tasks (see ``operators.lookup``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.functions.dates import parse_move_in
from leaselens.functions.text import strip_ws
from leaselens.operators.lookup import join_lookup
from leaselens.operators.offers import attach_discounts, build_offer_dictionary, effective_rent_columns
from leaselens.operators.sequence import previous_and_position, with_global_position
from leaselens.schemas import SNAPSHOT_COLUMNS

# Move-in "dates" that are debris of the spec layouts rather than dates.
MOVE_IN_DEBRIS = ["Walk-up", "Level"]
# Offers were first recorded on the day after this one.
OFFER_ERA_START = dt.date(2021, 12, 31)
# A one-word floor label; any space fails.
ONE_WORD_FLOOR = r"(?U)^[\w\d_-]*$"

# Order of a unit's observations: by day, then complex page, then file and file position.
# A url listed twice in the catalog gives two copies of a row that differ only in the
# catalog columns; those break the remaining ties so the order is total.
OBSERVATION_ORDER = ["day_recorded", "url", "file_version", "line_no", "apartment_name", "city", "address"]

CURATED_COLUMNS = [
    "price", "lease_term", "beds", "baths", "sq_ft", "floor", "move_in_date", "amenity", "url",
    "building_id", "unit_id", "special_offer", "day_recorded", "est_vacancy", "unique_id",
    "line_no", "file_version", "month_discount", "move_in_discount", "total_cost",
    "true_monthly_cost", "days_till_available", "min_price", "min_price_delta",
    "apartment_name", "city", "address",
]

# Leading columns of the modelling view; every other curated column follows them.
CHANGE_KEY_COLUMNS = ["unique_id", "day_recorded", "url", "file_version", "line_no", "price"]


def corrupt_id_condition() -> F.Column:
    """True for ids that are missing or were mangled into scientific notation ('E+')."""
    trimmed = strip_ws(F.col("unique_id"))
    return F.col("unique_id").isNull() | trimmed.contains("E+")


def with_clean_ids(listings: DataFrame) -> DataFrame:
    """Trim the unit id and drop rows whose id is missing or contains 'E+'."""
    kept = listings.filter(F.col("unique_id").isNotNull() & ~F.col("unique_id").contains("E+"))
    return kept.withColumn("unique_id", strip_ws(F.col("unique_id")))


def corrupt_id_rows(unified: DataFrame) -> DataFrame:
    """Quarantine: rows whose id is missing ('missing') or holds 'E+' ('scientific')."""
    return unified.filter(corrupt_id_condition()).select(
        "file_version", "line_no", "url", "day_recorded", "unique_id",
        F.when(F.col("unique_id").isNull(), "missing").otherwise("scientific").alias("reason"),
    )


def drop_move_in_debris(listings: DataFrame) -> DataFrame:
    """Drop rows whose move-in text is layout debris; NULL is kept."""
    return listings.filter(F.col("move_in_date").isNull() | ~F.col("move_in_date").isin(MOVE_IN_DEBRIS))


def with_move_in(listings: DataFrame, target: str = "move_in_date") -> DataFrame:
    """Parse the move-in text and count days from recording until the unit is available."""
    parsed = listings.withColumn(target, parse_move_in(F.col("move_in_date")))
    return parsed.withColumn("days_till_available", F.datediff(F.col(target), F.col("day_recorded")))


def unit_min_price(listings: DataFrame) -> DataFrame:
    """Per unit: lowest non-NULL price, number of rows and first and last day."""
    return listings.groupBy("unique_id").agg(
        F.min("price").alias("min_price"),
        F.count(F.lit(1)).alias("observations"),
        F.min("day_recorded").alias("first_day"),
        F.max("day_recorded").alias("last_day"),
    )


def with_unit_min_price(listings: DataFrame) -> DataFrame:
    """Add each unit's all-history minimum price and each row's excess over it.

    A task holds its share of the minima and lets the rows pass, which are many more, unsorted."""
    mins = listings.groupBy("unique_id").agg(F.min("price").alias("min_price"))
    return listings.join(mins.hint("shuffle_hash"), on="unique_id", how="left").withColumn(
        "min_price_delta", F.col("price") - F.col("min_price")
    )


def attach_complex_info(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join name, city and address by exact url; a url listed twice yields two rows."""
    return join_lookup(listings, catalog.select("url", "apartment_name", "city", "address"), "url")


def kept_listing_rows(unified: DataFrame) -> DataFrame:
    """Rows the history keeps, before costing: clean ids, no move-in debris."""
    return drop_move_in_debris(with_clean_ids(unified))


def costed_listings(kept: DataFrame, offer_rows: DataFrame | None = None) -> DataFrame:
    """Kept rows with their discounts, costs, move-in date and days until then. All of it follows
    from the row itself.

    ``offer_rows`` are the rows the offer dictionary is built from; by default the kept rows.
    """
    dictionary = build_offer_dictionary(offer_rows if offer_rows is not None else kept)
    return with_move_in(attach_discounts(kept, dictionary).withColumns(effective_rent_columns()))


def curate_listing_history(unified: DataFrame, catalog: DataFrame,
                           offer_rows: DataFrame | None = None) -> DataFrame:
    """The curated unit-day history (27 columns).

    Only the lowest prices need a shuffle of the rows, so every other column is added after it."""
    kept = kept_listing_rows(unified)
    costed = costed_listings(with_unit_min_price(kept), offer_rows if offer_rows is not None else kept)
    return attach_complex_info(costed, catalog).select(*CURATED_COLUMNS)


def effective_rent(unified: DataFrame) -> DataFrame:
    """Every unified row with its discounts, lease total and monthly cost."""
    dictionary = build_offer_dictionary(with_clean_ids(unified))
    return (
        attach_discounts(unified, dictionary)
        .withColumns(effective_rent_columns())
        .select("file_version", "line_no", "price", "lease_term", "month_discount",
                "move_in_discount", "total_cost", "true_monthly_cost")
    )


def move_in_schedule(unified: DataFrame) -> DataFrame:
    kept = kept_listing_rows(unified)
    return with_move_in(kept, target="move_in").select(
        "file_version", "line_no", "move_in", "day_recorded", "days_till_available"
    )


def modelling_rows(curated: DataFrame, after: dt.date = OFFER_ERA_START) -> DataFrame:
    """Rows of the offer era with a clean one-word floor."""
    return curated.filter(
        (F.col("day_recorded") > F.lit(after))
        & F.col("floor").isNotNull()
        & F.col("floor").rlike(ONE_WORD_FLOOR)
    )


def price_change_history(curated: DataFrame, after: dt.date = OFFER_ERA_START) -> DataFrame:
    """The modelling view: each kept row with its price change since the unit's previous
    observation (0 for the first or when either price is missing) and its observation
    number from 1. Both come from one ordered pass that stays balanced when a unit has
    very many rows (see ``operators.sequence``)."""
    rows = modelling_rows(curated, after)
    ordered = previous_and_position(rows, "unique_id", "day_recorded", OBSERVATION_ORDER[1:], "price",
                                    prev_name="_prev_price", position_name="days_recorded")
    changed = ordered.withColumn(
        "dif", F.coalesce(F.col("price") - F.col("_prev_price"), F.lit(0)).cast("bigint")
    ).drop("_prev_price")
    rest = [c for c in CURATED_COLUMNS if c not in CHANGE_KEY_COLUMNS]
    return changed.select(*CHANGE_KEY_COLUMNS, "dif", "days_recorded", *rest)


def listings_without_catalog(unified: DataFrame, catalog: DataFrame) -> DataFrame:
    """Urls of the history that the catalog lacks, with their row counts and day span."""
    missing = unified.join(catalog.select("url"), on="url", how="left_anti")
    return missing.groupBy("url").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("day_recorded").alias("first_day"),
        F.max("day_recorded").alias("last_day"),
    )


def duplicate_day_audit(unified_all_days: DataFrame) -> DataFrame:
    """Per collection day: the file versions holding it, its rows and how many of them are
    repeats of another row on the 15 snapshot columns; suspect when either is off."""
    distinct_rows = (
        unified_all_days.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("day_recorded").agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    per_day = unified_all_days.groupBy("day_recorded").agg(
        F.array_sort(F.collect_set("file_version")).alias("file_versions"),
        F.count(F.lit(1)).alias("rows"),
    )
    joined = per_day.alias("d").join(
        distinct_rows.alias("r"), F.col("d.day_recorded").eqNullSafe(F.col("r.day_recorded")), "left"
    ).select("d.day_recorded", "file_versions", "rows", "distinct_rows")
    repeated = (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")
    return joined.select(
        "day_recorded", "file_versions", "rows", repeated,
        ((F.size("file_versions") > 1) | (F.col("rows") - F.col("distinct_rows") > 0)).alias("suspect"),
    )


def slice_listings(listings: DataFrame, apartment_name: str | None = None, city: str | None = None) -> DataFrame:
    """Rows of one complex and/or one city (exact match; NULL never matches)."""
    rows = listings
    if apartment_name is not None:
        rows = rows.filter(F.col("apartment_name") == apartment_name)
    if city is not None:
        rows = rows.filter(F.col("city") == city)
    return rows


def sort_history(listings: DataFrame, keys: tuple[str, ...] = ("day_recorded", "url")) -> DataFrame:
    """The history in ascending key order with missing values last (a range-partitioned
    global sort, for output files that must be in order)."""
    return listings.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def with_position(listings: DataFrame) -> DataFrame:
    """The sorted history with each row's ``position`` from 1, without gaps."""
    return with_global_position(listings, [F.col(k).asc_nulls_last() for k in OBSERVATION_ORDER])


def stamp_snapshot_day(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Give rows collected without a day of their own the run's collection day."""
    return rows.withColumn("day_recorded", F.lit(as_of).cast("date"))
