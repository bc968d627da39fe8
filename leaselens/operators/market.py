"""Market reports on the curated history that compare units, amenities, notice and collection days.

Every report aggregates the rows first. Windows run over at most one row per complex or city
and calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def complex_price_dispersion(curated: DataFrame) -> DataFrame:
    """Per complex and day, the spread of effective rent per square foot across its units.

    A unit's rate is the mean over its rows of that day, so repeated rows don't weigh more.
    Rows are shuffled once, by complex and day, which serves both means."""
    unit_rates = (
        curated.filter("day_recorded IS NOT NULL AND unique_id IS NOT NULL AND true_monthly_cost IS NOT NULL")
        .filter(F.col("sq_ft") > 0)
        .select("url", "day_recorded", "unique_id", (F.col("true_monthly_cost") / F.col("sq_ft")).alias("rate"))
        .repartition("url", "day_recorded")
        .groupBy("url", "day_recorded", "unique_id")
        .agg(F.avg("rate").alias("rate"))
    )
    return unit_rates.groupBy("url", "day_recorded").agg(
        F.count(F.lit(1)).alias("units"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg("rate").alias("mean_rate"),
        F.stddev_pop("rate").alias("stddev_rate"),
    )


# Of the same unit, prices this many times apart are cents misread as dollars.
MISREAD_FACTOR = 10


def matched_unit_rent_index(curated: DataFrame) -> DataFrame:
    """Daily rent index per city, 100 on its first day, chained from the units priced both on a
    day and on the city's previous day. A changing mix of listings doesn't move it."""
    prices = (
        curated.filter("city IS NOT NULL AND day_recorded IS NOT NULL AND price > 0")
        .groupBy("city", "day_recorded", "unique_id")
        .agg(F.avg("price").alias("price"))
    )
    by_day = Window.partitionBy("city").orderBy("day_recorded")
    days = prices.select("city", "day_recorded").distinct().withColumn(
        "previous_day", F.lag("day_recorded").over(by_day))
    before = prices.select("city", F.col("day_recorded").alias("previous_day"), "unique_id",
                           F.col("price").alias("previous_price"))
    pairs = (
        prices.join(days.filter("previous_day IS NOT NULL"), ["city", "day_recorded"])
        .join(before, ["city", "previous_day", "unique_id"])
        .filter(F.greatest("price", "previous_price") < MISREAD_FACTOR * F.least("price", "previous_price"))
    )
    changes = pairs.groupBy("city", "day_recorded").agg(
        F.count(F.lit(1)).alias("matched_units"),
        (F.sum("price") / F.sum("previous_price")).alias("change"),
    )
    return days.join(changes, ["city", "day_recorded"], "left").select(
        "city", "day_recorded",
        F.coalesce("matched_units", F.lit(0)).alias("matched_units"),
        F.coalesce("change", F.lit(1.0)).alias("change"),
    ).withColumn("rent_index", 100 * F.product("change").over(by_day))


def rent_premium_by_notice(curated: DataFrame) -> DataFrame:
    """Per city and whole weeks until move-in: how far above its lowest price a unit is listed."""
    rows = curated.filter("city IS NOT NULL AND days_till_available IS NOT NULL AND min_price_delta IS NOT NULL")
    return rows.groupBy("city", F.floor(F.col("days_till_available") / 7).cast("int").alias("weeks_ahead")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.median("min_price_delta").alias("median_premium"),
        F.avg((F.col("min_price_delta") == 0).cast("double")).alias("share_at_lowest"),
    )


def amenity_rent_effect(curated: DataFrame) -> DataFrame:
    """Per city, bedroom count and amenity word: the median effective rent of the listings with
    the word against that of all listings.

    Spark's exact median keeps a count for each distinct rent and merges those counts, so its
    state grows with the number of different rents and not with the rows."""
    rows = curated.filter("city IS NOT NULL AND beds IS NOT NULL AND amenity IS NOT NULL "
                          "AND true_monthly_cost IS NOT NULL")
    everything = rows.groupBy("city", "beds").agg(
        F.count(F.lit(1)).alias("listings_all"), F.median("true_monthly_cost").alias("median_cost_all"))
    with_word = (
        rows.select("city", "beds", "true_monthly_cost", F.explode(F.array_distinct("amenity")).alias("word"))
        .filter("word IS NOT NULL")
        .groupBy("city", "beds", "word")
        .agg(F.count(F.lit(1)).alias("listings_with"), F.median("true_monthly_cost").alias("median_cost_with"))
    )
    return with_word.join(everything, ["city", "beds"]).select(
        "city", "beds", "word", "listings_with", "listings_all", "median_cost_with", "median_cost_all")


def collection_gaps(unified: DataFrame) -> DataFrame:
    """Runs of collection days on which a complex has no rows though it has some before and after.

    Collection days are numbered over all complexes (one row per calendar day), so a run is a
    jump in the numbers of a complex's own days."""
    listed = unified.filter("day_recorded IS NOT NULL").groupBy("url", "day_recorded").agg(
        F.count(F.lit(1)).alias("listings"))
    calendar = Window.orderBy("day_recorded")
    days = listed.select("day_recorded").distinct().select(
        "day_recorded",
        F.row_number().over(calendar).alias("number"),
        F.lag("day_recorded").over(calendar).alias("day_before"),
        F.lead("day_recorded").over(calendar).alias("day_after"),
    )
    own_days = Window.partitionBy("url").orderBy("day_recorded")
    return listed.join(days, "day_recorded").select(
        "url",
        F.col("day_after").alias("first_missed"),
        F.lead("day_before").over(own_days).alias("last_missed"),
        (F.lead("number").over(own_days) - F.col("number") - 1).cast("bigint").alias("missed_days"),
        F.col("listings").alias("listings_before"),
        F.lead("listings").over(own_days).alias("listings_after"),
    ).filter("missed_days > 0")
