"""Market reports over the curated history: rent trends, deals, vacancy and price dynamics.

All reports are grouped aggregations. Spark aggregates partially before each shuffle, so a
hot complex or city contributes one partial row per task, not all of its rows. Groupings
drop NULL keys where a NULL group would be meaningless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions.dates import month_year_label, short_month_label, weekday_name
from leaselens.operators.history import OBSERVATION_ORDER
from leaselens.operators.sequence import previous_and_position

DEFAULT_CITY = "Washington DC"
DEFAULT_BUDGET = 1950


def avg_rent_by_day_beds(curated: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Mean listed price per day and bedroom count in one city, with the row count."""
    return (
        curated.filter((F.col("city") == city) & F.col("day_recorded").isNotNull() & F.col("beds").isNotNull())
        .groupBy("day_recorded", "beds")
        .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("listings"))
    )


def rent_trend_report(trend: DataFrame) -> DataFrame:
    """The animated chart's data: the trend numbered in frame order with each frame's month
    and the chart's bounds. The trend has one row per day and bedroom count, so it stays
    small whatever the history's size."""
    order = Window.orderBy("day_recorded", "beds")
    everything = Window.partitionBy()
    return trend.select(
        F.row_number().over(order).cast("bigint").alias("frame"),
        "day_recorded", "beds", "avg_price",
        month_year_label("day_recorded").alias("as_of_month"),
        F.min("day_recorded").over(everything).alias("first_day"),
        F.max("day_recorded").over(everything).alias("last_day"),
        F.max("avg_price").over(everything).alias("max_avg_price"),
    )


def months_covered(trend: DataFrame) -> DataFrame:
    """Month labels ('Jan-2022') of the trend, in order of first appearance."""
    labels = trend.groupBy(short_month_label("day_recorded").alias("month_label")).agg(
        F.min("day_recorded").alias("first_day")
    )
    return labels.withColumn("position", F.row_number().over(Window.orderBy("first_day", "month_label")).cast("int"))


def trend_prefix(trend: DataFrame, i: int) -> DataFrame:
    """One animation frame: the first ``i + 1`` trend rows and the month they reach."""
    ordered = trend.select(
        F.row_number().over(Window.orderBy("day_recorded", "beds")).cast("int").alias("position"),
        "day_recorded", "beds", "avg_price",
    ).filter(F.col("position") <= i + 1)
    return ordered.withColumn(
        "as_of_month", month_year_label(F.max("day_recorded").over(Window.partitionBy()))
    )


def history_bounds(curated: DataFrame, modelling: DataFrame) -> DataFrame:
    """First day, latest day, highest price and row count of the history and its view."""
    def bounds(df: DataFrame, view: str) -> DataFrame:
        return df.agg(
            F.min("day_recorded").alias("first_day"),
            F.max("day_recorded").alias("last_day"),
            F.max("price").alias("max_price"),
            F.count(F.lit(1)).alias("rows"),
        ).select(F.lit(view).alias("view"), "first_day", "last_day", "max_price", "rows")

    return bounds(curated, "history").unionByName(bounds(modelling, "modelling"))


def unit_history(curated: DataFrame, unique_id: str) -> DataFrame:
    """One unit's price, move-in date and vacancy over time."""
    return curated.filter(F.col("unique_id") == unique_id).select(
        "file_version", "line_no", "day_recorded", "price", "move_in_date", "est_vacancy"
    )


def busiest_unit(curated: DataFrame) -> DataFrame:
    """The unit id with the most rows (ties: smallest id), as a one-row DataFrame."""
    counts = curated.filter(F.col("unique_id").isNotNull()).groupBy("unique_id").agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.min_by("unique_id", F.struct(-F.col("n"), F.col("unique_id"))).alias("unique_id"))
    return best


def unit_history_of_busiest(curated: DataFrame) -> DataFrame:
    """``unit_history`` of the unit with the most rows, found without leaving the cluster."""
    target = busiest_unit(curated)
    return curated.join(target, on="unique_id", how="left_semi").select(
        "file_version", "line_no", "day_recorded", "price", "move_in_date", "est_vacancy"
    )


def find_deals(curated: DataFrame, city: str = DEFAULT_CITY, max_price: int = DEFAULT_BUDGET,
               as_of: dt.date | F.Column | None = None) -> DataFrame:
    """One day's listings in a city with at least one bedroom under a budget (strict).

    ``as_of`` defaults to the latest day of the history, computed in the plan."""
    rows = curated.filter((F.col("city") == city) & (F.col("beds") > 0) & (F.col("price") < max_price))
    if as_of is None:
        latest = curated.agg(F.max("day_recorded").alias("as_of"))
        rows = rows.join(latest, F.col("day_recorded") == F.col("as_of"), "left_semi")
    else:
        rows = rows.filter(F.col("day_recorded") == (as_of if isinstance(as_of, F.Column) else F.lit(as_of)))
    return rows.select(
        "file_version", "line_no", "unique_id", "apartment_name", "beds", "price",
        "true_monthly_cost", "est_vacancy", "day_recorded",
    )


def complex_vacancy_series(deals: DataFrame) -> DataFrame:
    """Mean estimated vacancy per complex and day among the given listings."""
    return (
        deals.filter(F.col("apartment_name").isNotNull())
        .groupBy("apartment_name", "day_recorded")
        .agg(F.avg("est_vacancy").alias("est_vacancy"), F.count(F.lit(1)).alias("listings"))
    )


def vacancy_premium_points(curated: DataFrame) -> DataFrame:
    """Distinct (vacancy, premium over unit minimum) points with their multiplicity."""
    return (
        curated.filter(F.col("est_vacancy").isNotNull() & F.col("min_price_delta").isNotNull())
        .groupBy("est_vacancy", "min_price_delta")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def pearson(x: str, y: str) -> tuple[F.Column, F.Column]:
    """Pair count and sample Pearson correlation of complete pairs; NULL when fewer than two
    pairs or either variable is constant (Spark's ``corr`` would raise or give NaN)."""
    pair = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(pair, F.col(x).cast("double")), F.when(pair, F.col(y).cast("double"))
    pairs = F.count(xs)
    sxy, sxx, syy = F.regr_sxy(ys, xs), F.regr_sxx(ys, xs), F.regr_syy(ys, xs)
    # Merged partial sums leave a tiny remainder for constants, so those are told by their range.
    varies = (F.min(xs) != F.max(xs)) & (F.min(ys) != F.max(ys))
    corr = F.when((pairs >= 2) & varies, F.try_divide(sxy, F.sqrt(sxx * syy)))
    return pairs.alias("pairs"), corr.alias("correlation")


def vacancy_price_correlation(curated: DataFrame, apartment_name: str) -> DataFrame:
    """Correlation of vacancy with the premium over the unit minimum within one complex."""
    pairs, corr = pearson("est_vacancy", "min_price_delta")
    return curated.filter(F.col("apartment_name") == apartment_name).agg(pairs, corr)


def complex_vacancy_price_correlations(curated: DataFrame) -> DataFrame:
    """The same correlation for every complex at once, one row per url."""
    pairs, corr = pearson("est_vacancy", "min_price_delta")
    return curated.groupBy("url").agg(F.min("apartment_name").alias("apartment_name"), pairs, corr)


def unit_price_series(curated: DataFrame, apartment_name: str) -> DataFrame:
    """Mean price per unit and day within one complex."""
    return (
        curated.filter(F.col("apartment_name") == apartment_name)
        .groupBy("unique_id", "day_recorded")
        .agg(F.avg("price").alias("price"))
    )


def unit_listing_spells(curated: DataFrame) -> DataFrame:
    """Per unit: day span, distinct days, gaps between listed days, rows, price moves and
    price range.

    Day-level facts come from a (unit, day) aggregation, so the ordered window runs over one
    row per unit and day; the price-move count orders the raw rows with the balanced
    two-level pass of ``operators.sequence``.
    """
    ordered = previous_and_position(curated, "unique_id", "day_recorded", OBSERVATION_ORDER[1:], "price",
                                    prev_name="prev_price")
    prev_price = F.col("prev_price")
    moves = ordered.select(
        "unique_id", "day_recorded", "price",
        F.when(F.col("price").isNotNull() & prev_price.isNotNull() & (F.col("price") != prev_price), 1)
        .otherwise(0).alias("moved"),
    )
    per_unit = moves.groupBy("unique_id").agg(
        F.min("day_recorded").alias("first_day"),
        F.max("day_recorded").alias("last_day"),
        F.count(F.lit(1)).alias("observations"),
        F.sum("moved").cast("bigint").alias("price_changes"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    days = curated.filter(F.col("day_recorded").isNotNull()).select("unique_id", "day_recorded").distinct()
    dw = Window.partitionBy("unique_id").orderBy("day_recorded")
    gap = F.when(F.datediff("day_recorded", F.lag("day_recorded").over(dw)) > 1, 1).otherwise(0)
    per_unit_days = days.withColumn("gap", gap).groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("days_listed"), F.sum("gap").cast("bigint").alias("gaps")
    )
    return per_unit.join(per_unit_days, on="unique_id", how="left").select(
        "unique_id", "first_day", "last_day",
        F.coalesce("days_listed", F.lit(0)).cast("bigint").alias("days_listed"),
        F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
        "observations", "price_changes", "min_price", "max_price",
    )


def daily_price_moves(changes: DataFrame) -> DataFrame:
    """Per city and day: rows, first sightings, rises, falls, unchanged and the mean move."""
    repeat = F.col("days_recorded") > 1
    return (
        changes.filter(F.col("city").isNotNull())
        .groupBy("city", "day_recorded")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("days_recorded") == 1, 1)).alias("first_seen"),
            F.count(F.when(F.col("dif") > 0, 1)).alias("ups"),
            F.count(F.when(F.col("dif") < 0, 1)).alias("downs"),
            F.count(F.when((F.col("dif") == 0) & repeat, 1)).alias("unchanged"),
            F.avg(F.when(repeat, F.col("dif"))).alias("mean_move"),
        )
    )


def offer_prevalence_by_city_day(curated: DataFrame) -> DataFrame:
    """Share of listings with an offer and the mean discounts, per city and day."""
    return (
        curated.filter(F.col("city").isNotNull())
        .groupBy("city", "day_recorded")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count("special_offer").alias("with_offer"),
            F.avg("month_discount").alias("avg_month_discount"),
            F.avg("move_in_discount").alias("avg_move_in_discount"),
        )
        .select("city", "day_recorded", "listings", "with_offer",
                (F.col("with_offer") / F.col("listings")).alias("offer_share"),
                "avg_month_discount", "avg_move_in_discount")
    )


def best_day_to_sign(curated: DataFrame) -> DataFrame:
    """Weekday on which units reach their lowest effective monthly cost.

    Per unit, the earliest day at its minimum cost is one ``min_by`` aggregate (partially
    aggregated, so no unit's rows meet in one task); the weekday tally is over units."""
    per_unit = (
        curated.filter(F.col("true_monthly_cost").isNotNull())
        .groupBy("unique_id")
        .agg(F.min_by("day_recorded", F.struct("true_monthly_cost", "day_recorded")).alias("best_day"))
    )
    per_weekday = per_unit.groupBy(weekday_name("best_day").alias("weekday")).agg(F.count(F.lit(1)).alias("units"))
    total = F.sum("units").over(Window.partitionBy())
    return per_weekday.select("weekday", "units", (F.col("units") / total).alias("share"))


def effective_rent_by_city_month(curated: DataFrame) -> DataFrame:
    """Mean listed and effective monthly rent per city, month and bedroom count."""
    return (
        curated.filter(F.col("city").isNotNull() & F.col("beds").isNotNull())
        .groupBy("city", F.trunc("day_recorded", "month").alias("month"), "beds")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("price").alias("avg_price"),
            F.avg("true_monthly_cost").alias("avg_true_monthly_cost"),
        )
    )


def complex_daily_summary(curated: DataFrame) -> DataFrame:
    """One line per complex and day: listings, distinct units, mean price, effective rent
    and vacancy, and offers. A url listed twice in the catalog may carry two names; the
    smallest is reported so the result is deterministic. Rows are shuffled once, by complex and day,
    which also brings each unit's rows of a day together."""
    read = ["url", "day_recorded", "apartment_name", "city", "unique_id", "price", "true_monthly_cost", "est_vacancy",
            F.when(F.col("special_offer").isNotNull(), True).alias("special_offer")]
    return curated.select(*read).repartition("url", "day_recorded").groupBy("url", "day_recorded").agg(
        F.min("apartment_name").alias("apartment_name"),
        F.min("city").alias("city"),
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("unique_id").alias("units_listed"),
        F.avg("price").alias("avg_price"),
        F.avg("true_monthly_cost").alias("avg_true_monthly_cost"),
        F.avg("est_vacancy").alias("avg_est_vacancy"),
        F.count("special_offer").alias("with_offer"),
    )


def approx_distinct_units_by_city_day(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct units per city and day (mergeable sketches, so the
    estimate is computed in one pass with partial aggregation), with the exact row count."""
    return (
        curated.filter(F.col("city").isNotNull())
        .groupBy("city", "day_recorded")
        .agg(F.approx_count_distinct("unique_id", rsd).alias("units"), F.count(F.lit(1)).alias("listings"))
    )


def approx_rent_quantiles_by_city_beds(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile rent per city and bedroom count (Greenwald-
    Khanna sketches, relative rank error 1/accuracy), with the exact row count."""
    rows = curated.filter(F.col("city").isNotNull() & F.col("beds").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return rows.groupBy("city", "beds").agg(F.count(F.lit(1)).alias("listings"), q.alias("q")).select(
        "city", "beds", "listings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def unit_id_variants(curated: DataFrame) -> DataFrame:
    """Physical units (url, building, unit, area) and the identity strings they carried.

    The distinct ids per physical unit are found by a (unit, id) aggregation first, so the
    collected list holds distinct ids only, never one entry per row."""
    rows = curated.filter(F.col("building_id").isNotNull() & F.col("unit_id").isNotNull()).select(
        "url",
        F.regexp_replace("building_id", r"(?U)^\s+|\s+$", "").alias("building_id"),
        F.regexp_replace("unit_id", r"(?U)^\s+|\s+$", "").alias("unit_id"),
        "sq_ft", "unique_id", "day_recorded",
    )
    key = ["url", "building_id", "unit_id", "sq_ft"]
    per_id = rows.groupBy(*key, "unique_id").agg(
        F.min("day_recorded").alias("first_day"), F.max("day_recorded").alias("last_day")
    )
    return per_id.groupBy(*key).agg(
        F.count("unique_id").alias("ids_seen"),
        F.array_sort(F.collect_list("unique_id")).alias("unique_ids"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ).filter(F.col("ids_seen") >= 1)


def weekday_price_index(curated: DataFrame) -> DataFrame:
    """Per weekday of collection: listings and the mean of each listing's price over its
    unit's mean price (1.0 = the unit's usual price), reported to six decimals.

    Each unit's mean is an aggregation joined back, so no unit's rows meet in one task; the
    weekday tally is a seven-group aggregation."""
    priced = curated.filter(F.col("price").isNotNull() & F.col("unique_id").isNotNull())
    unit_mean = priced.groupBy("unique_id").agg(F.avg("price").alias("unit_mean"))
    rows = priced.join(unit_mean, on="unique_id", how="inner").filter(F.col("unit_mean") > 0)
    return rows.groupBy(weekday_name("day_recorded").alias("weekday")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.round(F.avg(F.col("price") / F.col("unit_mean")), 6).alias("price_index"),
    )


def listing_turnover(curated: DataFrame) -> DataFrame:
    """Per complex and collection day: distinct units listed, units newly listed and units
    gone since the complex's previous collection day (NULL on its first day).

    Presence is the distinct (url, day, unit) set; each complex's previous and next
    collection days come from a window over its (url, day) rows, at most one per calendar
    day. New and gone units are anti-joins on (url, day, unit), keys that spread a hot
    complex over its days and units."""
    present = (
        curated.filter(F.col("url").isNotNull() & F.col("day_recorded").isNotNull() & F.col("unique_id").isNotNull())
        .select("url", "day_recorded", "unique_id").distinct()
    )
    by_day = Window.partitionBy("url").orderBy("day_recorded")
    days = present.select("url", "day_recorded").distinct().select(
        "url", "day_recorded",
        F.lag("day_recorded").over(by_day).alias("prev_day"),
        F.lead("day_recorded").over(by_day).alias("next_day"),
    )
    listed = present.groupBy("url", "day_recorded").agg(F.count(F.lit(1)).alias("listed"))
    seen_before = present.select("url", F.col("day_recorded").alias("prev_day"), "unique_id")
    new = (
        present.join(days.filter(F.col("prev_day").isNotNull()), ["url", "day_recorded"])
        .join(seen_before, ["url", "prev_day", "unique_id"], "left_anti")
        .groupBy("url", "day_recorded").agg(F.count(F.lit(1)).alias("new_units"))
    )
    seen_after = present.select("url", F.col("day_recorded").alias("next_day"), "unique_id")
    gone = (
        present.join(days.filter(F.col("next_day").isNotNull()), ["url", "day_recorded"])
        .join(seen_after, ["url", "next_day", "unique_id"], "left_anti")
        .groupBy("url", F.col("next_day").alias("day_recorded")).agg(F.count(F.lit(1)).alias("gone_units"))
    )
    first = F.col("prev_day").isNull()
    return (
        days.join(listed, ["url", "day_recorded"], "left")
        .join(new, ["url", "day_recorded"], "left")
        .join(gone, ["url", "day_recorded"], "left")
        .select(
            "url", "day_recorded", "prev_day", "listed",
            F.when(first, F.lit(None)).otherwise(F.coalesce("new_units", F.lit(0))).cast("bigint").alias("new_units"),
            F.when(first, F.lit(None)).otherwise(F.coalesce("gone_units", F.lit(0))).cast("bigint").alias("gone_units"),
        )
    )


def offer_price_effect(curated: DataFrame) -> DataFrame:
    """Per complex: rows with and without a promotional offer, the mean listed price and
    mean effective monthly cost of each, and the mean monthly saving the offers imply
    (listed minus effective, over rows with an offer). One grouped aggregation. Rows of the first
    file generation are left out: it has no offer column, so whether they had an offer is unknown."""
    with_offer = F.col("special_offer").isNotNull()
    return (
        curated.filter("url IS NOT NULL AND file_version > 1")
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count(F.when(with_offer, 1)).alias("with_offer"),
            F.avg(F.when(with_offer, F.col("price"))).alias("avg_price_with_offer"),
            F.avg(F.when(~with_offer, F.col("price"))).alias("avg_price_without_offer"),
            F.avg(F.when(with_offer, F.col("true_monthly_cost"))).alias("avg_cost_with_offer"),
            F.avg(F.when(~with_offer, F.col("true_monthly_cost"))).alias("avg_cost_without_offer"),
            F.avg(F.when(with_offer, F.col("price") - F.col("true_monthly_cost"))).alias("avg_monthly_saving"),
        )
    )


def unit_offer_pass_through(curated: DataFrame) -> DataFrame:
    """Per unit seen both with and without an offer: rows of each kind and the mean listed
    price and effective monthly cost of each, so an offer's effect is read on the same unit
    rather than across a changing mix of units. One grouped aggregation by unit, without the
    first file generation, whose offers are unknown."""
    with_offer = F.col("special_offer").isNotNull()
    per_unit = curated.filter("unique_id IS NOT NULL AND file_version > 1").groupBy("unique_id").agg(
        F.count(F.when(with_offer, 1)).alias("rows_with_offer"),
        F.count(F.when(~with_offer, 1)).alias("rows_without_offer"),
        F.avg(F.when(with_offer, F.col("price"))).alias("avg_price_with_offer"),
        F.avg(F.when(~with_offer, F.col("price"))).alias("avg_price_without_offer"),
        F.avg(F.when(with_offer, F.col("true_monthly_cost"))).alias("avg_cost_with_offer"),
        F.avg(F.when(~with_offer, F.col("true_monthly_cost"))).alias("avg_cost_without_offer"),
    )
    return per_unit.filter((F.col("rows_with_offer") > 0) & (F.col("rows_without_offer") > 0))


def price_cut_lead_time(curated: DataFrame) -> DataFrame:
    """Per unit whose price was ever cut: the number of cuts, the day of its last cut (a
    price below the unit's previous observation), its last listed day and the days between,
    a view of how soon a cut precedes a lease. Observation order is the history's
    (day, url, file_version, line_no); the previous price comes from the balanced two-level
    pass, so no unit's rows meet in one task."""
    ordered = previous_and_position(curated, "unique_id", "day_recorded", OBSERVATION_ORDER[1:], "price",
                                    prev_name="prev_price")
    cut = F.col("price") < F.col("prev_price")
    per_unit = ordered.groupBy("unique_id").agg(
        F.count(F.when(cut, 1)).alias("price_cuts"),
        F.max(F.when(cut, F.col("day_recorded"))).alias("last_cut_day"),
        F.max("day_recorded").alias("last_listed_day"),
    )
    return per_unit.filter(F.col("price_cuts") > 0).withColumn(
        "days_listed_after_cut", F.datediff("last_listed_day", "last_cut_day"))


def unit_relisting(curated: DataFrame) -> DataFrame:
    """Each return of a unit to its complex's listings after it was missing from at least one
    collection of them: the last day it was seen before, the day it came back, on how many collected
    days it was away, and its last price before and first price after (in observation order). Days on
    which the complex wasn't collected tell nothing and don't count.

    Built on a (unit, day) aggregate, so the windows run over at most one row per unit, or complex,
    and calendar day."""
    order = F.struct(*[F.col(c) for c in OBSERVATION_ORDER[1:]])
    per_day = (
        curated.filter(F.col("url").isNotNull() & F.col("unique_id").isNotNull() & F.col("day_recorded").isNotNull())
        .groupBy("url", "unique_id", "day_recorded")
        .agg(F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"))
    )
    collected = per_day.select("url", "day_recorded").distinct().withColumn(
        "nth", F.row_number().over(Window.partitionBy("url").orderBy("day_recorded")))
    days = Window.partitionBy("url", "unique_id").orderBy("day_recorded")
    with_prev = per_day.join(collected, ["url", "day_recorded"]).select(
        "url", "unique_id", "day_recorded", "first_price",
        F.lag("day_recorded").over(days).alias("prev_day"),
        F.lag("last_price").over(days).alias("prev_last_price"),
        (F.col("nth") - F.lag("nth").over(days) - 1).alias("days_away"),
    )
    return with_prev.filter("days_away > 0").select(
        "unique_id",
        F.col("prev_day").alias("left_after"),
        F.col("day_recorded").alias("back_on"),
        "days_away",
        F.col("prev_last_price").alias("price_before"),
        F.col("first_price").alias("price_after"),
        "url",
    )
