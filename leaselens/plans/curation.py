"""The curation job: snapshot generations + catalog -> curated unit-day history.

Each query function takes ``(spark, data_dir)`` where ``data_dir`` holds the stored tables
(``complexes``, ``scrape_v1``..``scrape_v3``, ``listing_pages``) as Parquet, and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaselens.operators import history, market, offers, outlook, reports
from leaselens.sources.catalog import load_complex_catalog, read_catalog
from leaselens.sources.snapshots import unify_snapshot_generations
from leaselens.sources.tables import read_table


def unified_history(spark: SparkSession, data_dir: str, keep_overlap_day: bool = False) -> DataFrame:
    v1, v2, v3 = (read_table(spark, data_dir, n) for n in ("scrape_v1", "scrape_v2", "scrape_v3"))
    if keep_overlap_day:
        return unify_snapshot_generations(v1, v2, v3, overlap_day=None)
    return unify_snapshot_generations(v1, v2, v3)


def curated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.curate_listing_history(unified_history(spark, data_dir), read_catalog(spark, data_dir))


def modelling_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_change_history(curated_history(spark, data_dir))


# ---- queries -------------------------------------------------------------------------------

def unify_snapshot_generations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three snapshot generations as one 17-column table."""
    return unified_history(spark, data_dir)


def load_complex_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked complex catalog with repeated-url counts and unit-count flags."""
    return load_complex_catalog(read_table(spark, data_dir, "complexes"))


def corrupt_id_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows with a missing or scientific-notation unit id."""
    return history.corrupt_id_rows(unified_history(spark, data_dir))


def offer_frequency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct offer texts with their row counts, most frequent first."""
    return offers.offer_frequency(history.with_clean_ids(unified_history(spark, data_dir)))


def _normalized_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = history.with_clean_ids(unified_history(spark, data_dir))
    return offers.normalize_offer_text(offers.distinct_offers(rows))


def normalize_offer_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct offer with its normalized text."""
    return _normalized_offers(spark, data_dir).select("special_offer", "clean_offer")


def offer_terms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts read in front of each discount keyword of each offer."""
    return offers.offer_terms(_normalized_offers(spark, data_dir))


def offer_discounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offer dictionary: month and move-in discounts per offer text."""
    return offers.offer_discounts(_normalized_offers(spark, data_dir))


def effective_rent_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lease total and monthly cost of every row net of its offer."""
    return history.effective_rent(unified_history(spark, data_dir))


def move_in_schedule_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed move-in dates and days until each unit is available."""
    return history.move_in_schedule(unified_history(spark, data_dir))


def unit_min_price_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: lowest price, row count and day span."""
    return history.unit_min_price(history.kept_listing_rows(unified_history(spark, data_dir)))


def listings_without_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """History urls the catalog lacks."""
    return history.listings_without_catalog(unified_history(spark, data_dir), read_catalog(spark, data_dir))


def duplicate_day_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days recorded in several files or appended twice."""
    return history.duplicate_day_audit(unified_history(spark, data_dir, keep_overlap_day=True))


def price_change_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling view with price changes and observation numbers."""
    return modelling_view(spark, data_dir)


# ---- reports -------------------------------------------------------------------------------

def _dc_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_rent_by_day_beds(curated_history(spark, data_dir), reports.DEFAULT_CITY)


def avg_rent_by_day_beds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed price per day and bedroom count in Washington DC."""
    return _dc_trend(spark, data_dir)


def rent_trend_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data of the animated rent chart: frames, months and bounds."""
    return reports.rent_trend_report(_dc_trend(spark, data_dir))


def months_covered_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month labels of the trend axis in order."""
    return reports.months_covered(_dc_trend(spark, data_dir))


def trend_prefix_query(spark: SparkSession, data_dir: str, i: int = 10) -> DataFrame:
    """The animation frame after ``i`` steps."""
    return reports.trend_prefix(_dc_trend(spark, data_dir), i)


def history_bounds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day span and highest price of the history and of its modelling view."""
    curated = curated_history(spark, data_dir)
    return reports.history_bounds(curated, history.price_change_history(curated))


def unit_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, move-in date and vacancy over time of the unit observed most often."""
    return reports.unit_history_of_busiest(curated_history(spark, data_dir))


def _deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.find_deals(curated_history(spark, data_dir))


def find_deals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-day Washington DC listings with a bedroom under $1950."""
    return _deals(spark, data_dir).drop("day_recorded")


def complex_vacancy_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vacancy per complex and day among those deals."""
    return reports.complex_vacancy_series(_deals(spark, data_dir))


def vacancy_premium_points_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancy against price premium, coincident points counted."""
    return reports.vacancy_premium_points(curated_history(spark, data_dir))


HOT_COMPLEX = "Harborview Towers"


def vacancy_price_correlation_query(spark: SparkSession, data_dir: str, apartment_name: str = HOT_COMPLEX) -> DataFrame:
    """Vacancy-premium correlation within one complex."""
    return reports.vacancy_price_correlation(curated_history(spark, data_dir), apartment_name)


def unit_price_series_query(spark: SparkSession, data_dir: str, apartment_name: str = HOT_COMPLEX) -> DataFrame:
    """Per-unit daily price lines within one complex."""
    return reports.unit_price_series(curated_history(spark, data_dir), apartment_name)


def complex_vacancy_price_correlations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancy-premium correlation of every complex."""
    return reports.complex_vacancy_price_correlations(curated_history(spark, data_dir))


def unit_listing_spells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: listing span, gaps, price moves and price range."""
    return reports.unit_listing_spells(curated_history(spark, data_dir))


def daily_price_moves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day: units that rose, fell or held their price."""
    return reports.daily_price_moves(modelling_view(spark, data_dir))


def offer_prevalence_by_city_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer share and mean discounts per city and day."""
    return reports.offer_prevalence_by_city_day(curated_history(spark, data_dir))


def best_day_to_sign_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays on which units reach their lowest effective monthly cost."""
    return reports.best_day_to_sign(curated_history(spark, data_dir))


def effective_rent_by_city_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed and effective rent per city, month and bedroom count."""
    return reports.effective_rent_by_city_month(curated_history(spark, data_dir))


def complex_daily_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per complex and day."""
    return reports.complex_daily_summary(curated_history(spark, data_dir))


def approx_distinct_units_by_city_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct units per city and day."""
    return reports.approx_distinct_units_by_city_day(curated_history(spark, data_dir))


def approx_rent_quantiles_by_city_beds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rent per city and bedroom count."""
    return reports.approx_rent_quantiles_by_city_beds(curated_history(spark, data_dir))


def unit_id_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical units whose identity text changed over time."""
    return reports.unit_id_variants(curated_history(spark, data_dir))


def weekday_price_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """On which weekday asking rents run lowest relative to each unit's usual price."""
    return reports.weekday_price_index(curated_history(spark, data_dir))


def listing_turnover_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units newly listed and units gone per complex and collection day."""
    return reports.listing_turnover(curated_history(spark, data_dir))


def offer_price_effect_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether offers lower the real monthly cost, per complex."""
    return reports.offer_price_effect(curated_history(spark, data_dir))


def unit_offer_pass_through_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed and effective cost of the same unit with and without an offer."""
    return reports.unit_offer_pass_through(curated_history(spark, data_dir))


def price_cut_lead_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: its last price cut and how long it stayed listed afterwards."""
    return reports.price_cut_lead_time(curated_history(spark, data_dir))


def unit_relisting_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that leave the listings and come back, with the gap and the prices around it."""
    return reports.unit_relisting(curated_history(spark, data_dir))


def complex_price_dispersion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of effective rent per square foot within each complex and day."""
    return market.complex_price_dispersion(curated_history(spark, data_dir))


def matched_unit_rent_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rent index per city that follows the same units."""
    return market.matched_unit_rent_index(curated_history(spark, data_dir))


def rent_premium_by_notice_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium over each unit's lowest price, by weeks until move-in."""
    return market.rent_premium_by_notice(curated_history(spark, data_dir))


def amenity_rent_effect_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median effective rent with an amenity word against that of all listings."""
    return market.amenity_rent_effect(curated_history(spark, data_dir))


def collection_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection days to backfill: a complex is missing, though listed before and after."""
    return market.collection_gaps(unified_history(spark, data_dir))


def waiting_payoff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a renter gains or risks by waiting 1 to 28 days, per city."""
    return outlook.waiting_payoff(curated_history(spark, data_dir))


def vacancy_leads_price_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether high vacancy is followed by price cuts one to four weeks later, per complex."""
    return outlook.vacancy_leads_price(curated_history(spark, data_dir))


def repair_misread_prices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices whose cents were read as dollars, put right, with costs and minimum prices redone."""
    return outlook.repair_misread_prices(unified_history(spark, data_dir))
