"""Promotional offers: the offer dictionary and the effective rent it implies.

Offers are parsed once per distinct text, never per listing row: the listing history is
reduced to its distinct offers (a partial aggregation, so a hot offer costs nothing extra),
each is normalized and read, and the small dictionary is joined back. Most rows have no offer
and many share one, so the join never gathers rows by their offer (see ``operators.lookup``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions.offers import OFFER_KEYWORDS, keyword_amount_text, normalize_offer, parse_amount
from leaselens.operators.lookup import join_lookup

WEEKS_PER_YEAR = 52
MONTHS_PER_YEAR = 12


def offer_frequency(listings: DataFrame) -> DataFrame:
    """Distinct non-NULL offer texts with the number of rows carrying each, most frequent
    first; ``position`` breaks ties by the text in binary order."""
    counts = (
        listings.filter(F.col("special_offer").isNotNull())
        .groupBy("special_offer")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    # The distinct offers are few; the global order is over that small aggregate only.
    order = Window.orderBy(F.col("listings").desc(), F.col("special_offer").asc())
    return counts.withColumn("position", F.row_number().over(order).cast("int"))


def distinct_offers(listings: DataFrame) -> DataFrame:
    """Distinct non-NULL offer texts with the number of rows carrying each."""
    return (
        listings.filter(F.col("special_offer").isNotNull())
        .groupBy("special_offer")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def normalize_offer_text(offers: DataFrame) -> DataFrame:
    """One row per distinct offer with its normalized text ``clean_offer``."""
    cols = ["special_offer", normalize_offer(F.col("special_offer")).alias("clean_offer")]
    if "listings" in offers.columns:
        cols.append("listings")
    return offers.select(*cols)


def _keyword_column(i: int) -> str:
    return f"amount_{i}"


def _wide_terms(normalized: DataFrame) -> DataFrame:
    """Per offer, the amount in front of each keyword (NULL when absent), one column each."""
    cols = [F.col("special_offer")] + ([F.col("listings")] if "listings" in normalized.columns else [])
    for i, (keyword, _kind) in enumerate(OFFER_KEYWORDS):
        cols.append(parse_amount(keyword_amount_text(F.col("clean_offer"), keyword)).alias(_keyword_column(i)))
    return normalized.select(*cols)


def _after_distinct(df: DataFrame) -> list[str]:
    return ["listings"] if "listings" in df.columns else []


def _kept_after_distinct(df: DataFrame, cond: F.Column) -> F.Column:
    """``cond`` written so the optimizer keeps it after the distinct-offer aggregation.

    A filter that reads only the grouping column would be pushed below the aggregation and
    run the offer regexes on every listing row; tying it to the aggregate's count keeps the
    parsing on the distinct texts only."""
    if "listings" in df.columns:
        return F.when(F.col("listings") > 0, cond).otherwise(F.lit(False))
    return cond


def offer_terms(normalized: DataFrame) -> DataFrame:
    """Per offer and keyword, the amount written just before the keyword; offers or keywords
    without a numeric amount give no row."""
    wide = _wide_terms(normalized)
    entries = [
        F.struct(F.lit(keyword).alias("keyword"), F.col(_keyword_column(i)).alias("amount"),
                 F.lit(kind).alias("kind"))
        for i, (keyword, kind) in enumerate(OFFER_KEYWORDS)
    ]
    exploded = wide.select("special_offer", *_after_distinct(wide), F.explode(F.array(*entries)).alias("t"))
    return exploded.filter(_kept_after_distinct(exploded, F.col("t.amount").isNotNull())).select(
        "special_offer", "t.keyword", "t.amount", "t.kind")


def offer_discounts(normalized: DataFrame) -> DataFrame:
    """The offer dictionary: months of free rent (weeks count 12/52 of a month each) and
    dollars off move-in costs per offer text. Offers with no readable term have no row.

    The terms are added in keyword order in one expression, so the result does not depend on
    the order rows reach an aggregate.
    """
    wide = _wide_terms(normalized)
    month_terms, move_in_terms, any_term = [], [], []
    for i, (_keyword, kind) in enumerate(OFFER_KEYWORDS):
        a = F.col(_keyword_column(i))
        any_term.append(a.isNotNull())
        if kind == "months":
            month_terms.append(F.coalesce(a, F.lit(0.0)))
        elif kind == "weeks":
            month_terms.append(F.coalesce(a * MONTHS_PER_YEAR / WEEKS_PER_YEAR, F.lit(0.0)))
        else:
            move_in_terms.append(F.coalesce(a, F.lit(0.0)))
    month = month_terms[0]
    for term in month_terms[1:]:
        month = month + term
    move_in = move_in_terms[0]
    for term in move_in_terms[1:]:
        move_in = move_in + term
    has_term = any_term[0]
    for cond in any_term[1:]:
        has_term = has_term | cond
    return wide.filter(_kept_after_distinct(wide, has_term)).select(
        "special_offer",
        month.cast("double").alias("month_discount"),
        move_in.cast("double").alias("move_in_discount"),
    )


def build_offer_dictionary(listings: DataFrame) -> DataFrame:
    """Distinct offers of ``listings`` -> normalized -> the discount dictionary."""
    return offer_discounts(normalize_offer_text(distinct_offers(listings)))


def attach_discounts(listings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Left-join the dictionary on the exact offer text; missing discounts become 0."""
    joined = join_lookup(listings, dictionary, "special_offer")
    return joined.withColumns(
        {
            "month_discount": F.coalesce(F.col("month_discount"), F.lit(0.0)),
            "move_in_discount": F.coalesce(F.col("move_in_discount"), F.lit(0.0)),
        }
    )


def effective_rent_columns() -> dict[str, F.Column]:
    """Lease total and monthly cost net of offers; NULL when price or term is missing or the
    term is 0. No rounding or clamping."""
    price, term = F.col("price").cast("double"), F.col("lease_term").cast("double")
    total = price * (term - F.col("month_discount")) - F.col("move_in_discount")
    valid = F.col("price").isNotNull() & F.col("lease_term").isNotNull() & (F.col("lease_term") != 0)
    return {
        "total_cost": F.when(valid, total),
        "true_monthly_cost": F.when(valid, total / term),
    }
