"""Stored complex pages -> sections -> unit cards -> the daily listing snapshot.

Plan shape, chosen for scale:

1. Every stored page is parsed where it is read (one ``mapInArrow`` pass, no shuffle), so the
   page markup, the bulk of the data, never crosses the network. The id slices are cut where
   the page is parsed, so no markup is copied or handed on.
2. The parsed sections are hash-partitioned once by (url, day). Choosing the latest fetch of
   each (url, day), counting cards for the vacancy estimate and joining the estimate back all
   run on that partitioning; Spark reuses the one shuffle for every branch, so pages are
   parsed once. A (url, day) holds one page's sections, so no partition outgrows a page.
3. Which fetch wins is decided from page metadata alone (the scan prunes the markup).
4. The daily complex number ranks the one-row-per-complex-and-day vacancy aggregate, never
   the cards themselves.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaselens.functions import identity, specs
from leaselens.functions.text import clean_price, words
from leaselens.operators.page_parser import DEFAULT_SECTION_TYPES, each_section

CARD_TYPE = T.StructType(
    [
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("specs_text", T.StringType()),
        T.StructField("amenity_text", T.StringType()),
    ]
)

PARSED_SECTION = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("day_recorded", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("bedroom_type", T.IntegerType()),
        T.StructField("card_count", T.IntegerType()),
        T.StructField("waitlisted", T.BooleanType()),
        T.StructField("has_offer", T.BooleanType()),
        T.StructField("special_offer", T.StringType()),
        T.StructField("cards", T.ArrayType(CARD_TYPE)),
        T.StructField("unit_slices", T.ArrayType(T.StringType())),
        T.StructField("building_slices", T.ArrayType(T.StringType())),
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        pa.field("page_id", pa.int64()),
        pa.field("url", pa.string()),
        pa.field("day_recorded", pa.date32()),
        pa.field("fetched_at", pa.timestamp("us")),
        pa.field("bedroom_type", pa.int32()),
        pa.field("card_count", pa.int32()),
        pa.field("waitlisted", pa.bool_()),
        pa.field("has_offer", pa.bool_()),
        pa.field("special_offer", pa.string()),
        pa.field(
            "cards",
            pa.list_(
                pa.struct(
                    [
                        pa.field("card_pos", pa.int32()),
                        pa.field("price_text", pa.string()),
                        pa.field("specs_text", pa.string()),
                        pa.field("amenity_text", pa.string()),
                    ]
                )
            ),
        ),
        pa.field("unit_slices", pa.list_(pa.string())),
        pa.field("building_slices", pa.list_(pa.string())),
    ]
)

PAGE_INPUT_COLUMNS = ["page_id", "url", "day_recorded", "fetched_at", "html"]


# Parsed sections are handed on once they hold this many cards and ids.
PARSED_AT_ONCE = 10_000


def _text(value: pa.StringScalar) -> str | None:
    """The text, decoded from where Arrow holds it."""
    return str(value.as_buffer(), "utf-8") if value.is_valid else None


def _parse_batches(section_types):
    def parse(batches):
        for batch in batches:
            rows, held = [], 0
            for i in range(batch.num_rows):
                fetch = {name: batch.column(name)[i].as_py() for name in PAGE_INPUT_COLUMNS[:-1]}
                for section in each_section(_text(batch.column("html")[i]), section_types):
                    held += section["card_count"] + len(section["unit_slices"])
                    rows.append(section | fetch)
                    section = None
                    if held > PARSED_AT_ONCE:
                        parsed = pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)
                        rows, held = [], 0
                        yield parsed
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)

    return parse


def parse_sections(pages: DataFrame, section_types=DEFAULT_SECTION_TYPES) -> DataFrame:
    """One row per bedroom section found on each page, with its cards and the raw id slices
    of its ``div.units`` markup. Pages without markup or sections give no row.

    Pages are parsed in the partitions they come in, and no markup leaves the parser."""
    return pages.select(*PAGE_INPUT_COLUMNS).mapInArrow(_parse_batches(tuple(section_types)), PARSED_SECTION)


def catalog_urls(catalog: DataFrame) -> DataFrame:
    return catalog.select("url").where(F.col("url").isNotNull()).distinct()


def latest_fetches(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (url, day) of a catalog url: the page to use, the latest fetch (ties: larger
    page_id). Reads page metadata only."""
    meta = pages.select("page_id", "url", "day_recorded", "fetched_at").join(
        catalog_urls(catalog), on="url", how="left_semi"
    )
    return meta.groupBy("url", "day_recorded").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("kept_page_id")
    )


def used_pages(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """The stored pages the collection uses: catalog urls, latest fetch per (url, day)."""
    kept = latest_fetches(pages, catalog).select(F.col("kept_page_id").alias("page_id"))
    return pages.join(kept, on="page_id", how="left_semi")


def used_sections(pages: DataFrame, catalog: DataFrame, section_types=DEFAULT_SECTION_TYPES) -> DataFrame:
    """Sections of the used pages, hash-partitioned by (url, day)."""
    return keep_latest_sections(parse_sections(pages, section_types), pages, catalog)


def keep_latest_sections(sections: DataFrame, page_meta: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sections of the pages that win their (url, day): ``page_meta`` lists every stored
    fetch (page_id, url, day_recorded, fetched_at), body or not."""
    by_page = sections.repartition("url", "day_recorded")
    kept = latest_fetches(page_meta, catalog)
    return by_page.join(kept, on=["url", "day_recorded"], how="inner").filter(
        F.col("page_id") == F.col("kept_page_id")
    ).drop("kept_page_id")


def bedroom_sections(sections: DataFrame) -> DataFrame:
    return sections.select("page_id", "url", "day_recorded", "bedroom_type", "card_count", "waitlisted", "has_offer")


def unit_cards(sections: DataFrame) -> DataFrame:
    """One row per card of every non-waitlisted section, with the section's offer and the
    ids aligned to cards by position (too few ids give NULL; extras are ignored)."""
    live = sections.filter(~F.col("waitlisted"))
    exploded = live.select(
        "page_id", "url", "day_recorded", "bedroom_type", "special_offer", "unit_slices", "building_slices",
        F.explode("cards").alias("card"),
    )
    pos = F.col("card.card_pos")
    return exploded.select(
        "page_id", "url", "day_recorded", "bedroom_type",
        pos.alias("card_pos"),
        F.col("card.price_text").alias("price_text"),
        F.col("card.specs_text").alias("specs_text"),
        F.col("card.amenity_text").alias("amenity_text"),
        "special_offer",
        identity.clean_building_id(F.get("building_slices", pos)).alias("building_id"),
        identity.clean_unit_id(F.get("unit_slices", pos)).alias("unit_id"),
    )


def with_specs(cards: DataFrame) -> DataFrame:
    """Add lease term, beds, baths, area (and its text), floor, move-in text and layout.

    The words come from an ``explode`` of one list. Spark would otherwise push a filter on the floor
    below them and split the text again for each word that the floor depends on."""
    tokens = specs.spec_tokens("specs_text")
    with_tokens = cards.select("*", F.explode(F.array(tokens)).alias("_tokens"))
    t = F.col("_tokens")
    layout = specs.spec_layout(t)
    floor, move_in = specs.floor_and_move_in(t, layout)
    numbers = specs.spec_numbers(t)
    return with_tokens.withColumns({**numbers, "floor": floor, "move_in_text": move_in, "layout": layout}).drop("_tokens")


def parse_unit_specs(cards: DataFrame) -> DataFrame:
    return with_specs(cards).select(
        "page_id", "bedroom_type", "card_pos", "lease_term", "beds", "baths", "sq_ft", "sq_ft_text",
        "floor", "move_in_text", "layout",
    )


def vacancy_counts(cards: DataFrame) -> DataFrame:
    """Cards per (url, day) -- counted before any floor filter -- and the day's complex
    number: the dense rank of the url among that day's urls with cards."""
    counts = cards.groupBy("url", "day_recorded").agg(F.count(F.lit(1)).alias("empty_apartments"))
    rank = F.dense_rank().over(Window.partitionBy("day_recorded").orderBy("url"))
    return counts.withColumn("complex_id", identity.complex_number(rank))


def estimate_vacancy(cards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Advertised cards divided by the complex's units (not capped at 1; NULL when units is
    NULL or 0). A url listed twice in the catalog gives two rows."""
    units = catalog.select("url", "units")
    joined = vacancy_counts(cards).join(units, on="url", how="inner")
    est = F.when(F.col("units") != 0, F.col("empty_apartments") / F.col("units"))
    return joined.select("url", "day_recorded", "units", "empty_apartments", est.alias("est_vacancy"), "complex_id")


SNAPSHOT_OUTPUT = [
    "price", "lease_term", "beds", "baths", "sq_ft", "floor", "move_in_date", "amenity", "url", "building_id",
    "unit_id", "special_offer", "day_recorded", "est_vacancy", "unique_id", "page_id", "bedroom_type", "card_pos",
]


def identified_cards(cards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cards with specs, vacancy (one row per matching catalog row), the unit identity and
    the cleaned floor label; layout debris floors still included."""
    vacancy = estimate_vacancy(cards, catalog).select("url", "day_recorded", "est_vacancy", "complex_id")
    parsed = with_specs(cards)
    joined = parsed.join(vacancy, on=["url", "day_recorded"], how="left")
    return joined.withColumns(
        {
            "unique_id": identity.build_unique_id("sq_ft_text", "floor", "complex_id", "building_id", "unit_id"),
            "floor_clean": identity.clean_floor_label("floor"),
        }
    )


def collect_daily_snapshot(cards: DataFrame, catalog: DataFrame) -> DataFrame:
    """The daily listing snapshot: one row per advertised card with vacancy and identity,
    without cards whose floor is layout debris. Rows are not deduplicated."""
    rows = identified_cards(cards, catalog).filter(~specs.is_misparsed_floor(F.col("floor")))
    return rows.select(
        clean_price("price_text").alias("price"),
        "lease_term", "beds", "baths", "sq_ft",
        F.col("floor_clean").alias("floor"),
        F.col("move_in_text").alias("move_in_date"),
        words("amenity_text").alias("amenity"),
        "url", "building_id", "unit_id", "special_offer", "day_recorded", "est_vacancy", "unique_id",
        "page_id", "bedroom_type", "card_pos",
    )


def unit_identity(cards: DataFrame, catalog: DataFrame) -> DataFrame:
    rows = identified_cards(cards, catalog).filter(~specs.is_misparsed_floor(F.col("floor")))
    return rows.select("page_id", "bedroom_type", "card_pos", "unique_id", "floor_clean")


def misparsed_floor_rows(cards: DataFrame) -> DataFrame:
    rows = with_specs(cards).filter(specs.is_misparsed_floor(F.col("floor")))
    return rows.select("page_id", "bedroom_type", "card_pos", "url", "day_recorded", "floor", "specs_text")


def page_parse_failures(pages: DataFrame, catalog: DataFrame, sections: DataFrame) -> DataFrame:
    """Used pages that yield no card, with the reason: no body, no sections, or no cards."""
    used = used_pages(pages.select("page_id", "url", "day_recorded", "fetched_at",
                                   F.col("html").isNull().alias("no_body")), catalog)
    per_page = sections.groupBy("page_id").agg(
        F.sum(F.when(~F.col("waitlisted"), F.col("card_count")).otherwise(0)).alias("live_cards")
    )
    joined = used.join(per_page, on="page_id", how="left")
    reason = (
        F.when(F.col("no_body"), "no_body")
        .when(F.col("live_cards").isNull(), "no_sections")
        .otherwise("no_cards")
    )
    return joined.filter(F.col("live_cards").isNull() | (F.col("live_cards") == 0)).select(
        "page_id", "url", "day_recorded", reason.alias("reason")
    )


def duplicate_page_fetches(pages: DataFrame) -> DataFrame:
    """Each (url, day) stored more than once, with the fetch the snapshot uses."""
    meta = pages.select("page_id", "url", "day_recorded", "fetched_at")
    return (
        meta.groupBy("url", "day_recorded")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("kept_page_id"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
        .filter(F.col("fetches") >= 2)
    )


def pages_outside_catalog(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", "day_recorded", "fetched_at").join(
        catalog_urls(catalog), on="url", how="left_anti"
    ).select("page_id", "url", "day_recorded", "fetched_at")
