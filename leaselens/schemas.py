"""Declared schemas of the stored rental tables and of the tables this library writes.

Every read binds one of these schemas instead of inferring one, so ids and floor labels
stay text and a schema drift in a new file fails loudly at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
INT = T.IntegerType()

CATALOG = T.StructType(
    [
        T.StructField("url", STRING),
        T.StructField("units", LONG),
        T.StructField("apartment_name", STRING),
        T.StructField("city", STRING),
        T.StructField("address", STRING),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("page_id", LONG),
        T.StructField("url", STRING),
        T.StructField("day_recorded", DATE),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", STRING),
    ]
)

# The 15 snapshot columns in file order, as the collector writes them.
SNAPSHOT_FIELDS = [
    T.StructField("price", LONG),
    T.StructField("lease_term", LONG),
    T.StructField("beds", LONG),
    T.StructField("baths", DOUBLE),
    T.StructField("sq_ft", LONG),
    T.StructField("floor", STRING),
    T.StructField("move_in_date", STRING),
    T.StructField("amenity", T.ArrayType(STRING)),
    T.StructField("url", STRING),
    T.StructField("building_id", STRING),
    T.StructField("unit_id", STRING),
    T.StructField("special_offer", STRING),
    T.StructField("day_recorded", DATE),
    T.StructField("est_vacancy", DOUBLE),
    T.StructField("unique_id", STRING),
]
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_FIELDS]

SNAPSHOT = T.StructType(SNAPSHOT_FIELDS)

# First generation: header, no special_offer column.
SCRAPE_V1 = T.StructType(
    [T.StructField("line_no", LONG)] + [f for f in SNAPSHOT_FIELDS if f.name != "special_offer"]
)
# Second generation: header and all 15 columns.
SCRAPE_V2 = T.StructType([T.StructField("line_no", LONG)] + SNAPSHOT_FIELDS)
# Third generation: headerless autosave, every field text, named by position c01..c15.
SCRAPE_V3 = T.StructType(
    [T.StructField("line_no", LONG)] + [T.StructField(f"c{i:02d}", STRING) for i in range(1, 16)]
)

# Snapshot rows as the page collection writes them: the 15 columns plus the card's origin.
COLLECTED_SNAPSHOT = T.StructType(
    SNAPSHOT_FIELDS
    + [
        T.StructField("page_id", LONG),
        T.StructField("bedroom_type", INT),
        T.StructField("card_pos", INT),
    ]
)

TABLE_SCHEMAS = {
    "complexes": CATALOG,
    "listing_pages": LISTING_PAGES,
    "scrape_v1": SCRAPE_V1,
    "scrape_v2": SCRAPE_V2,
    "scrape_v3": SCRAPE_V3,
}
