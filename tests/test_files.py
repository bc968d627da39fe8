"""CSV and day-partitioned Parquet storage: exact round trips and single-day replacement.

Rows below are made up for the test and include quotes, newlines, spaces and leading zeros.
"""

from __future__ import annotations

import datetime as dt
import os

from leaselens.schemas import SNAPSHOT_COLUMNS
from leaselens.sources.files import (append_snapshot, read_headerless_csv, read_listings_csv, replace_days,
                                     write_listings_csv)

from compare import spark_rows

ROWS = [
    (2150, 12, 1, 1.0, 736, "3", "1/15/2022", ["Hardwood", "Floors"], "https://rent.example/a", " 0501",
     "303 \n", '"One month free, then $50 off"', dt.date(2022, 1, 5), 0.035, "0736000105010303"),
    (None, None, 0, 2.5, None, "Penthouse ", "Walk-up", [], "https://rent.example/b", None, None, None,
     dt.date(2022, 1, 6), None, None),
]
COLUMNS = ("price bigint, lease_term bigint, beds bigint, baths double, sq_ft bigint, floor string, "
           "move_in_date string, amenity array<string>, url string, building_id string, unit_id string, "
           "special_offer string, day_recorded date, est_vacancy double, unique_id string")


def test_csv_round_trip_with_header(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, COLUMNS).selectExpr("cast(row_number() over (order by day_recorded) as bigint) as line_no", "*")
    path = os.path.join(scratch_dir, "with_header")
    write_listings_csv(df, path, header=True)
    back = read_listings_csv(spark, path)
    assert spark_rows(back.select("line_no", *SNAPSHOT_COLUMNS)) == spark_rows(df)


def test_headerless_csv_takes_names_by_position(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, COLUMNS).selectExpr("cast(row_number() over (order by day_recorded) as bigint) as line_no", "*")
    path = os.path.join(scratch_dir, "headerless")
    write_listings_csv(df, path, header=False)
    back = read_headerless_csv(spark, path)
    assert back.columns == ["line_no", *SNAPSHOT_COLUMNS]
    assert spark_rows(back) == spark_rows(df)


def test_replace_days_keeps_other_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snapshot")
    df = spark.createDataFrame(ROWS, COLUMNS)
    append_snapshot(df, path)
    changed = df.filter("day_recorded = date'2022-01-06'").selectExpr("*").withColumn("beds", df["beds"] + 1)
    replace_days(changed, path, [dt.date(2022, 1, 6)])
    replace_days(changed, path, [dt.date(2022, 1, 6)])
    stored = spark.read.parquet(path).filter("url IS NOT NULL")
    assert stored.count() == 2
    assert {r["day_recorded"]: r["beds"] for r in stored.collect()} == {dt.date(2022, 1, 5): 1, dt.date(2022, 1, 6): 1}


def test_csv_without_offer_or_line_numbers(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, COLUMNS).drop("special_offer")
    path = os.path.join(scratch_dir, "first_generation")
    write_listings_csv(df, path, header=True)
    back = read_listings_csv(spark, path)
    assert back.filter("special_offer IS NOT NULL OR line_no IS NOT NULL").count() == 0
    assert spark_rows(back.drop("special_offer", "line_no")) == spark_rows(df)


def test_catalog_csv_with_spaced_headers(spark, scratch_dir):
    from leaselens.sources.catalog import read_catalog_csv

    # A made-up catalog file: a header with a trailing space and spaces after delimiters.
    path = os.path.join(scratch_dir, "catalog.csv")
    with open(path, "w") as f:
        f.write("URL ,Units, Apartment Name, City, Address\n")
        f.write("https://rent.example/a, 200, Complex A, Washington DC, 1 A St\n")
        f.write("https://rent.example/b,,Complex B  ,Boston,\"2 B St, Unit 1\"\n")
    rows = {r["url"]: r for r in read_catalog_csv(spark, path).collect()}
    assert rows["https://rent.example/a"]["units"] == 200
    assert rows["https://rent.example/a"]["apartment_name"] == "Complex A"
    assert rows["https://rent.example/b"]["units"] is None
    assert rows["https://rent.example/b"]["apartment_name"] == "Complex B  "
    assert rows["https://rent.example/b"]["address"] == "2 B St, Unit 1"
