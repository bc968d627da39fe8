"""Spec-text layouts and one unit's history, worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from leaselens.operators import history
from leaselens.operators.extract import with_specs

HEAD = "$2,150 12 mo 1 Bed / 1 Bath 736 sq.ft. / "
# (tail of the spec text, floor, move-in text, layout)
LAYOUTS = [
    ("Floor 3 Available 1/15/2022", "3", "1/15/2022", "standard"),
    ("Floor 9 - Top Floor Available 1/15/2022", "9", "1/15/2022", "qualified"),
    ("Available 1/15/2022", None, "1/15/2022", "no_floor"),
    ("Ground Floor Available 1/15/2022", "Ground Floor", "1/15/2022", "two_word"),
    ("Lower Garden Floor Available 1/15/2022", "Lower Garden", "1/15/2022", "named_floor"),
    ("Penthouse Available 1/15/2022", "Penthouse Available", "1/15/2022", "fallback"),
    ("Second Story Walk-up Available 1/15/2022", "Second Story", "Walk-up", "fallback"),
    ("Upper Split Level Available 1/15/2022", "Upper Split", "Level", "fallback"),
    ("Loft A/B Available 1/15/2022", "Loft A/B", "1/15/2022", "two_word"),
]


@pytest.mark.parametrize("tail,floor,move_in,layout", LAYOUTS)
def test_spec_layouts(spark, tail, floor, move_in, layout):
    df = spark.createDataFrame([(HEAD + tail,)], "specs_text string")
    row = with_specs(df).first()
    assert (row["lease_term"], row["beds"], row["baths"], row["sq_ft"]) == (12, 1, 1.0, 736)
    assert (row["floor"], row["move_in_text"], row["layout"]) == (floor, move_in, layout)


def test_short_specs_give_nulls(spark):
    row = with_specs(spark.createDataFrame([("$900 x",), (None,)], "specs_text string")).collect()
    assert row[0]["lease_term"] is None and row[0]["floor"] is None
    assert row[1]["sq_ft"] is None


def _unit_rows(spark):
    # One made-up unit's history, across the offer-era cut-off.
    days = [(dt.date(2021, 12, 30), 2000), (dt.date(2021, 12, 31), 1900), (dt.date(2022, 1, 1), 2050),
            (dt.date(2022, 1, 2), 2100), (dt.date(2022, 1, 5), 1980)]
    rows = [(p, 12, 1, 1.0, 700, "3", "1/20/2022", ["Den"], "u", " 1", "2", None, d, 0.1, "uid\n", i, 2)
            for i, (d, p) in enumerate(days)]
    cols = ("price bigint, lease_term bigint, beds bigint, baths double, sq_ft bigint, floor string, "
            "move_in_date string, amenity array<string>, url string, building_id string, unit_id string, "
            "special_offer string, day_recorded date, est_vacancy double, unique_id string, line_no bigint, "
            "file_version int")
    return spark.createDataFrame(rows, cols)


def test_unit_history_worked_example(spark):
    catalog = spark.createDataFrame([("u", 10, "C", "Boston", "1 St")],
                                    "url string, units bigint, apartment_name string, city string, address string")
    curated = history.curate_listing_history(_unit_rows(spark), catalog)
    got = sorted((r["day_recorded"], r["min_price"], r["min_price_delta"]) for r in curated.collect())
    assert [g[1:] for g in got] == [(1900, 100), (1900, 0), (1900, 150), (1900, 200), (1900, 80)]
    changes = sorted((r["day_recorded"], r["dif"], r["days_recorded"])
                     for r in history.price_change_history(curated).collect())
    assert [c[1:] for c in changes] == [(0, 1), (50, 2), (-120, 3)]
    assert {r["unique_id"] for r in curated.collect()} == {"uid"}


def test_dif_sums_to_last_minus_first(spark):
    catalog = spark.createDataFrame([], "url string, units bigint, apartment_name string, city string, address string")
    curated = history.curate_listing_history(_unit_rows(spark), catalog)
    rows = sorted((r["day_recorded"], r["price"], r["dif"]) for r in history.price_change_history(curated).collect())
    assert sum(r[2] for r in rows) == rows[-1][1] - rows[0][1]


def test_slice_sort_and_stamp(spark):
    rows = spark.createDataFrame(
        [("A", "Boston", dt.date(2022, 1, 2), "u2"), ("B", "Boston", None, "u1"), ("A", None, dt.date(2022, 1, 1), "u3")],
        "apartment_name string, city string, day_recorded date, url string",
    )
    assert history.slice_listings(rows, apartment_name="A").count() == 2
    assert history.slice_listings(rows, apartment_name="A", city="Boston").count() == 1
    ordered = [r["url"] for r in history.sort_history(rows).collect()]
    assert ordered == ["u3", "u2", "u1"]
    stamped = history.stamp_snapshot_day(rows.drop("day_recorded"), dt.date(2022, 2, 1))
    assert {r["day_recorded"] for r in stamped.collect()} == {dt.date(2022, 2, 1)}
