"""Reports per complex and day over histories of many units."""

from __future__ import annotations

import datetime as dt

import pytest

from leaselens.operators.history import with_unit_min_price
from leaselens.operators.market import complex_price_dispersion
from leaselens.operators.reports import complex_daily_summary

DAY = dt.date(2022, 1, 3)


@pytest.fixture(scope="module")
def history(spark):
    rows = [("a", DAY, "A", "X", "u1", 1000, 900.0, 0.1, "offer", 100), ("a", DAY, "B", None, "u1", 1200, 1100.0, 0.1, None, 100),
            ("a", DAY, "A", "X", "u2", None, 3000.0, None, None, 100), ("b", None, None, None, "u1", 5, 5.0, None, None, 0)]
    return spark.createDataFrame(rows, "url string, day_recorded date, apartment_name string, city string, unique_id string, price bigint, "
                                       "true_monthly_cost double, est_vacancy double, special_offer string, sq_ft bigint")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_summary_shuffles_the_rows_once(history):
    summary = complex_daily_summary(history)
    assert plan(summary).count("Exchange") == 1
    rows = {r.url: tuple(r)[1:] for r in summary.collect()}
    assert rows["a"] == (DAY, "A", "X", 3, 2, 1100.0, pytest.approx(5000 / 3), pytest.approx(0.1), 1)
    assert rows["b"] == (None, None, None, 1, 1, 5.0, 5.0, None, 0)


def test_price_dispersion_shuffles_the_rows_once(history):
    spread = complex_price_dispersion(history)
    assert plan(spread).count("Exchange") == 1
    assert [tuple(r) for r in spread.collect()] == [("a", DAY, 2, 10.0, 30.0, 20.0, 10.0)]


def test_lowest_prices_are_joined_without_sorting_the_rows(history):
    priced = with_unit_min_price(history.select("unique_id", "price"))
    assert "ShuffledHashJoin" in plan(priced) and "SortMergeJoin" not in plan(priced)
    assert sorted(map(tuple, priced.collect()), key=str) == [("u1", 1000, 5, 995), ("u1", 1200, 5, 1195), ("u1", 5, 5, 0), ("u2", None, None, None)]
