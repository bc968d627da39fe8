"""The forecast backtest against a NumPy fit of every week on made-up listings."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from leaselens.models.backtest import backtest_rent_forecast
from leaselens.models.features import complete_rows, design_rows

COLUMNS = """file_version int, line_no bigint, unique_id string, day_recorded date, lease_term bigint, beds bigint, baths double,
    sq_ft bigint, est_vacancy double, days_till_available int, city string, true_monthly_cost double"""


def listings(n: int) -> list[tuple]:
    rng, rows = random.Random(5), []
    for i in range(n):
        day = dt.date(2022, 1, 3) + dt.timedelta(days=rng.choice([*range(14), *range(21, 40)]))
        beds = rng.randrange(3)
        # Baths follow from beds, and the last city is new in the fourth week: dependent features.
        city = "Newtown" if day > dt.date(2022, 1, 30) and i % 3 == 0 else rng.choice(["Boston", "Washington DC", None])
        rows.append((1 + i % 2, i // 3, f"u{rng.randrange(n // 4)}", day, rng.choice([6, 12]), beds, beds + 1.0, 400 + rng.randrange(900),
                     rng.random() / 9, rng.randrange(60), city, 900 + 400.0 * beds + rng.gauss(0, 90)))
    return rows + rows[:5]


def expected(rows: list) -> list[tuple]:
    week = lambda r: r.day_recorded - dt.timedelta(days=r.day_recorded.weekday())
    names = [c for c in rows[0].asDict() if c not in ("file_version", "line_no", "unique_id", "day_recorded", "label") and not c.startswith("month_")]
    matrix = lambda part: np.array([[1.0] + [r[c] for c in names] for r in part])
    out = []
    for monday in sorted({week(r) for r in rows})[2:]:
        past, now = [r for r in rows if week(r) < monday], [r for r in rows if week(r) == monday]
        coef = np.linalg.lstsq(matrix(past), np.array([r.label for r in past]), rcond=1e-10)[0]
        last = {r.unique_id: r.label for r in sorted(past, key=lambda r: (r.day_recorded, r.file_version, r.line_no, r.label))}
        known = [abs(r.label - last[r.unique_id]) for r in now if r.unique_id in last]
        error = np.abs(np.array([r.label for r in now]) - matrix(now) @ coef)
        out.append((monday, len(past), len(now), np.median(error), len(known), np.median(known) if known else None))
    return out


@pytest.mark.parametrize("n", [60, 900])
def test_equals_a_fit_of_each_week(spark, n):
    complete = complete_rows(spark.createDataFrame(listings(n), COLUMNS).repartition(3))
    got = sorted(map(tuple, backtest_rent_forecast(complete).collect()))
    want = expected(design_rows(complete)[0].collect())
    assert len(got) == len(want) > 2
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[1:] == pytest.approx(w[1:], rel=1e-6)


def test_without_a_past_there_is_no_test(spark):
    assert backtest_rent_forecast(complete_rows(spark.createDataFrame([], COLUMNS))).count() == 0
