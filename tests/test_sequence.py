"""The balanced per-unit ordered pass against a plain per-unit window (brute force)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from leaselens.operators.sequence import previous_and_position


def test_matches_plain_window_on_hot_unit_and_null_days(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        # One unit holds most rows; days include NULL and prices include NULL.
        unit = "hot" if i % 4 else f"u{i % 37}"
        day = None if i % 97 == 0 else dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(30))
        price = None if i % 53 == 0 else rng.randrange(1000, 3000)
        rows.append((unit, day, i, price))
    df = spark.createDataFrame(rows, "unit string, day date, line_no bigint, price bigint").repartition(5)
    got = previous_and_position(df, "unit", "day", ["line_no"], "price")
    w = Window.partitionBy("unit").orderBy("day", "line_no")
    want = df.select("*", F.lag("price").over(w).alias("prev_value"),
                     F.row_number().over(w).cast("bigint").alias("position"))
    cols = ["unit", "day", "line_no", "price", "prev_value", "position"]
    def by_row(r):
        return (r[0], r[2])

    assert sorted(map(tuple, got.select(*cols).collect()), key=by_row) == \
        sorted(map(tuple, want.select(*cols).collect()), key=by_row)
