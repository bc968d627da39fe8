"""Backtest of the linear rent model: fit on all past weeks, predict the next.

Every week's rows are reduced to their Gram matrix once. A week's training set is the sum of the
earlier weeks' matrices, so no row is multiplied out again for a later fit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaselens.models import features as feat
from leaselens.models.linear import unit_diagonal
from leaselens.operators.sequence import group_medians
from leaselens.session import materialize

FIRST_TESTED = 2  # weeks that only serve as a past
# A feature is dependent on others if less than this share of its squared length is its own.
OWN_SHARE = 1e-11


def weekly_sums(rows: DataFrame, names: list[str]) -> list[tuple]:
    """``(week, sums)`` in order: the Gram matrix of intercept, features and label of each week."""
    width = len(names) + 2

    def multiply(batches):
        for batch in batches:
            weeks = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.column_stack([np.ones(len(weeks)), *(c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])])
            found = np.unique(weeks)
            sums = [(x[weeks == w].T @ x[weeks == w]).ravel() for w in found]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.date32()), pa.array(sums, pa.list_(pa.float64()))], ["week", "sums"])

    inputs = rows.select("week", *[F.col(f"`{n}`").cast("double") for n in [*names, "label"]])
    summed = inputs.mapInArrow(multiply, "week date, sums array<double>").groupBy("week").agg(
        Summarizer.sum(array_to_vector("sums")).alias("sums"))
    return sorted((r["week"], r["sums"].toArray().reshape(width, width)) for r in summed.collect())  # one row a week


def smallest_solution(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """The least-squares coefficients; of all solutions, that with the smallest norm."""
    scaled, lengths = unit_diagonal(gram)
    values, vectors = np.linalg.eigh(scaled)
    own = values > OWN_SHARE * len(values)
    coef = vectors[:, own] @ (vectors[:, own].T @ (xty / lengths) / values[own]) / lengths
    # What can be added without changing a prediction is taken out.
    free = np.linalg.qr(vectors[:, ~own] / lengths[:, None])[0]
    return coef - free @ (free.T @ coef)


def backtest_rent_forecast(complete: DataFrame) -> DataFrame:
    """One row for each tested week of the rows that have all features: the median error of the
    model, and that of each unit's own last cost, over the units that have one.

    Months are left out of the features, as a new month has no past. Weeks start on Monday; the
    first two weeks with rows aren't tested. Tables with fewer weeks give no row.
    """
    wide, levels = feat.design_rows(complete)
    names = feat.DesignLevels({k: v for k, v in levels.levels.items() if k != "month"}).feature_names()
    rows = materialize(wide.select(
        F.to_date(F.date_trunc("week", "day_recorded")).alias("week"), *feat.DESIGN_KEY, *[f"`{n}`" for n in names], "label"))
    sums = weekly_sums(rows, names)
    fits, past = [], np.zeros((len(names) + 2,) * 2)
    for i, (week, own) in enumerate(sums):
        if i >= FIRST_TESTED:
            fits.append((week, int(round(past[0, 0])), smallest_solution(past[:-1, :-1], past[:-1, -1]).tolist()))
        past = past + own
    fitted = rows.sparkSession.createDataFrame(fits, "week date, train_rows bigint, coef array<double>")

    # A unit's last label of each week; the one of its week before is its last in the training rows.
    last = rows.groupBy("unique_id", "week").agg(
        F.max_by("label", F.struct("day_recorded", "file_version", "line_no", "label")).alias("last"))
    known = last.select("unique_id", "week", F.lag("last").over(Window.partitionBy("unique_id").orderBy("week")).alias("last"))
    predicted = F.get("coef", F.lit(0))
    for i, n in enumerate(names, start=1):
        predicted = predicted + F.get("coef", F.lit(i)) * F.col(f"`{n}`")
    errors = materialize(rows.join(F.broadcast(fitted), "week").join(known, ["unique_id", "week"], "left").select(
        "week", "train_rows", F.abs(F.col("label") - predicted).alias("error"), F.abs(F.col("label") - F.col("last")).alias("error_last")))
    median = lambda column, name: group_medians(errors, ["week"], column).withColumnRenamed("median", name)
    return (
        errors.groupBy("week", "train_rows").agg(F.count(F.lit(1)).alias("test_rows"), F.count("error_last").alias("known_rows"))
        .join(median("error", "median_error"), "week").join(median("error_last", "median_error_last"), "week", "left")
        .select("week", "train_rows", "test_rows", "median_error", "known_rows", "median_error_last"))
