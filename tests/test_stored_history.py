"""Jobs that store the curated history: CSV archives, the sorted export and published reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaselens.operators import history
from leaselens.plans import curation, modelling
from conftest import sf_dir


def empty_text_as_null(df):
    return df.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType == T.StringType() else f.name
                       for f in df.schema.fields])


def test_new_listings_are_scored_by_the_archive_model(spark):
    path = sf_dir("sf0.001")
    archive = curation.curated_history(spark, path)
    coef = {r["feature"]: r["coef"] for r in modelling.ols_through_origin_query(spark, path).collect()}
    # A made-up city that the archive lacks adds nothing to the prediction.
    listings = archive.withColumn("city", F.lit("Nowhere"))
    scored = modelling.score_new_listings(archive, listings)
    key = ["url", "day_recorded", "unique_id", "beds", "true_monthly_cost"]
    numeric = ["lease_term", "beds", "baths", "sq_ft", "est_vacancy", "days_till_available"]
    expected = []
    for r in listings.collect():
        if r["true_monthly_cost"] is None or any(r[c] is None for c in numeric):
            continue
        value = sum(coef[c] * float(r[c]) for c in numeric)
        if r["day_recorded"]:
            value += coef.get(r["day_recorded"].strftime("weekday_%A"), 0) + coef.get(r["day_recorded"].strftime("month_%B"), 0)
        expected.append((*[str(r[c]) for c in key], round(value, 4)))
    got = [(*[str(r[c]) for c in key], round(r["prediction"], 4)) for r in scored.collect()]
    assert sorted(got) == sorted(expected)
