"""Properties of the curated history over generated unit histories (Hypothesis) and over
the stored tables: premiums over the unit minimum, the price-change law, split coverage
and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leaselens.models import features
from leaselens.operators import history
from leaselens.plans.curation import curated_history

from compare import spark_rows
from conftest import sf_dir

COLUMNS = ("price bigint, lease_term bigint, beds bigint, baths double, sq_ft bigint, floor string, "
           "move_in_date string, amenity array<string>, url string, building_id string, unit_id string, "
           "special_offer string, day_recorded date, est_vacancy double, unique_id string, line_no bigint, "
           "file_version int")
CATALOG = "url string, units bigint, apartment_name string, city string, address string"

unit_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.integers(900, 4000)),
    min_size=2, max_size=30,
)


@settings(max_examples=5, deadline=None)
@given(unit_rows)
def test_premium_and_change_laws(spark, rows):
    start = dt.date(2022, 1, 1)
    data = [(price, 12, 1, 1.0, 700, "3", "2/1/2022", ["Den"], "u", "1", "2", None,
             start + dt.timedelta(days=day), 0.1, unit, i, 2)
            for i, (unit, day, price) in enumerate(rows)]
    df = spark.createDataFrame(data, COLUMNS)
    catalog = spark.createDataFrame([("u", 10, "C", "Boston", "1 St")], CATALOG)
    curated = history.curate_listing_history(df, catalog)
    per_unit = curated.groupBy("unique_id").agg(F.min("min_price_delta").alias("lo")).collect()
    assert all(r["lo"] == 0 for r in per_unit)
    assert curated.filter(F.col("min_price_delta") < 0).count() == 0
    changes = history.price_change_history(curated).collect()
    for unit in {r["unique_id"] for r in changes}:
        seq = sorted((r["day_recorded"], r["line_no"], r["price"], r["dif"]) for r in changes if r["unique_id"] == unit)
        assert sum(s[3] for s in seq) == seq[-1][2] - seq[0][2]


def test_split_is_disjoint_and_complete(spark):
    curated = curated_history(spark, sf_dir("sf0.001"))
    wide, _ = features.design_rows(curated)
    total = wide.count()
    split = features.with_membership(wide, 0.7, 100)
    train = split.filter("in_train").count()
    test = split.filter("not in_train").count()
    assert train + test == total and train > 0 and test > 0


def test_curated_history_survives_repartitioning(spark):
    from leaselens.sources.catalog import read_catalog
    from leaselens.plans.curation import unified_history

    folder = sf_dir("sf0.001")
    unified = unified_history(spark, folder)
    catalog = read_catalog(spark, folder)
    a = history.curate_listing_history(unified, catalog)
    b = history.curate_listing_history(unified.repartition(7), catalog.repartition(3))
    assert spark_rows(a) == spark_rows(b)
