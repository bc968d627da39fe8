"""Worked offer examples: normalization, the amounts read per keyword and the discounts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leaselens.operators import offers
from leaselens.operators.offers import effective_rent_columns

# (offer text, month discount, move-in discount); None when no term can be read.
CASES = [
    ('"One month free on select apartments. Transfers excluded."', 1.0, 0.0),
    ('"Get two months free with approved credit"', 2.0, 0.0),
    ('"1/2 month off"', 0.5, 0.0),
    ('"Six weeks off"', 6 * 12 / 52, 0.0),
    ('"$500 off move-in costs"', 0.0, 500.0),
    ('"One month free and $250 off move-in costs"', 1.0, 250.0),
    ('"Two months free or three months free"', 2.0, 0.0),
    ('"Two weeks free"', None, None),
    ('"1 1/2 months free"', 0.5, 0.0),
    ('"First month free"', None, None),
    ('"$1,000 off move-in costs"', 0.0, 1000.0),
    ('"Seven weeks off + $300 off move-in costs"', 7 * 12 / 52, 300.0),
    ('"ONE MONTH FREE!"', 1.0, 0.0),
    ('"Waived application fee"', None, None),
]


@pytest.fixture(scope="module")
def dictionary(spark):
    rows = spark.createDataFrame([(c[0],) for c in CASES], "special_offer string")
    return {r["special_offer"]: r for r in offers.build_offer_dictionary(rows).collect()}


@pytest.mark.parametrize("text,month,move_in", CASES)
def test_offer_discounts(dictionary, text, month, move_in):
    if month is None:
        assert text not in dictionary
    else:
        row = dictionary[text]
        assert row["month_discount"] == pytest.approx(month)
        assert row["move_in_discount"] == pytest.approx(move_in)


def test_normalization_examples(spark):
    rows = spark.createDataFrame(
        [('"One month free on select apartments. Transfers excluded."',), ('"Someone: 1/2 month off"',)],
        "special_offer string",
    )
    got = dict((r[0], r[1]) for r in offers.normalize_offer_text(rows).collect())
    assert got['"One month free on select apartments. Transfers excluded."'] == '"1 month free. "'
    assert got['"Someone: 1/2 month off"'] == '"some1: .5 month off"'


def test_offer_terms_skip_words_and_read_commas(spark):
    rows = spark.createDataFrame([('"first month free"',), ('"$1,000 off move-in costs"',)], "special_offer string")
    terms = offers.offer_terms(offers.normalize_offer_text(rows)).collect()
    assert [(t["keyword"], t["amount"], t["kind"]) for t in terms] == [("off move-in costs", 1000.0, "move_in")]


def test_effective_rent_examples(spark):
    # price 2000, term 12, as in the worked examples; a zero term gives NULL.
    rows = spark.createDataFrame(
        [(2000, 12, 1.0, 250.0), (2000, 12, 6 * 12 / 52, 0.0), (2000, 0, 0.0, 0.0), (None, 12, 0.0, 0.0)],
        "price bigint, lease_term bigint, month_discount double, move_in_discount double",
    )
    out = rows.withColumns(effective_rent_columns()).collect()
    assert out[0]["total_cost"] == pytest.approx(21750.0)
    assert out[0]["true_monthly_cost"] == pytest.approx(1812.5)
    assert out[1]["total_cost"] == pytest.approx(21230.769230769)
    assert out[2]["true_monthly_cost"] is None and out[3]["total_cost"] is None


def test_offer_frequency_ties_by_text(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,)], "special_offer string")
    got = [(r["special_offer"], r["listings"], r["position"])
           for r in offers.offer_frequency(rows).orderBy("position").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]
    assert F is not None
