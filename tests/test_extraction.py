"""Pages built in the test, extracted by the collection job and checked card by card.

All markup, urls and ids below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leaselens.operators import extract
from leaselens.operators.page_parser import page_sections
from leaselens.plans.collection import snapshot_from_pages

URL_A = "https://rent.example/a"
URL_B = "https://rent.example/b"
URL_OUT = "https://rent.example/not-listed"
DAY = dt.date(2022, 2, 21)


def card(price: str, tail: str, amenity: str | None = "Hardwood Floors Balcony", offer: str | None = None,
         extra: str = "") -> str:
    offer_html = (
        f'<div class="special-offer">Special Offer <i class="fa fa-usd special-icon" popover="{offer}" '
        f'popover-placement="right" popover-trigger="mouseenter"></i></div>' if offer else ""
    )
    amen = f'<div class="amenities col-xs-12">{amenity}</div>' if amenity is not None else ""
    return (
        '<div class="col-xs-12 unit-expanded-card">\n'
        f'  <div class="col-xs-4 specs"><span class="pricing">{price}</span> 12 mo\n'
        f'    <div>1 Bed / 1 Bath</div> 736 sq.ft. / {tail}</div>\n'
        f"  {offer_html}{amen}{extra}\n</div>\n"
    )


def section(j: int, cards: list[str], ids: list[tuple[str, str]]) -> str:
    body = []
    for i, c in enumerate(cards):
        if i < len(ids):
            body.append(f"<!-- buildingId: {ids[i][0]}, unitId: {ids[i][1]} -->\n")
        body.append(c)
    return f'<div id="bedroom-type-{j}" class="bedroom-section"><div class="units">\n{"".join(body)}</div></div>\n'


def page(*sections: str, footer: str = "") -> str:
    return f"<html><body><main>{''.join(sections)}</main><footer>{footer}</footer></body></html>"


PAGE_A = page(
    section(1, [
        card("$2,150", "<br> Floor 3 <br> Available 1/15/2022", offer="One month free"),
        card("$2,200", "Floor 9 - Top Floor Available 1/15/2022"),
        card("$1,900.50", "Available 1/15/2022", amenity=None),
    ], [("501", "303"), ("501", "304"), ("502", "10")]),
    section(2, [
        card("$3,000", "Ground Floor Available 1/15/2022"),
        card("$3,100", "Penthouse Available 1/15/2022"),
        card("$3,200", "Second Story Walk-up Available 1/15/2022"),
        card("$3,300", "Loft A/B Available 1/15/2022"),
    ], [("601", "1"), ("601", "2")]),
    section(0, [card("$1,000", "Floor 2 Available 1/20/2022", extra="<p>Call to be notified</p>")], [("7", "8")]),
    section(4, [card("$9,999", "Floor 1 Available 1/20/2022")], [("9", "9")]),
    footer="Sign up to be notified",
)
PAGE_B_OLD = page(section(0, [card("$1,111", "Floor 5 Available 2/1/2022")], [("1", "1")]))
PAGE_B_NEW = page(section(0, [card("$1,222", "Floor 6 Available 2/1/2022"),
                              card("$1,333", "Floor 7 Available 2/1/2022")], [("2", "2"), ("2", "3")]))


@pytest.fixture(scope="module")
def tables(spark):
    pages = spark.createDataFrame(
        [
            (1, URL_A, DAY, dt.datetime(2022, 2, 21, 6), PAGE_A),
            (2, URL_B, DAY, dt.datetime(2022, 2, 21, 6), PAGE_B_OLD),
            (3, URL_B, DAY, dt.datetime(2022, 2, 21, 9), PAGE_B_NEW),
            (4, URL_OUT, DAY, dt.datetime(2022, 2, 21, 6), PAGE_B_NEW),
            (5, URL_A, DAY + dt.timedelta(days=1), dt.datetime(2022, 2, 22, 6), None),
        ],
        "page_id bigint, url string, day_recorded date, fetched_at timestamp_ntz, html string",
    )
    catalog = spark.createDataFrame(
        [(URL_A, 200, "Complex A", "Washington DC", "1 A St"), (URL_B, 0, "Complex B", "Boston", "2 B St")],
        "url string, units bigint, apartment_name string, city string, address string",
    )
    return pages, catalog


def test_parser_finds_sections_in_order_and_skips_type_four():
    sections = page_sections(PAGE_A)
    assert [s["bedroom_type"] for s in sections] == [0, 1, 2]
    assert [s["waitlisted"] for s in sections] == [True, False, False]
    assert sections[1]["special_offer"] == '"One month free"'
    assert sections[1]["cards"][0]["price_text"] == "$2,150"
    assert sections[1]["cards"][2]["amenity_text"] is None
    assert page_sections(None) == [] and page_sections("<p>no sections</p>") == []


def test_snapshot_rows(spark, tables):
    pages, catalog = tables
    rows = {(r["url"], r["bedroom_type"], r["card_pos"]): r
            for r in snapshot_from_pages(pages, catalog).collect()}
    # Section 0 of page A is waitlisted, section 4 is ignored, the Loft card is layout
    # debris, and the older fetch of B is replaced by the newer one.
    assert sorted(rows) == [
        (URL_A, 1, 0), (URL_A, 1, 1), (URL_A, 1, 2), (URL_A, 2, 0), (URL_A, 2, 1), (URL_A, 2, 2),
        (URL_B, 0, 0), (URL_B, 0, 1),
    ]
    first = rows[(URL_A, 1, 0)]
    assert (first["price"], first["lease_term"], first["beds"], first["baths"], first["sq_ft"]) == (2150, 12, 1, 1.0, 736)
    assert first["floor"] == "3" and first["move_in_date"] == "1/15/2022"
    assert first["amenity"] == ["Hardwood", "Floors", "Balcony"]
    assert first["special_offer"] == '"One month free"'
    assert first["building_id"] == " 501" and first["unit_id"] == "303 \n"
    assert first["est_vacancy"] == pytest.approx(7 / 200)
    assert first["unique_id"] == "73630001501303\n"
    # Every card of the section gets the section's first offer.
    assert rows[(URL_A, 1, 1)]["special_offer"] == '"One month free"'
    assert rows[(URL_A, 1, 1)]["floor"] == "9"
    assert rows[(URL_A, 1, 2)]["price"] == 190050 and rows[(URL_A, 1, 2)]["floor"] is None
    assert rows[(URL_A, 1, 2)]["amenity"] is None
    assert rows[(URL_A, 2, 0)]["floor"] == "Ground Floor"
    # Two id comments for four cards: the slice of the second runs into the next tag, and
    # the cards after it have no ids.
    assert rows[(URL_A, 2, 1)]["floor"] == "Penthouse "
    assert rows[(URL_A, 2, 1)]["unique_id"] == "736PenthouseAvailable00016012\nd"
    assert rows[(URL_A, 2, 2)]["move_in_date"] == "Walk-up" and rows[(URL_A, 2, 2)]["unique_id"] is None
    assert rows[(URL_B, 0, 0)]["price"] == 1222 and rows[(URL_B, 0, 0)]["est_vacancy"] is None
    assert rows[(URL_B, 0, 0)]["unique_id"].startswith("7366") and "0002" in rows[(URL_B, 0, 0)]["unique_id"]


def test_vacancy_counts_debris_cards(spark, tables):
    pages, catalog = tables
    cards = extract.unit_cards(extract.used_sections(pages, catalog))
    vac = {r["url"]: r for r in extract.estimate_vacancy(cards, catalog).collect()}
    assert vac[URL_A]["empty_apartments"] == 7 and vac[URL_A]["complex_id"] == "0001"
    assert vac[URL_B]["empty_apartments"] == 2 and vac[URL_B]["est_vacancy"] is None
    debris = extract.misparsed_floor_rows(cards).collect()
    assert [(r["floor"]) for r in debris] == ["Loft A/B"]


def test_page_reports(spark, tables):
    pages, catalog = tables
    failures = extract.page_parse_failures(pages, catalog, extract.used_sections(pages, catalog)).collect()
    assert [(r["page_id"], r["reason"]) for r in failures] == [(5, "no_body")]
    dups = extract.duplicate_page_fetches(pages).collect()
    assert [(r["url"], r["fetches"], r["kept_page_id"]) for r in dups] == [(URL_B, 2, 3)]
    outside = extract.pages_outside_catalog(pages, catalog).collect()
    assert [r["page_id"] for r in outside] == [4]


def test_spec_text_is_split_once_also_where_rows_are_chosen_by_floor(spark, capsys):
    text = F.when(F.col("id") > 0, F.col("id").cast("string")).alias("specs_text")
    cards = spark.range(3).select(F.col("id").alias("page_id"), F.lit(1).alias("bedroom_type"), F.lit(0).alias("card_pos"),
                                  F.lit(URL_A).alias("url"), F.lit(DAY).alias("day_recorded"), text)
    extract.misparsed_floor_rows(cards).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
    assert extract.parse_unit_specs(cards).count() == 3
