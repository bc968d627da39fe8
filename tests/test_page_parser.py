"""The page parser's tokenizer against the standard library's html.parser tree, on stored
pages and on awkward markup made up for the test."""

from __future__ import annotations

import os
import time
import tracemalloc

import duckdb
import pytest

from leaselens.operators import page_parser
from leaselens.operators.page_parser import page_sections, parse_tree

from conftest import sf_dir
from reference_tree import reference_tree

AWKWARD = [
    # Made-up markup: unclosed tags, stray end tags, '>' inside quotes, script text that
    # looks like markup, entities, upper-case tags, self-closing divs, a comment id.
    '<div id="bedroom-type-0"><div class="units"><!-- buildingId: 1, unitId: 2 -->'
    '<div class="col-xs-12 unit-expanded-card"><div class="col-xs-4 specs">'
    '<span class="pricing">$1,000</span> 12 mo <b>1 Bed / 1 Bath</b> 500 sq.ft. / Floor 2 Available 1/1/2022'
    '</div><div class="amenities col-xs-12">Dishwasher &amp; Den</div></div></div></div>',
    '<DIV ID="bedroom-type-1"><div class="units"><div class="col-xs-12 unit-expanded-card">'
    '<span class="pricing" title="a > b">$9</span><div class="col-xs-4 specs">x<p>unclosed</div>'
    '</span></div></div>',
    '<script>var s = "<div id=\\"bedroom-type-2\\">";</script><div id="bedroom-type-2">'
    '<div class="special-offer"><i popover="Save &amp; go" data-x=\'1\'></i></div>'
    '<div class="col-xs-12 unit-expanded-card"/><div class="col-xs-12 unit-expanded-card">'
    '<div class="amenities col-xs-12">A</div></div></div>',
    '<!-- id="bedroom-type-3" --><div id="bedroom-type-3"><div class="units"></div></div><div',
]


def _sections(build, html):
    original = page_parser.parse_tree
    page_parser.parse_tree = build
    try:
        return page_sections(html)
    finally:
        page_parser.parse_tree = original


@pytest.mark.parametrize("html", AWKWARD)
def test_awkward_markup_matches_reference(html):
    assert page_sections(html) == _sections(reference_tree, html)


def test_stored_pages_match_reference():
    path = os.path.join(sf_dir("sf0.001"), "listing_pages.parquet")
    rows = duckdb.connect().execute(f"SELECT html FROM read_parquet('{path}')").fetchall()
    for (html,) in rows:
        assert page_sections(html) == _sections(reference_tree, html)


@pytest.mark.parametrize("piece", ["<a ", "<div", "<a \"", "<!--", "<div></b>", "<div>", "</", "<!", "<script "])
def test_time_is_linear_on_broken_markup(piece):
    start = time.perf_counter()
    parse_tree(piece * (300_000 // len(piece)))
    parse_tree(piece * (300_000 // len(piece)) + ">")
    assert time.perf_counter() - start < 10


def test_text_behind_the_last_tag():
    assert parse_tree("<p>a</p> b <c").text() == "a b <c"
    assert parse_tree("<p>a</p> b <!-- c").text() == parse_tree("<p>a</p> b <!-- c <i>d</i> e").text() == "a b "


def test_large_page_takes_little_more_than_itself():
    # A made-up page of one complex with 20,000 cards.
    card = ('<!-- buildingId: 1, unitId: 2 --><div class="col-xs-12 unit-expanded-card"><img class="floorplan" src="/fp/1.jpg" alt="Floor plan">'
            '<div class="col-xs-4 specs"><span class="pricing">$1,000</span> 12 mo <div>1 Bed / 1 Bath</div> 500 sq.ft. / Floor 2 <br> Available</div>'
            '<div class="amenities col-xs-12">Dishwasher Den</div></div>\n')
    page = '<div id="bedroom-type-0"><div class="units">' + card * 20_000 + "</div></div>"
    tracemalloc.start()
    try:
        tree = parse_tree(page)
        assert tracemalloc.get_traced_memory()[1] < 1.5 * len(page)
        assert tree.end == len(page)
    finally:
        tracemalloc.stop()


def test_id_slices_run_on_into_the_next_units_element():
    page = '<div id="bedroom-type-1"><div class="units"><!-- buildingId: 5, unitId: 41 --></div><p>x</p><div class="units">unitId: 7</div></div>'
    section, = page_sections(page)
    assert section["unit_slices"] == ["unitId: 41 --></", "unitId: 7</div>"]
    assert section["building_slices"] == [" buildingId: 5, "]


def test_a_large_page_is_parsed_in_little_more_than_its_own_size():
    card = '<div class="col-xs-12 unit-expanded-card"><span class="pricing">$1</span>' + "<!-- filler -->" * 200 + "</div>"
    page = '<div id="bedroom-type-1"><div class="units">' + card * 5_000 + "</div></div>"
    tracemalloc.start()
    try:
        assert len(page_sections(page)[0]["cards"]) == 5_000
        assert tracemalloc.get_traced_memory()[1] < len(page) / 2
    finally:
        tracemalloc.stop()
