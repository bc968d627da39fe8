from __future__ import annotations

import base64
import hashlib
import random
import time
from html.parser import HTMLParser

from leaselens.llm.warc_derivatives import CELL_TAGS, LINE_TAGS, derive_records, plain_text, read_page

PAGE = """<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{}</style><script>var t="</p>";</script></head>
<body><!-- note --><p>One <b>two</b>&nbsp;three</p><div>5 < 6<br>last</div><a class="x" href="/a?b=1&amp;c=2">link</a></body></html>"""


def test_records_refer_to_their_response(spark):
    rows = [("urn:uuid:1", "http://a.example/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: x\r\n", PAGE), (None, None, None, None, None)]
    names = "record_id string, target_uri string, warc_date string, http_headers string, payload string"
    got = derive_records(spark.createDataFrame([(*r, 1) for r in rows], names + ", block int")).collect()
    assert [r.warc_type for r in got] == ["metadata", "conversion"] * 2
    meta, text = got[:2]
    assert text.block == "A & B\nOne two three\n5 < 6\nlast\nlink"
    assert meta.refers_to == text.refers_to == "urn:uuid:1" and f"conversion-record: {text.record_id}\r\n" in meta.block
    sha = "sha1:" + base64.b32encode(hashlib.sha1(PAGE.encode()).digest()).decode()
    for line in (f"source-payload-digest: {sha}", "source-header: Server: x", "title: A & B", "outlink: /a?b=1&c=2"):
        assert line + "\r\n" in meta.block
    for r in got:
        assert f"Content-Length: {len(r.block.encode())}\r\n" in r.headers and r.headers.endswith("\r\n\r\n")
    assert "WARC-Refers-To: <urn:uuid:1>\r\n" in text.headers and "Refers-To" not in got[2].headers and got[3].block == ""


def test_broken_markup():
    assert plain_text("a <b") == "a <b" and plain_text("<script>x") == "" and plain_text("x<!-- y") == "x"


def test_empty_table(spark):
    empty = spark.createDataFrame([], "record_id string, target_uri string, warc_date string, http_headers string, payload string")
    assert derive_records(empty).count() == 0


class VisibleText(HTMLParser):
    """The same text by the standard library's parser."""

    def __init__(self, markup: str):
        super().__init__()
        self.shown, self.hidden, self.links = [], 0, []
        self.feed(markup)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("script", "style")
        self.gap(tag)
        if tag == "a" and dict(attrs).get("href"):
            self.links.append(dict(attrs)["href"])

    def handle_endtag(self, tag):
        self.hidden -= tag in ("script", "style")
        self.gap(tag)

    def gap(self, tag):
        self.shown.append("\n" if tag in LINE_TAGS else " " if tag in CELL_TAGS else "")

    def handle_data(self, data):
        self.shown.append("" if self.hidden else data)


def test_equals_the_standard_parser():
    rng = random.Random(4)
    pieces = ["word", " ", "12", "&amp;", "&eacute;t", "5 < 6", "<p>", "</p>", "<b>", "</b>", "<td>", "</td>", "<br/>", "<tr>", "<li>", "\n",
              '<a href="/x?a=1&amp;b=2">', "</a>", "<a title='1 > 0' href=plain>", '<img alt="a > b">', "<!-- <p>no</p> -->", "<!DOCTYPE html>",
              "<script>if (a < b) '<p>'</script>", "<STYLE>p > a {}</STYLE>", "<title>T &lt; U</title>", '<i data-href="no" >', "</i>"]
    for _ in range(400):
        markup = "".join(rng.choice(pieces) for _ in range(rng.randrange(30)))
        page, want = read_page(markup), VisibleText(markup)
        lines = (" ".join(line.split()) for line in "".join(want.shown).split("\n"))
        assert (page.text, page.links) == ("\n".join(filter(None, lines)), want.links), markup


def test_cells_titles_and_quoted_marks():
    assert plain_text("<table><tr><td>Price</td><td>12</td><td>34</td></tr></table>") == "Price 12 34"
    assert read_page("<!-- <title>old</title> --><title>new</title>").title == "new"
    assert plain_text('<img alt="1 > 0">x') == "x"


def test_time_is_linear_on_unclosed_markup():
    for piece in ("<a ", "<title>", "<script ", "<!--", "<a href=\"", "<", "</", "<!", "<a =", "<p><title>", "<a b='"):
        start = time.perf_counter()
        read_page(piece * (1_000_000 // len(piece)))
        assert time.perf_counter() - start < 10, piece
