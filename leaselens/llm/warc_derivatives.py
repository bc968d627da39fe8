"""Derived records of archived web responses: a metadata and a plain-text conversion record each.

Both refer to the response by its record id. The metadata record keeps the response's headers and
digests, its title and links, and names the conversion record. Records follow WARC/1.1.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# A tag behind its '<'. A quote opens a value only behind '=', and a value may hold '>'. Nothing is
# tried twice, so the time is linear in the tag's length.
TAG = re.compile(r"""(/?)([a-z][^\s/>]*+)((?>[^>"'=]++|=\s*+(?>"[^"]*"|'[^']*')?|["'])*+)>""", re.I)
HREF = re.compile(r"""(?<![^\s/"'])href\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))""", re.I)
CLOSING = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "noscript", "template", "title")}
LINE_TAGS = frozenset("""address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody tfoot thead title tr ul""".split())
# These stand apart on one line.
CELL_TAGS = frozenset(["td", "th", "option", "button", "textarea"])

SCHEMA = """record_id string, warc_type string, refers_to string, target_uri string, warc_date string,
            content_type string, block_digest string, content_length long, headers string, block string"""


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


class Page(NamedTuple):
    text: str
    title: str | None
    links: list[str]


def read_page(markup: str) -> Page:
    """The visible text, one line for each block, the title and the links of a page, in one pass.

    Comments, scripts, styles and templates are hidden, up to the page's end if they aren't closed.
    A tag that never ends is text, with all that follows it.
    """
    shown, links, title, at = [], [], None, 0
    while (start := markup.find("<", at)) >= 0:
        shown.append(html.unescape(markup[at:start]))
        if markup.startswith("<!--", start):
            end = markup.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(markup)
            continue
        tag = TAG.match(markup, start + 1)
        if tag is None:
            at, follows = start, markup[start + 1:start + 3]
            if follows[:1] in ("!", "?") or follows[:1] == "/" and not follows[1:].isalpha():
                end = markup.find(">", start)
                if end >= 0:
                    at = end + 1
                    continue
            elif not follows.lstrip("/")[:1].isalpha():
                shown.append("<")
                at = start + 1
                continue
            break
        at, name = tag.end(), tag[2].lower()
        shown.append("\n" if name in LINE_TAGS else " " if name in CELL_TAGS else "")
        if tag[1]:
            continue
        if name == "a" and (link := HREF.search(tag[3])):
            links.append(one_line(next(filter(None, link.groups()), "")))
        elif name == "title" and title is None:
            close = CLOSING[name].search(markup, at)
            title = one_line(markup[at:close.start()]) if close else ""
            if close:  # a title holds no tags
                shown.append(html.unescape(markup[at:close.start()]))
                at = close.start()
        elif name in CLOSING and name != "title":
            close = CLOSING[name].search(markup, at)
            at = close.start() if close else len(markup)
    shown.append(html.unescape(markup[at:]))
    lines = (" ".join(line.split()) for line in "".join(shown).split("\n"))
    return Page("\n".join(filter(None, lines)), title, links)


def one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def plain_text(markup: str) -> str:
    return read_page(markup).text


def metadata_fields(source: dict, text_id: str, page: Page) -> str:
    """The block of a metadata record: ``name: value`` lines."""
    payload = source["payload"] or ""
    fields = [("conversion-record", text_id), ("source-payload-digest", digest(payload.encode())),
              ("source-block-digest", digest(((source["http_headers"] or "") + "\r\n" + payload).encode()))]
    fields += [("source-header", line) for line in (source["http_headers"] or "").splitlines() if line.strip()]
    if page.title is not None:
        fields.append(("title", page.title))
    fields += [("outlink", link) for link in page.links]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def record(source: dict, kind: str, record_id: str, content_type: str, block: str) -> dict:
    """One derived record with its header lines."""
    data = block.encode()
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Refers-To": source["record_id"] and f"<{source['record_id']}>",
             "WARC-Target-URI": source["target_uri"], "WARC-Date": source["warc_date"], "WARC-Block-Digest": digest(data),
             "Content-Type": content_type, "Content-Length": str(len(data))}
    return {"record_id": record_id, "warc_type": kind, "refers_to": source["record_id"], "target_uri": source["target_uri"],
            "warc_date": source["warc_date"], "content_type": content_type, "block_digest": named["WARC-Block-Digest"],
            "content_length": len(data), "block": block,
            "headers": "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named.items() if v is not None) + "\r\n"}


def derived(source: dict) -> list[dict]:
    ids = ["urn:uuid:" + str(uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {source['record_id']} {source['target_uri']} {source['warc_date']}"))
           for kind in ("metadata", "conversion")]
    page = read_page(source["payload"] or "")
    return [record(source, "metadata", ids[0], "application/warc-fields", metadata_fields(source, ids[1], page)),
            record(source, "conversion", ids[1], "text/plain; charset=utf-8", page.text)]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every row of ``responses(record_id, target_uri, warc_date, http_headers, payload)``.

    A null payload counts as empty. Header lines without a value are left out. The new record ids
    follow from the response, so repeated rows give repeated records. Other columns are ignored.
    ``headers``, ``block`` and two line ends, one after the other, are the record as it is written to a file.
    """
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = [r for source in batch.slice(at, 500).to_pylist() for r in derived(source)]
                yield pa.RecordBatch.from_pylist(rows, types)

    names = [c.split()[0] for c in SCHEMA.split(",")]
    types = pa.schema([(n, pa.int64() if n == "content_length" else pa.string()) for n in names])
    return responses.select("record_id", "target_uri", "warc_date", "http_headers", "payload").mapInArrow(derive, SCHEMA)
