"""Per-page helper: find the bedroom sections of a stored complex page and their unit cards.

This is the one step that runs Python on executors. Spark's XPath functions need well-formed
XML and a regular expression alone cannot find where a nested ``div`` ends, so each page is
tokenized with one compiled tag pattern into the places of its elements and texts (the tree
``html.parser`` would build, at a fraction of the cost). These take less room than the page
itself, so that the page of a very large complex can be read too.
Everything downstream (cards, ids, specs, vacancy) is native Spark.

Selectors, as the collector applied them:

* section j (0..3): the first element whose ``id`` is exactly ``bedroom-type-j``;
* card: a ``div`` whose ``class`` attribute is exactly ``col-xs-12 unit-expanded-card``;
* in a card: the first ``span`` with class ``pricing``, the first ``div`` with class exactly
  ``col-xs-4 specs`` and the first ``div`` with class exactly ``amenities col-xs-12``;
* in a section: the first ``div`` with class ``special-offer`` and every ``div`` with class
  ``units``.

A one-word class selector matches any one class of an element; a multi-word selector must
equal the whole attribute. Element text is all descendant text joined with no separator,
then stripped.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

from leaselens.functions.identity import BUILDING_MARKER, ID_SLICE_WIDTH, UNIT_MARKER

SECTION_ID = "bedroom-type-{}"
CARD_CLASS = "col-xs-12 unit-expanded-card"
SPECS_CLASS = "col-xs-4 specs"
AMENITY_CLASS = "amenities col-xs-12"
PRICE_CLASS = "pricing"
OFFER_CLASS = "special-offer"
UNITS_CLASS = "units"
WAITLIST_PHRASE = "to be notified"
DEFAULT_SECTION_TYPES = (0, 1, 2, 3)

VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)
_POPOVER = re.compile(r"""\spopover\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


class Element:
    """An element with its source span; attributes are parsed from the tag text on first use."""

    __slots__ = ("tag", "_attrs", "raw_start", "start", "end", "children", "elements")

    def __init__(self, tag: str, attrs, raw_start: str, start: int):
        self.tag = tag
        self._attrs = attrs  # a dict, or the start tag's attribute text until first use
        self.raw_start = raw_start
        self.start = start
        self.end = -1
        self.children: list = []  # text and elements, in order
        self.elements: list = []  # elements only

    @property
    def attrs(self) -> dict:
        if isinstance(self._attrs, str):
            self._attrs = _attributes(self._attrs) if self._attrs.strip() else {}
        return self._attrs

    def add(self, node: "Element") -> None:
        self.children.append(node)
        self.elements.append(node)

    def iter(self):
        """This element's descendants in document order."""
        stack = self.elements[::-1]
        while stack:
            node = stack.pop()
            yield node
            if node.elements:
                stack.extend(node.elements[::-1])

    def tagged(self, tag: str) -> Iterator[Element]:
        """The descendants with this tag."""
        return (node for node in self.iter() if node.tag == tag)

    def mentioning(self, words: str) -> Iterator[Element]:
        """The descendants whose start tag holds these words."""
        return (node for node in self.iter() if words in node.raw_start)

    def text(self) -> str:
        parts: list[str] = []
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(node.children[::-1])
        return "".join(parts)

    def has_class(self, wanted: str) -> bool:
        value = self.attrs.get("class")
        if value is None:
            return False
        if value == wanted:
            return True
        return " " not in wanted and wanted in value.split()


class PageTree:
    """The places of a page's elements and texts, in document order."""

    def __init__(self, html: str):
        self.html = html
        self.tags: list[tuple[str, int]] = []  # each tag and the length it was written in
        self.tag_numbers: dict[str, int] = {}
        self.tag, self.start, self.tag_end, self.end = array("i"), array("q"), array("q"), array("q")
        self.text_start, self.text_end = array("q"), array("q")
        self.raw_texts: set[int] = set()

    def add(self, name: str, start: int, tag_end: int) -> int:
        number = self.tag_numbers.get(name)
        if number is None:
            number = self.tag_numbers[name] = len(self.tags)
            self.tags.append((name.lower(), len(name)))
        self.tag.append(number)
        self.start.append(start)
        self.tag_end.append(tag_end)
        self.end.append(len(self.html))
        return len(self.start) - 1

    def add_text(self, start: int, end: int, raw: bool = False) -> None:
        if raw:
            self.raw_texts.add(start)
        self.text_start.append(start)
        self.text_end.append(end)

    def texts(self, start: int, end: int) -> Iterator[str]:
        for i in range(bisect_left(self.text_start, start), bisect_left(self.text_start, end)):
            at = self.text_start[i]
            text = self.html[at:self.text_end[i]]
            yield unescape(text) if "&" in text and at not in self.raw_texts else text


class PlacedElement(Element):
    """An element of a ``PageTree``, made when it is looked at. All that lies between its start and
    its end belongs to it."""

    __slots__ = ("_tree", "_at")

    def __init__(self, tree: PageTree, at: int):
        self._tree, self._at = tree, at
        self.tag, written = tree.tags[tree.tag[at]]
        self.start, self.end = tree.start[at], tree.end[at]
        self.raw_start = tree.html[self.start:tree.tag_end[at]]
        self._attrs = self.raw_start[1 + written:-1]

    def _inside(self) -> range:
        return range(self._at + 1, bisect_left(self._tree.start, self.end, self._at + 1))

    def iter(self):
        return (PlacedElement(self._tree, at) for at in self._inside())

    def tagged(self, tag: str):
        tree = self._tree
        written = [number for number, (name, _) in enumerate(tree.tags) if name == tag]
        return (PlacedElement(tree, at) for at in self._inside() if tree.tag[at] in written)

    def mentioning(self, words: str):
        tree, inside = self._tree, self._inside()
        found, last = tree.html.find(words, self.start, self.end), -1
        while found >= 0:
            at = bisect_left(tree.start, found) - 1
            if at != last and at in inside and found + len(words) <= tree.tag_end[at]:
                yield PlacedElement(tree, at)
                last = at
            found = tree.html.find(words, found + 1, self.end)

    def text(self) -> str:
        return "".join(self._tree.texts(self._tree.tag_end[self._at], self.end))


class Document(PlacedElement):
    """The page as a whole."""

    __slots__ = ()

    def __init__(self, tree: PageTree):
        self._tree, self._at, self._attrs = tree, -1, {}
        self.tag, self.raw_start, self.start, self.end = "#document", "", 0, len(tree.html)

    def text(self) -> str:
        return "".join(self._tree.texts(0, self.end))


# One token of markup: a comment, a start or end tag (quoted attribute values may hold '>'),
# or a declaration / processing instruction.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\t\n\f\r />]*+)((?>[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<![^>]*>|<\?[^>]*>",
    re.S,
)
_ATTR = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
RAW_TEXT_TAGS = frozenset(["script", "style"])


@lru_cache(maxsize=256)
def _attributes(text: str) -> dict:
    attrs: dict = {}
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name in attrs:
            continue
        value = next((g for g in m.groups()[1:] if g is not None), None)
        attrs[name] = unescape(value) if value and "&" in value else value
    return attrs


def parse_tree(html: str) -> Element:
    """The element tree of ``html`` with each element's source span, read with one compiled
    tag pattern. Unclosed elements end where an enclosing end tag or the page ends; stray end
    tags are ignored; text keeps entities decoded; comments are kept out of the text.

    No tag ends behind the last '>', so unclosed ones aren't tried there. The time is linear."""
    tree = PageTree(html)
    stack: list[tuple[str, int]] = []  # open elements: tag and number
    open_tags = Counter()
    last_end = html.rfind(">") + 1
    size = len(html)
    comment = html.find("<!--", last_end)
    text_end = comment if comment >= 0 else size
    pos = 0
    skip_to = 0
    add_text, add_text_end = tree.text_start.append, tree.text_end.append
    for m in _TOKEN.finditer(html, 0, last_end):
        start, end = m.span()
        if start < skip_to:
            continue
        if start > pos:
            add_text(pos)
            add_text_end(start)
        pos = end
        closing, name, rest = m.groups()
        if name is None:
            if html.startswith("<!--", start) and not html.endswith("-->", start + 4, pos):
                pos = size  # a comment that never ends
            continue
        tag = name.lower()
        if closing:
            if stack and stack[-1][0] == tag:  # nothing left open inside
                tree.end[stack.pop()[1]] = pos
                open_tags[tag] -= 1
                continue
            for i in range(len(stack) - 1, -1, -1) if open_tags[tag] else ():
                if stack[i][0] == tag:
                    for _, inner in stack[i + 1:]:
                        tree.end[inner] = start
                    tree.end[stack[i][1]] = pos
                    open_tags.subtract(inner for inner, _ in stack[i:])
                    del stack[i:]
                    break
            continue
        node = tree.add(name, start, pos)
        if tag in VOID_TAGS or rest.rstrip().endswith("/"):
            tree.end[node] = pos
        elif tag in RAW_TEXT_TAGS:
            close = re.compile(r"</" + tag + r"\s*>", re.I).search(html, pos)
            body_end = close.start() if close else size
            if body_end > pos:
                tree.add_text(pos, body_end, raw=True)
            pos = skip_to = tree.end[node] = close.end() if close else size
        else:
            stack.append((tag, node))
            open_tags[tag] += 1
    if pos < text_end:
        tree.add_text(pos, text_end)
    return Document(tree)


def _first(root: Element, tag: str, cls: str) -> Element | None:
    for node in root.tagged(tag):
        if node.has_class(cls):
            return node
    return None


def _text_of(node: Element | None) -> str | None:
    return None if node is None else node.text().strip()


def _popover(offer: Element | None) -> str | None:
    if offer is None:
        return None
    for node in (offer, *offer.iter()):
        m = _POPOVER.search(node.raw_start)
        if m:
            value = next(g for g in m.groups() if g is not None)
            return f'"{value}"'
    return None


def _slices(html: str, spans: list[tuple[int, int]], marker: str) -> list[str]:
    """The fixed-width slices that start at each ``marker`` in these spans of the page, read one span
    after the other as if they were one text."""
    found = []
    for i, (start, end) in enumerate(spans):
        at = html.find(marker, start, end)
        while at >= 0:
            piece = html[at:min(at + ID_SLICE_WIDTH, end)]
            for next_start, next_end in spans[i + 1:i + 1 + ID_SLICE_WIDTH - len(piece)]:
                piece += html[next_start:min(next_start + ID_SLICE_WIDTH - len(piece), next_end)]
            found.append(piece)
            at = html.find(marker, at + 1, end)
    return found


def page_sections(html: str | None, section_types=DEFAULT_SECTION_TYPES) -> list[dict]:
    """The sections of one page, each with its cards, in section order. NULL or empty markup
    gives no section."""
    return list(each_section(html, section_types))


def each_section(html: str | None, section_types=DEFAULT_SECTION_TYPES) -> Iterator[dict]:
    """The same sections one by one, so that only one is held at a time."""
    if not html:
        return
    root = parse_tree(html)
    wanted = {SECTION_ID.format(j): j for j in section_types}
    found: dict[int, Element] = {}
    for node in root.mentioning("bedroom-type-"):
        j = wanted.get(node.attrs.get("id"))
        if j is not None and j not in found:
            found[j] = node
            if len(found) == len(wanted):
                break
    for j in sorted(found):
        section = found[j]
        card_rows, units, offer, waitlisted = [], [], None, False
        for node in section.tagged("div"):
            if node.attrs.get("class") == CARD_CLASS:
                waitlisted = waitlisted or html.find(WAITLIST_PHRASE, node.start, node.end) >= 0
                card_rows.append(
                    {
                        "card_pos": len(card_rows),
                        "price_text": _text_of(_first(node, "span", PRICE_CLASS)),
                        "specs_text": _text_of(_first(node, "div", SPECS_CLASS)),
                        "amenity_text": _text_of(_first(node, "div", AMENITY_CLASS)),
                    }
                )
            if node.has_class(UNITS_CLASS):
                units.append((node.start, node.end))
            if offer is None and node.has_class(OFFER_CLASS):
                offer = node
        yield {
            "bedroom_type": j,
            "card_count": len(card_rows),
            "waitlisted": waitlisted,
            "has_offer": offer is not None,
            "special_offer": _popover(offer),
            "unit_slices": _slices(html, units, UNIT_MARKER),
            "building_slices": _slices(html, units, BUILDING_MARKER),
            "cards": card_rows,
        }
