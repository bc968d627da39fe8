"""The element tree built with the standard library's ``html.parser``: a slow, independent
reference for the page parser's own tokenizer."""

from __future__ import annotations

import re
from html.parser import HTMLParser

from leaselens.operators.page_parser import VOID_TAGS, Element


class _TreeBuilder(HTMLParser):
    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.line_starts = [0] + [m.end() for m in re.finditer("\n", source)]
        self.root = Element("#document", {}, "", 0)
        self.stack = [self.root]

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _element(self, tag, attrs) -> Element:
        first = {}
        for k, v in attrs:
            first.setdefault(k, v)
        node = Element(tag, first, self.get_starttag_text() or "", self._offset())
        self.stack[-1].add(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._element(tag, attrs)
        if tag in VOID_TAGS:
            node.end = node.start + len(node.raw_start)
        else:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = self._element(tag, attrs)
        node.end = node.start + len(node.raw_start)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                at = self._offset()
                close = self.source.find(">", at)
                end = close + 1 if close >= 0 else len(self.source)
                for inner in self.stack[i + 1:]:
                    inner.end = at
                self.stack[i].end = end
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def finish(self) -> Element:
        self.close()
        for node in self.stack[1:]:
            node.end = len(self.source)
        self.root.end = len(self.source)
        return self.root


def parse_tree(html: str) -> Element:
    builder = _TreeBuilder(html)
    builder.feed(html)
    return builder.finish()


def reference_tree(html: str) -> Element:
    builder = _TreeBuilder(html)
    builder.feed(html)
    return builder.finish()
