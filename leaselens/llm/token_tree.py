"""Token counts that follow edits without encoding a document again.

A text is cut into leaves at single spaces between other characters. The vocabulary always splits
there, so leaves are encoded on their own and their counts add up. A segment tree over the leaves
keeps the sums of characters and tokens. An edit is located by the character sums; only the leaves
it touches, and a neighbour where the edit reaches a leaf's edge, are encoded again, and the
sums above them are updated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from leaselens.llm.tokens import token_counts
from leaselens.llm.words import parts

LEAF_CHARS = 400
CUT = re.compile(r"(?<=\S) (?=\S)")

TREE = "chars array<int>, tokens array<int>"


class TokenTree:
    """``chars`` and ``tokens`` are complete binary trees as arrays: the root at 1, the children
    of i at 2i and 2i + 1, the leaves in the second half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.half = chars, tokens, len(chars) // 2

    @classmethod
    def build(cls, text: str, folder: str) -> TokenTree:
        cuts, at = [0], LEAF_CHARS
        while at < len(text) and (found := CUT.search(text, at)):
            cuts.append(found.start())
            at = found.start() + LEAF_CHARS
        leaves = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        half = 1 << (len(leaves) - 1).bit_length()
        empty = [0] * (half - len(leaves))
        tree = cls([0] * half + [len(x) for x in leaves] + empty,
                   [0] * half + token_counts(leaves, folder) + empty)
        for i in range(half - 1, 0, -1):
            tree.add_up(i)
        return tree

    def add_up(self, i: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[i] = sums[2 * i] + sums[2 * i + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        i, start = 1, 0
        while i < self.half:
            i *= 2
            if place - start >= self.chars[i]:
                start += self.chars[i]
                i += 1
        return i, start

    def edit(self, text: str, start: int, length: int, replacement: str, folder: str) -> tuple[str, int]:
        """The text with ``length`` characters from ``start`` replaced, and how many characters
        were encoded again."""
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        after = text[:start] + replacement + text[end:]
        if not text:
            self.chars, self.tokens, self.half = (t := TokenTree.build(after, folder)).chars, t.tokens, t.half
            return after, len(after)
        # A cut holds while its space and the characters beside it stay: two before, one after.
        first, lo = self.leaf_at(max(start - 2, 0))
        last, at = self.leaf_at(min(end + 1, len(text) - 1))
        hi = at + self.chars[last]
        again = after[lo:hi + len(after) - len(text)]
        for i in range(first, last + 1):
            self.chars[i] = self.tokens[i] = 0
        self.chars[first], self.tokens[first] = len(again), token_counts([again], folder)[0]
        while first > 1:
            first, last = first // 2, last // 2
            for i in range(first, last + 1):
                self.add_up(i)
        return after, len(again)


def with_token_tree(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id, text, edits, chars, tokens``: the trees to keep beside each text of
    ``documents(doc_id, text, edits)``. A null text counts as empty."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            trees = [TokenTree.build(text or "", tokenizer_dir) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([getattr(t, c) for t in trees], pa.list_(pa.int32())) for c in ("chars", "tokens"))],
                [*batch.schema.names, "chars", "tokens"])

    rows = documents.select("doc_id", "text", "edits")
    return rows.mapInArrow(build, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", " + TREE)


def apply_edits(trees: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id, text, chars, tokens, n_tokens_before, n_tokens, n_encoded_chars`` after the edits
    of every row of ``trees(doc_id, text, edits, chars, tokens)``.

    ``edits`` is an array of ``start, length, replacement``, applied in order, each to the text
    that the one before left; places count characters from 0 and are moved into the text. Null
    texts and replacements are empty, null edits are none, null numbers are 0. The last column
    tells how many characters were encoded again.
    """
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            rows = []
            for doc_id, text, edits, chars, tokens in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "edits", "chars", "tokens"))):
                text, tree, encoded, before = text or "", TokenTree(chars, tokens), 0, tokens[1]
                for edit in filter(None, edits or []):
                    text, n = tree.edit(text, edit["start"] or 0, edit["length"] or 0, edit["replacement"] or "", tokenizer_dir)
                    encoded += n
                rows.append((doc_id, text, tree.chars, tree.tokens, before, tree.tokens[1], encoded))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(types)], types)

    types = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32())),
                       ("n_tokens_before", pa.int64()), ("n_tokens", pa.int64()), ("n_encoded_chars", pa.int64())])
    return trees.mapInArrow(update, f"doc_id long, text string, {TREE}, n_tokens_before long, n_tokens long, n_encoded_chars long")
