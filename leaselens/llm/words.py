"""Hashed words and word windows of Arrow text batches, in NumPy.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D. Words are
hashed to 64 bits with a random table and a rolling polynomial, so a window of words is
hashed from two prefix sums, whatever its length. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 2**64, 256, np.uint64)
# The same codes for upper and lower case of A to Z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]

BLOCK_BYTES = 1 << 18


class Powers:
    """Powers of an odd number modulo 2^64 and of its inverse, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse_base = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(10, (n - 1).bit_length())
            self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
                                  for b in (self.base, self.inverse_base))
        return self.up, self.down


LETTER_POWERS = Powers(0x9E3779B97F4A7C15)
WINDOW_POWERS = (Powers(0xD1342543DE82EF95), Powers(0xAF251AF3B0F025B5))


def mixed(x: np.ndarray) -> np.ndarray:
    """Every output bit depends on every input bit (one-to-one on 64 bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Hash of codes[start:end] for each pair; equal runs of codes have equal hashes."""
    up, down = powers.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each text starts (and the end)."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    text = text.cast(pa.large_string()).fill_null("")
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = text.buffers()
    bounds = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all words, and each text's range of words."""
    inside = WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cut = bounds[(bounds > 0) & (bounds < len(data))]
    first[cut] = inside[cut]
    last[cut - 1] = inside[cut - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def hashed_words(text: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and each text's range of them. ``fold_case`` reads
    A to Z as a to z."""
    data, bounds = text_bytes(text)
    starts, ends, word_bounds = word_spans(data, bounds)
    codes, out, i = FOLDED_CODES if fold_case else BYTE_CODES, np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + BLOCK_BYTES, "right")))
        out[i:j] = range_hashes(codes[data[lo:ends[j - 1]]], starts[i:j] - lo, ends[i:j] - lo, LETTER_POWERS)
        i = j
    return out, word_bounds


def window_starts(word_bounds: np.ndarray, size: int) -> np.ndarray:
    """Index of the first word of every window of ``size`` words that lies in one text."""
    n = np.diff(word_bounds)
    whole = np.arange(word_bounds[-1])
    return whole[whole + size <= np.repeat(word_bounds[1:], n)]


def parts(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``max_bytes`` of text each (or one row)."""
    for batch in batches:
        sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
        at = 0
        while at < len(sizes):
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def spread_known(keys: np.ndarray, known: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Keys to shuffle by: rows whose answer is already ``known`` get keys of their own, so a
    value that very many rows share does not send them all to one task."""
    return np.where(known, mixed(keys + mixed(seed.astype(np.uint64) + np.arange(len(keys), dtype=np.uint64))), keys)


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's signed longs."""
    return pa.array(x.view(np.int64))


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with new values in one column."""
    return batch.set_column(batch.schema.get_field_index(name), batch.schema.field(name), values)
