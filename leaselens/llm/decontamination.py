"""Search for benchmark items inside training documents.

An item is found in a document that holds at least 3/4 of its distinct 5-word shingles (letters
A to Z in lower case). An item is short and a document may be very long, so their whole sets are
hardly alike even where one contains the other. Items are therefore partitioned by size, in
powers of two, and each partition is searched in windows just longer than its items: there, an
item and the window that holds it have a high Jaccard similarity, and some of their MinHash
values agree but for a chance below one in a million. Minima are kept for blocks of 8 shingles
once; windows of any size combine them. Every item that agrees in a value is a candidate, and
its shingles are counted exactly in the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.jaccard_join import shingle_sets
from leaselens.llm.tables import read_corpus, shared_checkpoint
from leaselens.llm.words import WINDOW_POWERS, hashed_words, parts, range_hashes, with_column

SHINGLE_WORDS = 5
CONTAINED = 0.75
BLOCK = 8
MINHASHES = 48
# An index takes about so many bytes for each item and for each byte of its text. Items are searched
# for in as many passes over the documents as keep every index below the limit.
ITEM_BYTES, TEXT_FACTOR = 1200, 2
INDEX_BYTES = 64 << 20

_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 2**31, MINHASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def permuted(shingles: np.ndarray, k: int) -> np.ndarray:
    """The k-th one-to-one shuffling of the upper halves of shingle hashes."""
    x = (shingles >> np.uint64(32)).astype(np.uint32) * FACTORS[k]
    return x ^ (x >> np.uint32(15))


class ItemIndex:
    """Items by size and MinHash value, small enough to send to every task."""

    def __init__(self, item_ids: list[int], text: pa.Array):
        found = [(i, s) for i, s in zip(item_ids, shingle_sets(text)) if len(s)]
        self.ids, self.sets = [i for i, _ in found], [s for _, s in found]
        self.partitions = []
        sizes = np.array([max(BLOCK, 1 << (len(s) - 1).bit_length()) for s in self.sets], int)
        for size in np.unique(sizes):
            members = np.flatnonzero(sizes == size)
            tables, mask = [], np.uint32((1 << max(10, (8 * len(members)).bit_length())) - 1)
            for k in range(MINHASHES):
                minima = np.array([permuted(self.sets[m], k).min() for m in members], np.uint32)
                order = np.argsort(minima)
                seen = np.zeros(int(mask) + 1, bool)
                seen[minima & mask] = True
                tables.append((seen, minima[order], members[order].astype(np.int32)))
            self.partitions.append((int(size) // BLOCK + 1, mask, tables))

    def candidates(self, shingles: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a text and an item that agree in a MinHash value of some window."""
        n_blocks = -(-np.diff(bounds) // BLOCK)
        text = np.repeat(np.arange(len(n_blocks)), n_blocks)
        if not len(text):
            return set()
        first = np.cumsum(n_blocks) - n_blocks
        start = bounds[text] + BLOCK * (np.arange(len(text)) - first[text])
        # Block members side by side in BLOCK rows; a text's last shingle fills its last block.
        grid = shingles[np.minimum(start + np.arange(BLOCK)[:, None], bounds[text + 1] - 1)]
        pairs = set()
        for k in range(MINHASHES):
            minima = permuted(grid, k).min(axis=0)
            for width, mask, tables in self.partitions:
                seen, values, members = tables[k]
                window = window_minima(minima, width)
                maybe = np.flatnonzero(seen[window & mask])
                lo, hi = (np.searchsorted(values, window[maybe], side) for side in ("left", "right"))
                for b in np.flatnonzero(lo < hi).tolist():
                    i = int(text[maybe[b]])
                    pairs.update((i, m) for m in members[lo[b]:hi[b]].tolist())
        return pairs

    def matches(self, batch: pa.RecordBatch) -> list[list[dict]]:
        """The items found in every text of a batch."""
        words, word_bounds = hashed_words(batch["text"], fold_case=True)
        n = np.diff(word_bounds)
        # Texts with fewer words than a shingle have one, their whole sequence.
        counts = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
        bounds = np.r_[0, np.cumsum(counts)]
        text = np.repeat(np.arange(len(n)), counts)
        at = word_bounds[text] + np.arange(bounds[-1]) - bounds[text]
        shingles = range_hashes(words, at, np.minimum(at + SHINGLE_WORDS, word_bounds[text + 1]), WINDOW_POWERS[0])
        found: list[list[dict]] = [[] for _ in n]
        for i, m in sorted(self.candidates(shingles, bounds)):
            share = np.isin(self.sets[m], shingles[bounds[i]:bounds[i + 1]]).mean()
            if share >= CONTAINED:
                found[i].append({"item_id": self.ids[m], "containment": float(share)})
        return found


def window_minima(minima: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each value and the ``width - 1`` after it."""
    out, reach = minima, 1
    while reach < width:
        step = min(reach, width - reach)
        out = np.r_[np.minimum(out[:-step], out[step:]), out[-step:]]
        reach += step
    return out


def with_benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents(text, ...)`` with ``benchmark_matches``, an array of ``item_id, containment``.

    Null and empty texts match nothing, nor do such items. An item with fewer than five words is
    found only in a text of the same words. Repeated items are all listed. A column that is
    already called ``benchmark_matches`` is replaced; all others are kept.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text")).filter("text IS NOT NULL")
    n_items, text_bytes = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = 1 + (ITEM_BYTES * n_items + TEXT_FACTOR * text_bytes) // INDEX_BYTES
    base = documents.drop("benchmark_matches").withColumn("benchmark_matches", F.expr(
        "CAST(array() AS array<struct<item_id: long, containment: double>>)"))
    for k in range(passes):
        if k:  # otherwise all passes would run at once, each with its index
            base = shared_checkpoint(base)
        part = items.filter(F.expr(f"pmod(xxhash64(item_id, text), {passes}) = {k}")).toArrow()
        index = ItemIndex(part["item_id"].to_pylist(), part["text"])

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in parts(batches, "text"):
                found = [a + b for a, b in zip(batch["benchmark_matches"].to_pylist(), index.matches(batch))]
                yield with_column(batch, "benchmark_matches", pa.array(found, batch.schema.field("benchmark_matches").type))

        base = base.mapInArrow(search, base.schema)
    return base


def benchmark_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that was found."""
    documents, benchmark = (read_corpus(spark, data_dir, t) for t in ("documents", "benchmark"))
    return with_benchmark_matches(documents.select("doc_id", "text"), benchmark).select(
        "doc_id", F.explode("benchmark_matches").alias("match")).select("doc_id", "match.*")
