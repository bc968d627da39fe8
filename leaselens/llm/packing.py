"""Packing of tokenized documents into training sequences of a fixed length.

A document longer than a sequence fills whole sequences first; what is left of it, like every
shorter document, is one piece. Which pieces share a sequence is decided on the histogram of piece
lengths alone, which has at most one entry per length however large the corpus is:

1. Enumerate the pairs and a grid of triples of lengths that fill a sequence exactly.
2. Solve, by non-negative least squares, how often to repeat each so that the lengths used come
   as close as possible to the histogram, and round down.
3. Pack the lengths left over greedily, the longest first, each time with the longest that fit.

The pieces are then numbered within their length and take their places by number.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaselens.llm.tables import read_corpus, shared_checkpoint
from leaselens.llm.tokens import token_ids
from leaselens.llm.words import parts

SEQUENCE_TOKENS = 2048
END_ID = 1
TRIPLE_STEP = 32
# Pieces of one length are numbered in groups of about this many.
NUMBERED_TOGETHER = 100_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def filling_combinations(size: int) -> np.ndarray:
    """Rows of three lengths that add up to ``size``; 0 stands for no piece."""
    half = np.arange(1, size // 2 + 1)
    pairs = np.stack([half, size - half, np.zeros_like(half)], 1)
    a, b = (x.ravel() for x in np.meshgrid(*[np.arange(TRIPLE_STEP, size, TRIPLE_STEP)] * 2))
    triples = np.stack([a, b, size - a - b], 1)[(a <= b) & (b <= size - a - b)]
    return np.concatenate([pairs, triples])


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose used lengths are nearest to the histogram, by
    multiplicative updates, which keep every count at zero or above."""
    target = np.r_[0.0, histogram[1:]]
    present = combinations > 0
    pull = target[combinations].sum(1)
    x = pull / 3
    for _ in range(rounds):
        used = np.bincount(combinations.ravel(), (x[:, None] * present).ravel(), len(target))
        used[0] = 0
        x *= pull / np.maximum(used[combinations].sum(1), 1e-9)
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to pack ``histogram[n]`` pieces of each length n into sequences of the largest length:
    pairs of a repeat count and the (length, times) that one sequence takes."""
    size, left, plan = len(histogram) - 1, histogram.copy(), []

    def take(repeats: int, lengths: dict[int, int]) -> None:
        repeats = min(repeats, *(int(left[n]) // times for n, times in lengths.items()))
        if repeats > 0:
            plan.append((repeats, list(lengths.items())))
            for n, times in lengths.items():
                left[n] -= repeats * times

    take(int(left[size]), {size: 1})
    combinations = filling_combinations(size)
    for row, repeats in zip(combinations.tolist(), np.floor(solve_repeats(combinations, left)).astype(int).tolist()):
        if repeats:
            take(repeats, {n: row.count(n) for n in row if n})
    while left[1:].any():
        room, lengths = size, {}
        while room and len(fitting := np.flatnonzero(left[1:room + 1])):
            n = int(fitting[-1]) + 1
            if n in lengths:
                fitting = fitting[fitting + 1 < min(lengths)]
                if not len(fitting):
                    break
                n = int(fitting[-1]) + 1
            lengths[n] = min(int(left[n]), room // n)
            room -= n * lengths[n]
        take(int(left.sum()), lengths)
    return plan


def piece_rows(batches: Iterator[pa.RecordBatch], folder: str, size: int) -> Iterator[pa.RecordBatch]:
    """The pieces of every document's ids with the end id behind them."""
    for batch in parts(batches, "text"):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = np.append(token_ids(text.as_py() or "", folder), np.uint32(END_ID)).astype("<u4")
            rows += [(doc_id, at, len(ids[at:at + size]), zlib.crc32(ids[at:at + size].tobytes()), len(ids))
                     for at in range(0, len(ids), size)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def place_rows(batches: Iterator[pa.RecordBatch], plan: list) -> Iterator[pa.RecordBatch]:
    """Sequence and offset of every numbered piece. Each length's places are ranges of numbers."""
    places, first = {}, 0
    for repeats, lengths in plan:
        offset = 0
        for n, times in lengths:
            ranges = places.setdefault(n, [])
            start = ranges[-1][0] + ranges[-1][1] * ranges[-1][2] if ranges else 0
            ranges.append((start, repeats, times, first, offset))
            offset += n * times
        first += repeats
    places = {n: np.array(ranges).T for n, ranges in places.items()}
    for batch in batches:
        length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
        sequence, offset = np.zeros_like(length), np.zeros_like(length)
        for n in np.unique(length).tolist():
            at = np.flatnonzero(length == n)
            starts, _, times, firsts, offsets = places[n]
            k = np.searchsorted(starts, number[at], "right") - 1
            sequence[at] = firsts[k] + (number[at] - starts[k]) // times[k]
            offset[at] = offsets[k] + (number[at] - starts[k]) % times[k] * n
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                         [*batch.schema.names[:5], "sequence_id", "offset"])


def numbered_within_length(pieces: DataFrame) -> DataFrame:
    """``number`` counts the pieces of each length from 0. Very common lengths are numbered in
    groups, each after the groups before it, so that none gathers in one task."""
    groups = F.ceil(F.count("*") / NUMBERED_TOGETHER)
    lengths = pieces.groupBy("length").agg(groups.alias("groups"))
    # At most one row per length. A shuffle by length would put a common length into one task.
    grouped = pieces.join(F.broadcast(lengths), "length").withColumn(
        "group", F.expr("pmod(xxhash64(doc_id, start, ids_crc32), groups)")).drop("groups")
    before = grouped.groupBy("length", "group").agg(F.count("*").alias("n")).select(
        "length", "group", (F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "start", "ids_crc32"))
    return grouped.withColumn("inside", inside).join(before, ["length", "group"]).withColumn(
        "number", F.col("before") + F.col("inside") - 1)


def pack_documents(documents: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every row of ``documents(doc_id, text)`` and their places: ``doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``start`` counts the document's ids before the piece. A null or empty text is one piece that
    holds the end id. Repeated rows are packed each. Other columns are ignored.
    """
    pieces = shared_checkpoint(documents.select("doc_id", "text").mapInArrow(
        lambda batches: piece_rows(batches, tokenizer_dir, size), PIECES))
    histogram = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[length] = n
    plan = plan_sequences(histogram)
    return numbered_within_length(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "number").mapInArrow(
        lambda batches: place_rows(batches, plan), PIECES + ", sequence_id long, offset long")


def packed_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, by the vocabulary in TOKENIZER_DIR."""
    return pack_documents(read_corpus(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
