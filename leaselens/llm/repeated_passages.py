"""Removal of passages that occurred earlier in the corpus.

Every word that lies in a window of 20 words whose sequence also starts earlier (in a document
with a smaller id, or earlier in the same one) is removed; the first occurrence stays.

Windows are found by difference-cover anchors. Positions are taken modulo 13, and only those
with a remainder in {0, 1, 3, 9} carry an anchor: the hash of the 8 words that start there. Any
two remainders can be moved into that set by one common step below 13, so two equal windows of
20 words always share an aligned anchor, though fewer than a third of all positions are hashed.
Only the windows around repeated anchors are then compared in full, by a 96-bit hash.

Of texts that are equal as a whole, only the first is searched. Both comparisons settle repeats inside a batch before the shuffle and send one row on, so a
passage in a third of all documents does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaselens.llm.tables import read_corpus
from leaselens.llm.words import (WINDOW_POWERS, hashed_words, parts, range_hashes, signed, spread_known,
                                 window_starts)

WINDOW_WORDS = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1

IN_COVER = np.isin(np.arange(PERIOD), COVER)
# A place in a document is one number: the text's 15-bit key above the word's index.
KEY_STEP = 1 << 32
# Rows without an id get one from here on, by their text.
NO_ID = 1 << 62


def _positions(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's text and its place in that text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return text, np.arange(bounds[-1]) - bounds[text]


def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of every text. Those seen twice in the batch need no further search; their
    places are written as ``-1 - place``."""
    for batch in parts(batches, "text"):
        words, bounds = hashed_words(batch["text"])
        text, place = _positions(bounds)
        at = np.flatnonzero(IN_COVER[place % PERIOD] & (place + ANCHOR_WORDS <= np.diff(bounds)[text])
                            & (np.diff(bounds)[text] >= WINDOW_WORDS))
        key = range_hashes(words, at, at + ANCHOR_WORDS, WINDOW_POWERS[0])
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        known, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
        known[order[1:][same]] = known[order[:-1][same]] = True
        later[order[1:][same]] = True
        doc = batch["doc"].to_numpy(zero_copy_only=False)[text[at]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc), signed(spread_known(key, later, doc)), pa.array(np.where(known, ~place[at], place[at]).astype(np.int32))],
            ["doc", "anchor", "place"])


def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that hold a repeated anchor. Those that occur earlier in the batch have
    their places written as ``-1 - place``."""
    for batch in parts(batches, "text"):
        words, bounds = hashed_words(batch["text"])
        places = batch["places"]
        text = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
        anchors = places.flatten().to_numpy(zero_copy_only=False) + bounds[text]
        # An id that several texts have also brings the anchors of the other texts.
        inside = anchors + ANCHOR_WORDS <= bounds[text + 1]
        text, anchors = text[inside], anchors[inside]
        near = np.zeros(len(words) + 1, np.int32)
        np.add.at(near, np.maximum(anchors - (WINDOW_WORDS - ANCHOR_WORDS), bounds[text]), 1)
        np.add.at(near, anchors + 1, -1)
        at = window_starts(bounds, WINDOW_WORDS)
        at = at[np.cumsum(near)[at] > 0]
        key, check = (range_hashes(words, at, at + WINDOW_WORDS, p) for p in WINDOW_POWERS)
        check = check.astype(np.uint32).view(np.int32)
        text, place = (x[at] for x in _positions(bounds))
        doc = batch["doc"].to_numpy(zero_copy_only=False)[text]
        place = place + batch["text_key"].to_numpy(zero_copy_only=False)[text] * KEY_STEP
        order = np.lexsort((place, doc, check, key))
        new = np.ones(len(at), bool)
        new[1:] = (key[order][1:] != key[order][:-1]) | (check[order][1:] != check[order][:-1])
        first = order[np.flatnonzero(new)][np.cumsum(new) - 1] if len(at) else order
        later = np.zeros(len(at), bool)
        later[order] = (doc[order] != doc[first]) | (place[order] != place[first])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc), signed(spread_known(key, later, doc)), pa.array(check), pa.array(np.where(later, ~place, place))],
            ["doc", "window", "check", "place"])


def kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words left of every text, joined by one space. Of a text whose key is not in
    ``first_texts``, a later copy of a whole text, no window is left."""
    for batch in parts(batches, "text"):
        n_words, n_removed, kept = [], [], []
        for text, text_key, first, places in zip(batch["text"].cast(pa.binary()), batch["text_key"].to_pylist(),
                                                 batch["first_texts"].to_pylist(), batch["places"]):
            words = (text.as_py() or b"").split()
            n_words.append(len(words))
            if text_key not in (first or ()) and len(words) >= WINDOW_WORDS:
                words = []
            elif places.is_valid:
                keep = np.zeros(len(words) + 1, np.int32)
                starts = np.unique(places.values.to_numpy(zero_copy_only=False))
                starts = starts[starts // KEY_STEP == text_key] % KEY_STEP
                keep[starts] += 1
                keep[starts + WINDOW_WORDS] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(keep[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every row of ``documents(doc_id, text)``.

    A null text has no words. Rows without an id come after all others. Repeated rows are one
    document: they get equal results. Rows with one id and different texts are told apart by a
    hash of 15 bits, which keeps the shuffled rows short.
    Other columns are ignored.
    """
    docs = documents.selectExpr(
        "doc_id", "text", f"coalesce(doc_id, {NO_ID} + (xxhash64(text) & {NO_ID - 1})) AS doc", "xxhash64(text) & 32767 AS text_key")
    # All three joins below read this one shuffle of the texts, so they must take the same columns.
    by_doc = docs.repartition("doc")
    place = F.expr("IF(place < 0, -1 - place, place)")

    # Later copies of a whole text need no search.
    first_copies = (
        docs.groupBy(F.md5("text")).agg(F.min(F.struct("doc", "text_key")).alias("row"))
        .groupBy("row.doc").agg(F.collect_set("row.text_key").alias("first_texts")))

    first_docs = by_doc.join(first_copies, "doc").filter(F.array_contains("first_texts", F.col("text_key")))
    repeated = (
        first_docs.mapInArrow(anchor_rows, "doc long, anchor long, place int")
        .withColumn("n", F.count("*").over(Window.partitionBy("anchor")))
        .filter("place < 0 OR n > 1")
        .groupBy("doc").agg(F.collect_list(place).alias("places")))

    windows = by_doc.join(repeated, "doc").mapInArrow(window_rows, "doc long, window long, check int, place long")
    removed = (
        windows.withColumn("rank", F.rank().over(Window.partitionBy("window", "check").orderBy("doc", "place")))
        .filter("place < 0 OR rank > 1")
        .groupBy("doc").agg(F.collect_list(place).alias("places")))

    return by_doc.join(first_copies.join(removed, "doc", "left"), "doc", "left").mapInArrow(
        kept_rows, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word count, removed words and a digest of the words left."""
    kept = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
