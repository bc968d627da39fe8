"""Compression of vectors to short codes by one codebook for each of 16 parts, in exact integers.

Vectors are kept in tiles of a few thousand rows. In a tile, each part's pieces are sorted along a
Hilbert curve and cut into flat blocks, which store the box around their pieces and the pieces' sum.
In every round, the distances from a box to the codebook's entries leave a short list of entries
that can be the nearest of any piece in the block. If it has one entry, the block's sum is added
to that entry as a whole; otherwise only the pieces and the entries on the list are compared.
The rounds send totals for each entry to Spark's driver, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.tables import read_corpus, shared_checkpoint

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Integers in one tile, and pieces in one block.
TILE_VALUES = 1 << 18
BLOCK = 32
# Larger components, whose squares could leave the range of 64-bit numbers, are not encoded.
LARGEST = 1 << 18

TILE = "vec_id array<bigint>, label array<bigint>, places binary, pieces binary, boxes binary"


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of points along a Hilbert curve through their box, by Skilling's transformation."""
    low, high = points.min(0), points.max(0)
    dims = min(points.shape[1], 62)
    bits = max(1, min(10, 62 // dims))
    span = np.maximum(high - low, 1)
    x = ((points - low) * ((1 << bits) - 1) // span).T[:dims].copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        for i in range(dims):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(flip, bit - 1, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | x[i] >> b & 1
    return np.argsort(key, kind="stable")


def tile_rows(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    """The tiles of a partition's vectors."""
    size = max(BLOCK, TILE_VALUES // dims)
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            rows = batch.slice(at, size)
            values = np.floor(rows["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
            pieces = values.astype(np.int64).reshape(len(rows), PARTS, -1).transpose(1, 0, 2)
            places = np.stack([hilbert_order(part) for part in pieces])
            pieces = np.take_along_axis(pieces, places[:, :, None], 1)
            cuts = np.arange(0, len(rows), BLOCK)
            boxes = np.stack([f.reduceat(pieces, cuts, axis=1) for f in (np.minimum, np.maximum, np.add)])
            lists = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows[c].cast(pa.int64())) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays(
                [*lists, *(pa.array([x.tobytes()], pa.binary()) for x in (places.astype(np.int32), pieces.astype(np.int32), boxes))],
                ["vec_id", "label", "places", "pieces", "boxes"])


def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each stored tile with its places, pieces and boxes as arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch[c][i].values for c in ("vec_id", "label")}
            places, pieces, boxes = (np.frombuffer(batch[c][i].as_buffer(), t) for c, t in
                                     (("places", np.int32), ("pieces", np.int32), ("boxes", np.int64)))
            n = len(row["vec_id"])
            yield row, places.reshape(PARTS, n), pieces.reshape(PARTS, n, -1), boxes.reshape(3, PARTS, -(-n // BLOCK), -1)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each block, which entries can be the nearest of a piece in its box: those that the box
    comes as close to as its farthest corner is to some entry."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
    return nearest <= farthest.min(1)[:, None]


def compared(pieces: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of each block's listed entries for each of its pieces, the first of equals, and
    the squared distance. ``pieces`` is by block, piece and component, ``entries`` by block, entry
    and component."""
    distance = np.zeros((*pieces.shape[:2], entries.shape[1]), np.int64)
    for j in range(pieces.shape[2]):
        distance += (pieces[:, :, None, j] - entries[:, None, :, j]) ** 2
    best = distance.argmin(2)
    return best, np.take_along_axis(distance, best[:, :, None], 2)[:, :, 0]


def listed_groups(listed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks with lists of about equal length, and their lists in ascending order. Shorter lists
    repeat their last entry, which never wins against itself."""
    n = listed.sum(1)
    order = np.argsort(~listed, axis=1, kind="stable")
    width = 1
    while True:
        blocks = np.flatnonzero((n <= width) & (n > width // 2))
        if len(blocks):
            columns = np.minimum(np.arange(min(width, listed.shape[1])), n[blocks, None] - 1)
            yield blocks, np.take_along_axis(order[blocks], columns, 1)
        if width >= listed.shape[1]:
            return
        width *= 2


def block_pieces(pieces: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of some blocks and their numbers. The last block repeats its last piece."""
    at = blocks[:, None] * BLOCK + np.arange(BLOCK)
    return pieces[np.minimum(at, len(pieces) - 1)].astype(np.int64), at


def entry_totals(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each entry, how many pieces are nearest to it and their sum, as numbered cells."""
    n_entries, dims = codebooks.shape[1:]
    totals = np.zeros((PARTS, n_entries, 1 + dims), np.int64)
    for _, _, pieces, (low, high, total) in tiles(batches):
        for p, entries in enumerate(codebooks):
            for blocks, lists in listed_groups(shortlists(low[p], high[p], entries)):
                if lists.shape[1] == 1:
                    size = np.minimum(BLOCK, pieces.shape[1] - blocks * BLOCK)
                    np.add.at(totals[p], lists[:, 0], np.c_[size, total[p, blocks]])
                    continue
                found, at = block_pieces(pieces[p], blocks)
                best, _ = compared(found, entries[lists])
                chosen, real = np.take_along_axis(lists, best, 1), at < pieces.shape[1]
                np.add.at(totals[p], chosen[real], np.c_[np.ones(real.sum(), np.int64), found[real]])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["cell", "total"])


def code_rows(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every vector's nearest entries and the sum of their squared distances."""
    for row, places, pieces, (low, high, _) in tiles(batches):
        n = pieces.shape[1]
        codes, errors = np.zeros((n, PARTS), np.uint8), np.zeros(n, np.int64)
        for p, entries in enumerate(codebooks):
            for blocks, lists in listed_groups(shortlists(low[p], high[p], entries)):
                found, at = block_pieces(pieces[p], blocks)
                best, error = compared(found, entries[lists])
                real = at < n
                vectors = places[p, at[real]]
                codes[vectors, p] = np.take_along_axis(lists, best, 1)[real]
                errors[vectors] += error[real]
        text = codes.tobytes().hex()
        yield pa.RecordBatch.from_arrays(
            [row["vec_id"], row["label"], pa.array([text[i:i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)], pa.string()), pa.array(errors)],
            ["vec_id", "label", "code", "error"])


def encodable(vectors: DataFrame) -> tuple[DataFrame, list[list[float]]]:
    """The rows that can be encoded, and the vectors that the codebooks start with: those of the
    smallest ids, in ascending order."""
    usable = f"size(embedding) > 0 AND size(embedding) % {PARTS} = 0 AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) > {LARGEST})"
    kept = vectors.select("vec_id", "label", "embedding").filter(usable)
    smallest = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding")
    first = smallest.select(F.size("embedding")).first()
    if first is None:
        return kept, []
    kept = kept.filter(F.size("embedding") == first[0])
    return kept, [row[0] for row in kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(ENTRIES).collect()]


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` for ``vectors(vec_id, embedding, label)``, and the codebooks by
    part, entry and component.

    Left out are vectors that are null or empty, hold a null or non-finite component or one beyond
    2^18, or have another length than that of the smallest id, which has to be a multiple of 16.
    Repeated rows are all encoded. With fewer than 64 vectors the codebooks have as many entries.
    Other columns are ignored.
    """
    kept, first = encodable(vectors)
    if not first:
        return kept.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", "CAST(label AS BIGINT) AS label", "'' AS code", "0L AS error"), np.zeros((PARTS, 0, 0), np.int64)
    codebooks = np.floor(np.array(first, np.float64) * SCALE).astype(np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    stored = shared_checkpoint(kept.mapInArrow(lambda batches: tile_rows(batches, len(first[0])), TILE))
    for _ in range(ROUNDS):
        cells = stored.mapInArrow(lambda batches, now=codebooks: entry_totals(batches, now), "cell long, total long").groupBy("cell").agg(F.sum("total"))
        totals = np.zeros(PARTS * len(first) * (1 + codebooks.shape[2]), np.int64)
        for cell, total in cells.collect():  # one row for each component of the codebooks
            totals[cell] = total
        totals = totals.reshape(PARTS, len(first), -1)
        n = totals[:, :, :1]
        codebooks = np.where(n > 0, totals[:, :, 1:] // np.maximum(n, 1), codebooks)
    return stored.mapInArrow(lambda batches: code_rows(batches, codebooks), "vec_id long, label long, code string, error long"), codebooks


def vector_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code and error, its label's total error, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_corpus(spark, data_dir, "embeddings"))
    codes = shared_checkpoint(codes)
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
