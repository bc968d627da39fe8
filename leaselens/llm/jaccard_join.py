"""Exact similarity join of documents on word shingles, and the groups that its links form.

Two documents link when their sets of 5-word shingles (letters A to Z in lower case) have a
Jaccard similarity of at least 3/4. The join treats sets by size:

- Light sets (a few shingles) list their subsets of just the sizes that a linked pair must
  share. Sets with a common subset link at once; no candidates are verified.
- Heavy sets scan inverted lists. A set with a partner shares at least 3/4 of its shingles, so
  among its smallest hashes many must occur elsewhere too. One shuffle of that share of the
  shingles leaves the few documents for which this holds; only their full sets go on. There, each
  set looks up its rarest shingles: enough of them that a partner must appear in a list.

The boundary is the largest size at which listing subsets writes no more rows than the lists do.

Within a list, every set is compared with the list's first set only. Two sets that share a list
are compared with each other just where the overlap with that first set leaves a link possible
and not both are linked to it already. So groups of very many near copies yield about one pair
for each member, and still no two documents end in different groups by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaselens.llm.components import connected_components
from leaselens.llm.tables import read_corpus, shared_checkpoint
from leaselens.llm.words import (WINDOW_POWERS, hashed_words, mixed, parts, range_hashes, signed, spread_known,
                                 window_starts)

SHINGLE_WORDS = 5
# Share of a set's shingles, the smallest hashes first, that is searched for elsewhere at first.
SEARCHED_SHARE = 0.35
# Up to so many ids (8 bytes each) are broadcast to find their texts; more are joined by a shuffle.
BROADCAST_DOCS = 4_000_000
# Candidates are searched by the upper 48 bits of a hash, which shuffle smaller than 64. Two shingles
# with equal upper bits can only add a candidate, and links are decided on whole hashes.
KEY_SHIFT = 16


def least_overlap(a: int, b: int) -> int:
    """Shingles that sets of these sizes share when their similarity is 3/4 or more."""
    return -(-3 * (a + b) // 7)


def subset_sizes(n: int) -> list[int]:
    """The overlaps that a set of ``n`` shingles can need with a partner of a possible size."""
    return sorted({least_overlap(n, m) for m in range(ceil(0.75 * n), 4 * n // 3 + 1)})


def searched(n: int) -> int:
    return min(n, ceil(SEARCHED_SHARE * n) + 1)


def least_found(n: int) -> int:
    """The searched shingles of a set of ``n`` that are sure to be found with a partner. Shingles
    that only one of the two has can push common ones out of what is searched of either."""
    return min(min(searched(n) - n, searched(m) - m) + least_overlap(n, m) for m in range(ceil(0.75 * n), 4 * n // 3 + 1))


def light_limit() -> int:
    """The boundary between light and heavy sets: rows written for subsets against rows
    written for inverted lists."""
    n = 1
    while sum(comb(n + 1, t) for t in subset_sizes(n + 1)) <= searched(n + 1) + n + 1:
        n += 1
    return n


LIGHT = light_limit()
# The least numbers found for small sets. From this size on, a set's own other shingles, at most a
# quarter, always push out more than a partner's do.
LEAST_FOUND = [0, *map(least_found, range(1, 60))]

# Documents without an id are told apart by their text.
DOC = "coalesce(doc_id, xxhash64(text))"


def shingle_sets(text: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text. A text with fewer words has one
    shingle, its whole word sequence; one without words has none."""
    words, bounds = hashed_words(text, fold_case=True)
    at = window_starts(bounds, SHINGLE_WORDS)
    hashes = range_hashes(words, at, at + SHINGLE_WORDS, WINDOW_POWERS[0])
    n = np.diff(bounds)
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    whole = dict(zip(short.tolist(), range_hashes(words, bounds[short], bounds[short + 1], WINDOW_POWERS[0])))
    cuts = np.searchsorted(at, bounds)
    return [np.array([whole[i]], np.uint64) if i in whole else np.unique(hashes[cuts[i]:cuts[i + 1]])
            for i in range(len(n))]


def set_id(shingles: np.ndarray) -> np.uint64:
    """One hash of a whole set."""
    return mixed(np.array([mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0]


def described_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size and set id of every text, and the shingles themselves of light sets."""
    for batch in parts(batches, "text"):
        sets = shingle_sets(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([len(s) for s in sets], pa.int64()),
             signed(np.array([set_id(s) for s in sets], np.uint64)),
             pa.array([s.view(np.int64) if 0 < len(s) <= LIGHT else None for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "doc", "text_key", "n_shingles", "set_id", "light"])


def searched_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hashes of every set; ``known`` marks those that occur twice in the batch."""
    for batch in parts(batches, "text"):
        sets = [s[:searched(len(s))] if len(s) > LIGHT * 3 // 4 else s[:0] for s in shingle_sets(batch["text"])]
        if not sets:
            continue
        key = np.concatenate(sets)
        doc = np.repeat(batch["doc"].to_numpy(zero_copy_only=False), [len(s) for s in sets])
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        known, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
        known[order[1:][same]] = known[order[:-1][same]] = True
        later[order[1:][same]] = True
        yield pa.RecordBatch.from_arrays([pa.array(doc), signed(spread_known(key, later, doc) >> np.uint64(KEY_SHIFT)), pa.array(known)],
                                         ["doc", "shingle", "known"])


def heavy_set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole sets of texts, but for sets too small for a heavy partner."""
    for batch in parts(batches, "text"):
        kept = [(set_id(s), s) for s in shingle_sets(batch["text"]) if len(s) > LIGHT * 3 // 4]
        yield pa.RecordBatch.from_arrays(
            [signed(np.array([i for i, _ in kept], np.uint64)), pa.array([len(s) for _, s in kept], pa.int32()),
             pa.array([s.view(np.int64) for _, s in kept], pa.list_(pa.int64()))],
            ["set_id", "n", "shingles"])


def subset_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every subset of a light set that a partner of some size must share."""
    for batch in batches:
        rows = []
        for i, shingles in zip(batch["set_id"].to_pylist(), batch["light"].to_pylist()):
            s = np.array(shingles, np.int64).view(np.uint64)
            for t in subset_sizes(len(s)):
                rows += [(i, len(s), t, int(set_id(np.array(c, np.uint64)).view(np.int64))) for c in combinations(s, t)]
        yield pa.RecordBatch.from_pydict(
            {name: [r[k] for r in rows] for k, name in enumerate(("set_id", "n", "shared", "subset"))},
            pa.schema([("set_id", pa.int64()), ("n", pa.int32()), ("shared", pa.int32()), ("subset", pa.int64())]))


def light_links(sets: DataFrame) -> DataFrame:
    """Links among light sets. With a subset in common, the smallest set links with every set
    that any other could link with."""
    subsets = sets.filter("light IS NOT NULL").select("set_id", "light").mapInArrow(
        subset_rows, "set_id long, n int, shared int, subset long")
    first = subsets.groupBy("shared", "subset").agg(F.min(F.struct("n", "set_id")).alias("first"))
    return subsets.join(first, ["shared", "subset"]).filter(
        "set_id != first.set_id AND 7 * shared >= 3 * (n + first.n)").selectExpr("first.set_id AS a", "set_id AS b")


def heavy_links(documents: DataFrame, first_docs: DataFrame) -> DataFrame:
    """Links with at least one heavy set, complete up to the groups that they form.

    ``first_docs(doc, n_shingles)`` names one document for each distinct set; copies go no
    further than the search for common shingles.
    """
    docs = documents.selectExpr(f"{DOC} AS doc", "text")
    found = (
        docs.mapInArrow(searched_rows, "doc long, shingle long, known boolean")
        .withColumn("n", F.count("*").over(Window.partitionBy("shingle")))
        .filter("known OR n > 1").groupBy("doc").agg(F.count("*").alias("n_found")))
    enough = f"""n_found >= coalesce(get(array({", ".join(map(str, LEAST_FOUND))}), CAST(n_shingles AS INT)),
        ceil({SEARCHED_SHARE} * n_shingles) + 1 - n_shingles DIV 4)"""
    promising = shared_checkpoint(found.join(first_docs, "doc").filter(enough).select("doc").distinct())
    if promising.count() <= BROADCAST_DOCS:
        promising = F.broadcast(promising)
    sets = shared_checkpoint(
        docs.join(promising, "doc").dropDuplicates(["doc", "text"])
        .mapInArrow(heavy_set_rows, "set_id long, n int, shingles array<long>"))

    # Of each set, the shingles that other sets have too, the rarest first: above its 48 bits, a
    # shingle gets the order of magnitude of its frequency.
    shingles = sets.select("set_id", F.explode("shingles").alias("shingle")).withColumn(
        "shingle", F.shiftrightunsigned("shingle", KEY_SHIFT))
    frequent = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    shared = shingles.join(frequent, "shingle").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.expr("shiftleft(CAST(log2(sets) AS BIGINT), 48) + shingle"))).alias("shared")).join(sets.select("set_id", "n"), "set_id")
    lists = shared_checkpoint(
        shared.withColumn("n_shared", F.size("shared")).filter("4 * n_shared >= 3 * n").select(
            "set_id", "n", "n_shared",
            F.explode(F.expr("slice(shared, 1, CAST(n_shared - ceil(0.75 * n) + 1 AS INT))")).alias("shingle")))
    # A list's first set is the one with the fewest shingles of its own: in a group of near copies,
    # that is the text they were copied from, which links with most of them.
    fewest_own = F.min(F.struct(F.expr("n - n_shared"), "set_id")).set_id
    first = lists.groupBy("shingle").agg(fewest_own.alias("first"), F.count("*").alias("sets")).filter("sets > 1")
    with_first = lists.join(first, "shingle").select("first", "set_id", "n", "n_shared").distinct()
    compared = shared_checkpoint(with_overlap(with_first.withColumnRenamed("first", "a").withColumnRenamed("set_id", "b"), sets))

    # Two sets of one list share at most what both share with the first set, and what both
    # share with others besides.
    member = lambda k: compared.select(
        "a", *[F.col(c).alias(c + k) for c in ("b", "n", "n_shared", "overlap", "linked")])
    others = (
        member("1").filter("NOT linked1").join(member("2"), "a")
        .filter("""b1 != b2 AND a NOT IN (b1, b2) AND (linked2 OR b1 < b2) AND
                   7 * (least(overlap1, overlap2) + least(n_shared1 - overlap1, n_shared2 - overlap2)) >= 3 * (n1 + n2)""")
        .selectExpr("b1 AS a", "b2 AS b", "n2 AS n", "n_shared2 AS n_shared").distinct())
    return compared.filter("linked").select("a", "b").union(with_overlap(others, sets).filter("linked").select("a", "b"))


def with_overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` with the exact number of common shingles, and whether they link."""
    side = lambda k: sets.select(F.col("set_id").alias(k), F.col("n").alias("n_" + k), F.col("shingles").alias("s_" + k))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .withColumn("overlap", F.size(F.array_intersect("s_a", "s_b")))
        .select("a", "b", "n", "n_shared", "overlap", F.expr("7 * overlap >= 3 * (n_a + n_b)").alias("linked")))


def similar_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest id that links reach. Null texts and texts without words
    have no shingles, link with nothing and form a group of their own. Rows without an id are
    linked like others and never name a group; a group of such rows only has a null id. Each of
    several rows with one id is judged by its own text. Other columns are ignored.
    """
    described, set_group = described_with_groups(documents)
    return described.join(set_group, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def first_of_groups(documents: DataFrame) -> DataFrame:
    """The rows of ``documents(doc_id, text, ...)`` that stay when one document of each group is
    kept: that with the smallest id. Rows without an id go where their group has one with an id.
    Texts without a shingle stay. Of rows with one id and one text, one stays."""
    described, set_group = described_with_groups(documents)
    first = described.join(set_group, "set_id", "left").filter(
        "n_shingles = 0 OR doc_id = component_id OR component_id IS NULL").selectExpr("doc AS _doc", "text_key AS _text_key")
    keyed = documents.withColumns({"_doc": F.expr(DOC), "_text_key": F.xxhash64("text")})
    row = ["_doc", "_text_key"]
    return keyed.join(first, row, "left_semi").dropDuplicates(row).drop(*row)


def described_with_groups(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row's set, and the smallest document id of every set's group."""
    described = shared_checkpoint(documents.selectExpr("doc_id", f"{DOC} AS doc", "xxhash64(text) AS text_key", "text").mapInArrow(
        described_rows, "doc_id long, doc long, text_key long, n_shingles long, set_id long, light array<long>"))
    sets = described.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min("doc").alias("doc"), F.max("n_shingles").alias("n_shingles"),
        F.any_value("light").alias("light"))
    groups = connected_components(light_links(sets).union(heavy_links(documents, sets.select("doc", "n_shingles"))))
    named = sets.select("set_id", "first_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return described, named.join(smallest, "component").select("set_id", "component_id")


def similar_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shingle count and the group of near copies it belongs to."""
    return similar_groups(read_corpus(spark, data_dir, "documents"))
