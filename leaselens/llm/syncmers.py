"""Document fingerprints made of closed syncmers, in DataFrame functions only.

Of all runs of 12 characters, those are kept whose smallest inner run of 4 characters, by hash, lies
at the start or at the end. That depends on the run alone, not on what surrounds it, so a passage
yields the same anchors wherever it stands. The fingerprint lists the anchors' hashes in text order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaselens.llm.tables import read_corpus

ANCHOR_CHARS = 12
INNER_CHARS = 4
# Documents are put in order in ranges of ids with about so many rows. Each row is compared with the
# cuts between ranges, so beyond the second number ranges grow instead.
RANGE_ROWS = 4_000
MOST_RANGES = 20_000
LAST_ID = 2**63 - 1


def anchors(text: str) -> Column:
    """The anchors of a text: arrays of their places ``at``, from 0, and of their 32-bit ``hashes``. A text with
    fewer than 12 characters has one anchor, the whole text; an empty text has none."""
    last = ANCHOR_CHARS - INNER_CHARS
    between = ", ".join(f"inner[i + {k}]" for k in range(1, last))
    # All characters take 4 bytes in UTF-32, so a run is cut out without a search for its place. Binding an
    # array to a lambda variable computes it once.
    bound = lambda value, name, body: f"element_at(transform(array({value}), {name} -> {body}), 1)"
    inner = f"transform(sequence(1, length(units) - {4 * INNER_CHARS - 1}, 4), i -> xxhash64(substring(units, i, {4 * INNER_CHARS})))"
    at = f"filter(sequence(0, size(inner) - {last + 1}), i -> least(inner[i], inner[i + {last}]) <= least({between}))"
    hashes = f"transform(at, i -> hash(substring(units, 4 * i + 1, {4 * ANCHOR_CHARS})))"
    found = bound(inner, "inner", bound(at, "at", f"struct(at, {hashes} AS hashes)"))
    unless_empty = lambda value: f"IF(length(units) = 0, CAST(array() AS array<int>), array({value}))"
    whole = f"struct({unless_empty('0')} AS at, {unless_empty('hash(units)')} AS hashes)"
    return F.expr(bound(f"encode({text}, 'UTF-32')", "units", f"IF(length(units) < {4 * ANCHOR_CHARS}, {whole}, {found})"))


def fingerprint(hashes: str | Column) -> Column:
    """Anchors' hashes as one string of 8 hexadecimal digits each."""
    # With 2^33 added, every hash has nine digits, the last eight of which are its own.
    return F.array_join(F.transform(hashes, lambda h: F.substring(F.hex(h + F.lit(2**33)), 2, 8)), "")


def with_edited_hashes(rows: DataFrame) -> DataFrame:
    """``rows(at, hashes, kept, edited, ...)`` with the ``edited_hashes`` of an ``edited`` text that begins with the
    first ``kept`` characters of the text whose anchors are given. Anchors that lie in these stay; only runs that
    reach beyond are read."""
    before = ANCHOR_CHARS - 1
    stays = f"kept > {before}"
    rest = rows.withColumn("_rest", F.expr(f"substring(edited, greatest(kept - {before}, 0) + 1)"))
    new = F.when(F.expr(f"{stays} AND length(_rest) <= {before}"), F.expr("CAST(array() AS array<int>)")).otherwise(anchors("_rest").hashes)
    old = F.expr(f"slice(hashes, 1, IF({stays}, size(filter(at, a -> a + {ANCHOR_CHARS} <= kept)), 0))")
    return rest.withColumn("edited_hashes", F.concat(old, new)).drop("_rest")


def likeness(a: str, b: str) -> Column:
    """Twice the common distinct anchors over the distinct anchors of both, from their hashes; 1 for equal texts."""
    return F.expr(f"""CASE WHEN {a} = {b} THEN 1.0D ELSE
        CAST(2 * size(array_intersect({a}, {b})) AS DOUBLE) / (size(array_distinct({a})) + size(array_distinct({b}))) END""")


def in_ranges(docs: DataFrame) -> DataFrame:
    """``docs(doc, text_key, ...)`` with ``range``, which rises with ``doc``, and ``copied``: the highest
    row of each range stands once more in the range above, and that of the highest in the lowest."""
    n_ranges = min(docs.count() // RANGE_ROWS + 1, MOST_RANGES)
    cuts = docs.agg(F.percentile_approx("doc", [k / n_ranges for k in range(1, n_ranges)] or [1.0], 100 * n_ranges)).first()[0] or [0]
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))])
    ranged = docs.withColumn("range", F.size(F.filter(cuts, lambda c: c < F.col("doc"))))
    highest = ranged.groupBy("range").agg(F.max(F.struct("doc", "text_key")).alias("row"))
    # One row for each range.
    order = Window.orderBy("range")
    lowest = F.first("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    highest = highest.select("row.*", F.coalesce(F.lead("range").over(order), lowest).alias("above"))
    places = F.expr("filter(array(struct(range, false AS copied), struct(above AS range, true AS copied)), p -> p.range IS NOT NULL)")
    return ranged.join(F.broadcast(highest), ["doc", "text_key"], "left").select(*docs.columns, F.inline(places))


def with_next_document(documents: DataFrame) -> DataFrame:
    """``doc_id, text, at, hashes, next`` for ``documents(doc_id, text)``: ``next`` holds the ``text`` and the anchors'
    ``hashes`` of the next document in descending order of ids; the first follows the last.

    Null texts count as empty. Null ids count as the highest number, which itself is not an id.
    Repeated rows follow each other. The texts are shuffled once, and each is searched once.
    """
    docs = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"))
    rows = in_ranges(docs.withColumn("text_key", F.xxhash64("text"))).repartition("range").withColumn("found", anchors("text"))
    order = Window.partitionBy("range").orderBy(F.desc("copied"), "doc", "text_key")
    return rows.withColumn("next", F.lag(F.struct("text", "found.hashes")).over(order)).filter("NOT copied").select(
        F.nullif("doc", F.lit(LAST_ID)).alias("doc_id"), "text", "found.*", "next")


def fingerprints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last third is taken from the next
    document, and how alike they are to each other and to the next document's."""
    docs = with_next_document(read_corpus(spark, data_dir, "documents")).withColumn("n_chars", F.length("text").cast("long"))
    edited = docs.withColumn("kept", F.expr("CAST(n_chars - n_chars DIV 3 AS INT)")).withColumn(
        "edited", F.expr("concat(substring(text, 1, kept), substring(next.text, 1, CAST(n_chars DIV 3 AS INT)))"))
    return with_edited_hashes(edited).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("hashes").alias("fingerprint"), fingerprint("edited_hashes").alias("edited_fingerprint"),
        likeness("hashes", "edited_hashes").alias("near_edited"), likeness("hashes", "next.hashes").alias("near_next"))
