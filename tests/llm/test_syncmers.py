from __future__ import annotations

import hashlib
import random

import pytest

from pyspark.sql import functions as F

from leaselens.llm import syncmers
from leaselens.llm.syncmers import anchors, fingerprint, fingerprints_query, likeness, with_edited_hashes, with_next_document


@pytest.mark.parametrize("range_rows", [7, 100_000])
def test_next_document_and_edited_text(spark, tmp_path, monkeypatch, range_rows):
    monkeypatch.setattr(syncmers, "RANGE_ROWS", range_rows)
    rng = random.Random(4)
    rows = [(i * 7, "".join(rng.choice("ab é\n") for _ in range(rng.randrange(900)))) for i in range(300)] + [(-5, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    order = sorted(rows, reverse=True)
    got = {r.doc_id: r for r in fingerprints_query(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_anchors_do_not_depend_on_what_surrounds_them(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    shared, long_word = prose(300), "".join(rng.choice("abcdefgh") for _ in range(5000))
    rows = [(prose(50) + " " + shared, prose(9) + "\n" + shared + " " + prose(40)), (shared, shared), (shared, prose(300)),
            ("", ""), ("", "a"), ("one", "one"), ("short text about cats", "short text about dogs"), (long_word, long_word[:4000])]
    found = spark.createDataFrame(rows, "a string, b string").select(anchors("a").hashes.alias("a"), anchors("b").hashes.alias("b")).select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b"), likeness("a", "b").alias("near")).collect()
    near = [r.near for r in found]
    assert near[0] > 0.8 and near[1] == 1 and near[2] < 0.05 and near[3] == 1 and near[4] == 0 and near[5] == 1
    assert near[6] > 0.3 and near[7] > 0.8
    inside = found[0].a[-200:]
    assert inside in found[0].b


def test_length_and_lack_of_spaces_do_not_matter(spark):
    rng = random.Random(7)
    prose = " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60))
    unspaced = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(400))
    rows = [(prose[:210], prose[:190]), (unspaced, unspaced[:3] + "x" + unspaced[3:])]
    found = spark.createDataFrame(rows + [(prose[60:220], prose)], "a string, b string").select(
        anchors("a").hashes.alias("a"), anchors("b").hashes.alias("b")).select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b"), likeness("a", "b").alias("near")).collect()
    assert found[0].near > 0.8 and found[1].near > 0.9
    assert found[2].a and found[2].a in found[2].b


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert with_next_document(docs).count() == 3
    assert with_next_document(docs.limit(0)).count() == 0
    assert {r.next.text for r in with_next_document(docs.limit(1)).collect()} == {docs.first().text}


def test_anchors_are_those_of_a_plain_search(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice("ab cé\n") for _ in range(n)) for n in [0, 1, 5, 11, 12, 13, *range(20, 200, 9)]]
    runs = sorted({text[i:i + 4] for text in texts for i in range(len(text) - 3)})
    table = spark.createDataFrame([(r,) for r in runs], "run string").select("run", F.expr("xxhash64(encode(run, 'UTF-32'))").alias("hash"))
    hashes = dict(table.collect())
    documents = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, found in documents.select("text", anchors("text").getField("at")).collect():
        inner = [hashes[text[i:i + 4]] for i in range(len(text) - 3)]
        want = [i for i in range(len(text) - 11) if min(inner[i:i + 9]) in (inner[i], inner[i + 8])]
        assert found == (want if len(text) >= 12 else [0] if text else [])


def test_an_edited_text_has_the_anchors_of_a_new_one(spark):
    rng = random.Random(10)
    rows = []
    for n in [0, 1, 8, 11, 12, 13, 20, 40, 300]:
        for kept in {0, n // 2, max(n - 1, 0), n}:
            text = "".join(rng.choice("abc ") for _ in range(n))
            rows += [(text, kept, text[:kept] + "".join(rng.choice("abc ") for _ in range(m))) for m in (0, 1, 12, 50)]
    table = spark.createDataFrame(rows, "text string, kept int, edited string").select("*", anchors("text").alias("found"))
    for row in with_edited_hashes(table.select("*", "found.*")).withColumn("want", anchors("edited").hashes).collect():
        assert row.edited_hashes == row.want, row


def test_a_very_long_text(spark):
    text = "many words and no end of them, " * 30_000
    assert len(spark.createDataFrame([(text,)], "text string").select(fingerprint(anchors("text").hashes)).first()[0]) > len(text)


def test_every_hash_has_eight_digits(spark):
    hashes = [0, 1, -1, 2**31 - 1, -2**31]
    found = spark.createDataFrame([(hashes,)], "hashes array<int>").select(fingerprint("hashes")).first()[0]
    assert found == "".join(f"{h % 2**32:08X}" for h in hashes)
