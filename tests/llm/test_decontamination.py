from __future__ import annotations

import pickle
import random

import pyarrow as pa

from leaselens.llm import decontamination
from leaselens.llm.decontamination import ItemIndex, with_benchmark_matches
from test_jaccard_join import shingles


def test_equals_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([5, 6, 9, 12, 20, 30, 40, 64, 70, 130, 300] * 3)]
    items += [(50, None), (51, ""), (52, "two words"), (53, items[4][1])]
    docs = [(0, None), (1, ""), (2, "TWO words"), (3, "two words more"), (None, items[3][1])]
    for i, text in items[:33]:
        words = text.split()
        part = words[:max(5, int(len(words) * rng.choice([0.5, 0.7, 0.8, 0.9])))]
        for body in (words, part, words[:len(words) // 2] + prose(300).split() + words[len(words) // 2:]):
            docs.append((len(docs), " ".join([prose(rng.choice([0, 3, 2000])), *body, prose(rng.randrange(40))])))
    docs += [(len(docs), prose(500)), docs[9]]
    got = with_benchmark_matches(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, benchmark_matches int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["doc_id", "text", "benchmark_matches"]
    want = []
    sets = [(i, shingles(t)) for i, t in items]
    for i, text in docs:
        have = shingles(text)
        want.append((str(i), sorted(k for k, s in sets if s and len(s & have) / len(s) >= 0.75)))
    assert sorted((str(r.doc_id), sorted(m.item_id for m in r.benchmark_matches)) for r in got.collect()) == sorted(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert with_benchmark_matches(docs, none).first().benchmark_matches == []
    assert with_benchmark_matches(docs.limit(0), none).count() == 0


def test_an_index_stays_within_its_estimate():
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice([6, 30, 90]))) for _ in range(5000)]
    size = len(pickle.dumps(ItemIndex(list(range(len(texts))), pa.array(texts))))
    assert size < decontamination.ITEM_BYTES * len(texts) + decontamination.TEXT_FACTOR * sum(map(len, texts))


def test_more_passes_find_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"{i} a b c d e {i} f g h") for i in range(20)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"{i} a b c d e {i}") for i in range(20)], "item_id long, text string")
    rows = lambda: sorted((r.doc_id, sorted(m.item_id for m in r.benchmark_matches)) for r in with_benchmark_matches(docs, items).collect())
    want = rows()
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 10_000)
    assert rows() == want == [(i, [i]) for i in range(20)]
