"""Groups of similar documents against all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa

from leaselens.llm.components import connected_components
from leaselens.llm.jaccard_join import (LEAST_FOUND, LIGHT, first_of_groups, least_found, searched, shingle_sets,
                                        similar_groups)


def shingles(text):
    fold = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(fold))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            low[g] = min(low.get(g, i), i)
    return sorted(((i is None, i or 0), len(s), low.get(g, -1)) for (i, _), s, g in zip(rows, sets, group))


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("XyZ") + rng.choice("qrst")
    rows = [(900, None), (901, ""), (902, " \t"), (903, "one two"), (904, "ONE two"), (None, "one two"), (None, "only here once")]
    for size in [5, 6, 7, 8, 9, 10, 11, 12, 13, 15, 18, 25, 60, 200]:
        for _ in range(3):
            base = [word() for _ in range(size)]
            for _ in range(9):
                copy = list(base)
                for _ in range(rng.randrange(1 + size // 20 + 1)):
                    at = rng.randrange(len(copy))
                    rng.choice([lambda: copy.pop(at), lambda: copy.insert(at, word()), lambda: copy.append(word()),
                                lambda: copy.pop(0)])()
                rows.append((len(rows), " ".join(copy)))
    line = " ".join(word() for _ in range(30))
    rows += [(len(rows) + i, line + " " + " ".join(word() for _ in range(rng.randrange(12)))) for i in range(40)]
    rows += rows[50:55]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, set_id int").repartition(4)
    got = sorted(((r.doc_id is None, r.doc_id or 0), r.n_shingles, -1 if r.component_id is None else r.component_id)
                 for r in similar_groups(docs).collect())
    assert got == expected(rows)
    assert 5 <= LIGHT <= 12
    groups = expected(rows)
    kept = [r.doc_id for r in first_of_groups(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted({i for (none, i), n, low in groups if not none and (n == 0 or i == low)})
    assert kept.count(None) == 1


def test_links_hold_wherever_the_longer_texts_own_shingles_sort(spark):
    rng, pairs = random.Random(8), {}
    while len(pairs) < 28:
        words = ["".join(rng.choice("abcdefghij") for _ in range(8)) for _ in range(12)]
        texts = " ".join(words[:10]), " ".join(words)
        short, long = map(set, shingle_sets(pa.array(texts)))
        pairs.setdefault(tuple(i for i, s in enumerate(sorted(long)) if s not in short), texts)
    rows = [(2 * i + k, text) for i, texts in enumerate(pairs.values()) for k, text in enumerate(texts)]
    got = {r.doc_id: r.component_id for r in similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i // 2 * 2 for i, _ in rows}


def test_no_layout_finds_fewer_shingles_than_demanded():
    for n, m in [(6, 8), (15, 20)]:
        for own in combinations(range(m), m - n):
            common = [i for i in range(m) if i not in own]
            found = len(set(common[:searched(n)]) & set(range(searched(m))))
            assert found >= max(LEAST_FOUND[n], LEAST_FOUND[m])
    assert all(least_found(n) == searched(n) - n // 4 for n in range(len(LEAST_FOUND), 2000))


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([((i * 37) % 101, ((i + 1) * 37) % 101) for i in range(100)] + [(500, 501)], "a long, b long")
    got = {(r.node, r.component) for r in connected_components(links).collect()}
    assert got == {(i, 0) for i in range(101)} | {(500, 500), (501, 500)}


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
