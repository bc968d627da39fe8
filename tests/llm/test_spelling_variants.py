import random
import re
import zlib
from collections import Counter

import pytest

from leaselens.llm import spelling_variants as module
from leaselens.llm.spelling_variants import spelling_variants, word_counts


def is_near(a, b):
    """One inserted, deleted or replaced letter apart."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def plain_variants(counts):
    """The same groups by comparing all words."""
    near = {w: [x for x in counts if is_near(w, x)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(out)


@pytest.mark.parametrize("long_list", [1, 4, 1000])
def test_groups_equal_those_of_a_full_comparison(spark, monkeypatch, long_list):
    monkeypatch.setattr(module, "LONG_LIST", long_list)
    rng = random.Random(long_list)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abéz") for _ in range(rng.randint(6, 11)))
        for _ in range(12):
            i = rng.randrange(len(word) + 1)
            word = word[:i] + rng.choice(["", "a", "é"]) + word[i + rng.randint(0, 1):]
            if len(word) >= 6:
                counts[word] = rng.choice([5, 6, 30, 30, 200, 5000])
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain_variants(counts)


def test_words_are_counted_as_a_plain_loop_counts_them(spark):
    rng = random.Random(8)
    words = ["Kitchen", "kitchen", "KITCHENS", "balcony", "Ärmelkanal", "ärmelkanal", "short", "x" * 3000, "straße", "naïveté"]
    rows = [(i % 50 or None, " ".join(rng.choice(words) + rng.choice(["", ".", "_", "7", "ı"]) for _ in range(60)), 1) for i in range(120)]
    rows += [(1, None, 1), (2, "", 1), (3, rows[5][1], 1), (3, rows[5][1], 1)]
    counts = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 199 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    want = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert dict(word_counts(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()) == want


def test_an_empty_table_has_no_words(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(word_counts(documents)).collect() == []
