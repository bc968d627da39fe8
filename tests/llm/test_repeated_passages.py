"""Repeated passages against a dictionary of all windows, on small made-up texts."""

from __future__ import annotations

import random

from leaselens.llm.repeated_passages import COVER, PERIOD, remove_repeated_passages


def expected(rows):
    texts = {(i is None, i or 0, t or "") for i, t in rows}
    first, words_of = {}, {}
    for key in sorted(texts):
        words_of[key] = words = key[2].encode().split()
        for at in range(len(words) - 19):
            first.setdefault(tuple(words[at:at + 20]), (key, at))
    out = {}
    for key, words in words_of.items():
        gone = set()
        for at in range(len(words) - 19):
            if first[tuple(words[at:at + 20])] != (key, at):
                gone.update(range(at, at + 20))
        out[key] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return sorted((i is None, i or 0, *out[i is None, i or 0, t or ""]) for i, t in rows)


def test_cover_aligns_any_two_positions():
    for i in range(PERIOD):
        for j in range(PERIOD):
            assert any((i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER for d in range(PERIOD))


def test_equals_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") + rng.choice(["é", "x", "Y,", "1"])
    passages = [" ".join(word() for _ in range(n)) for n in (20, 21, 33, 60)]
    rows = [(None, None), (7, ""), (8, " \n\t "), (9, "one"), (None, passages[2])]
    for i in range(10, 70):
        pieces = [" ".join(word() for _ in range(rng.randrange(30))), rng.choice(passages), word(), rng.choice(passages)]
        rows.append((i, rng.choice([" ", "\n", "\x0b "]).join(pieces[:rng.randrange(1, 5)])))
    rows += rows[20:24] + [(200, " ".join(["same"] * 500)), (201, passages[3] + "  " + passages[3])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, places string").repartition(5)
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_removed, r.kept_text)
                 for r in remove_repeated_passages(docs).collect())
    assert got == expected(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
