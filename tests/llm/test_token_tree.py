from __future__ import annotations

import os
import random
import threading

from tokenizers import Tokenizer

from leaselens.llm.token_tree import TokenTree, apply_edits, with_token_tree
from leaselens.llm.tokens import encoding, token_counts, token_ids

EDITS = "doc_id long, text string, edits array<struct<start: int, length: int, replacement: string>>"


def test_counts_equal_encoding_the_whole_text(spark):
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(9)
    piece = lambda n: "".join(rng.choice(["ab", "c", " ", " ", "é", "\n", "'s", "12", ".", "日"]) for _ in range(n))
    rows = [(0, None, None), (1, "", [(0, 5, "new text")]), (2, "a b", [(None, None, None), None]), (3, "x" * 5000, [(2500, 1, " ")])]
    for i in range(4, 60):
        rows.append((i, piece(rng.randrange(4000)), [(rng.randrange(-5, 5000), rng.choice([0, 1, 3, 700]), piece(rng.randrange(6))) for _ in range(9)]))
    got = {r.doc_id: r for r in apply_edits(with_token_tree(spark.createDataFrame(rows, EDITS), folder), folder).collect()}
    for i, text, edits in rows:
        text = text or ""
        assert got[i].n_tokens_before == len(encoding(folder).encode_ordinary(text))
        for start, length, new in filter(None, edits or []):
            start = min(max(start or 0, 0), len(text))
            text = text[:start] + (new or "") + text[start + (length or 0):]
        assert got[i].text == text and got[i].n_tokens == len(encoding(folder).encode_ordinary(text))


def test_small_edits_encode_little():
    folder, text = os.environ["TOKENIZER_DIR"], "some words here " * 5000
    tree = TokenTree.build(text, folder)
    assert tree.edit(text, 40_000, 3, "any", folder)[1] < 1000


def test_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    assert apply_edits(with_token_tree(spark.createDataFrame([], EDITS), folder), folder).count() == 0


def test_splits_as_the_published_vocabulary():
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(4)
    published = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    signs = [" ", " ", "\n", "\t", " ", "'", "'re", "'S", "a", "Ll", "é", "7", "²", "...", "日本", "_", "́"]
    for _ in range(2000):
        text = "".join(rng.choices(signs, k=rng.randrange(12)))
        assert token_ids(text, folder).tolist() == published.encode(text, add_special_tokens=False).ids


def test_counting_starts_no_threads(monkeypatch):
    folder, started = os.environ["TOKENIZER_DIR"], []
    start = threading.Thread.start
    monkeypatch.setattr(threading.Thread, "start", lambda thread: started.append(thread) or start(thread))
    assert token_counts(["some words", ""], folder) == [2, 0] and not started
