import os
import random

import pyarrow as pa
import pytest

from leaselens.llm import word_tokens
from leaselens.llm.word_tokens import VOCABULARY_FILE, vocabulary, with_word_tokens

# Texts made up for the tests: marks of the vocabulary, odd white space, and letters that change when composed or lowered.
ODD = ["", " ", "a<|endoftext|>b", "<|ENDOFTEXT|> <|startoftext|>x", "it's We'LL 'S 42nd", "\x1ca\x85b c \0 d\0", "éÉ İΣσς ß",
       "日本語 😀😀!?", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "Ā Ā", "﻿x​"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def test_ids_and_texts_are_those_of_the_library(path, monkeypatch):
    monkeypatch.setattr(word_tokens, "KEPT", 500)
    rng, words = random.Random(4), vocabulary(path)
    pieces = [token.removesuffix("</w>") for token in list(words.ids)[512:]]
    texts = ODD + ["".join(rng.choice("abcdeinst  '.,É́\n0!<|>") for _ in range(rng.randint(0, 80))) for _ in range(500)]
    # Words put together from pieces, which other merges may cross.
    texts += [" ".join("".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))) for _ in range(20))
              for _ in range(300)]
    for at in range(0, len(texts), 100):
        ids = words.encode(pa.array(texts[at:at + 100]))
        for text, found, decoded in zip(texts[at:], ids.to_pylist(), words.decode(ids).to_pylist()):
            assert found == words.tokenizer.encode(text, add_special_tokens=False).ids, text
            assert decoded == words.tokenizer.decode(found, skip_special_tokens=False)


def test_odd_rows(spark, path):
    long = "Lorem ipsum, dolor " * 200_000
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (4, "same", "x"), (4, "same", "x")]
    found = with_word_tokens(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), path)
    assert found.columns == ["doc_id", "text", "token_ids", "decoded"]
    rows = sorted(found.collect(), key=lambda r: r.doc_id)
    assert [(r.token_ids, r.decoded) for r in rows[:2]] == [([], "")] * 2
    assert rows[2].token_ids == vocabulary(path).tokenizer.encode(long, add_special_tokens=False).ids
    assert rows[3] == rows[4] and rows[3].text == "same" and rows[3].decoded == "same</w>"
    assert with_word_tokens(spark.createDataFrame([], "text string"), path).collect() == []
