from __future__ import annotations

import os
import random
import zlib
from array import array

import numpy as np

from leaselens.llm.packing import pack_documents, plan_sequences


def test_plan_uses_every_piece_once_with_little_padding():
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(5.5, 1.2, 30_000).astype(int) + 1, 2048)
    histogram = np.bincount(lengths, minlength=2049)
    plan, used, total = plan_sequences(histogram), np.zeros(2049, int), 0
    for repeats, taken in plan:
        assert sum(n * times for n, times in taken) <= 2048
        for n, times in taken:
            used[n] += repeats * times
        total += repeats
    assert (used == histogram).all()
    assert lengths.sum() / (total * 2048) > 0.99


def test_pieces_hold_the_reference_ids_without_gaps(spark):
    from tokenizers import Tokenizer

    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(2)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", " ", "a  b\n\n c", "<|endoftext|> it's", "a<|endoftext|>b  <|endoftext|><|endoftext|", "日本語 é́", "word " * 5000]
    texts += ["".join(rng.choice("abc dé1!\n") for _ in range(rng.randrange(3000))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, "x")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int").repartition(3)
    got = pack_documents(docs, folder).collect()
    want = []
    for i, text in rows:
        ids = array("I", tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        want += [(str(i), at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()), len(ids))
                 for at in range(0, len(ids), 2048)]
    assert sorted((str(r.doc_id), *r[1:5]) for r in got) == sorted(want)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), os.environ["TOKENIZER_DIR"]).count() == 0
