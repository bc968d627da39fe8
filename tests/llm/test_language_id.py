from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leaselens.llm.language_id import predicted_languages_query, with_language


def test_held_out_accuracy(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, "sf0.01")
    found = predicted_languages_query(spark, folder).join(
        spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang"), "doc_id")
    rows = found.filter("lang IS NOT NULL").groupBy("held_out").agg(F.avg(F.expr("CAST(lang = lang_pred AS INT)"))).collect()
    assert len(rows) == 2 and min(r[1] for r in rows) > 0.95


def test_texts_without_letters_and_without_a_network(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "12 !", "b"), (3, "word", "c"), (4, "", "d")], "doc_id long, text string, score string")
    got = with_language(docs, None).collect()
    assert [(r.doc_id, r.lang_pred, r.score) for r in got] == [(i, "und", 0.0) for i in (1, 2, 3, 4)]
