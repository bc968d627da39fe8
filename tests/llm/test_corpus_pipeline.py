"""The pipeline on a few made-up documents."""

from __future__ import annotations

import importlib
import random


def test_texts_without_any_language_label_stay(spark):
    pipeline = importlib.import_module("corpus_pipeline")
    rows = [(1, None, None), (2, "", None), (3, "12 !", None), (4, "plain words", None), (5, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(pipeline.identify_language(spark, docs, "").collect()) == rows[3:]


def test_stages_decide_and_keep_the_rest(spark, tmp_path):
    pipeline, rng = importlib.import_module("corpus_pipeline"), random.Random(1)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(n))
    item, text = prose(30), [prose(80) for _ in range(8)]
    rows = [(1, None), (2, "123 !"), (3, text[0]), (4, text[0] + " end"), (5, text[1] + " " + item), (6, text[2] + " at some.one@mail.example"), (7, text[3])]
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    columns = docs.columns
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[3, 4, 5, 6, 7], [3, 5, 6, 7], [3, 6, 7], [3, 6, 7]]
    assert "some.one" not in docs.filter("doc_id = 6").first().text
    assert {r.doc_id for r in pipeline.run(spark, str(tmp_path)).collect()} == {3, 6, 7}


def test_other_columns_come_back_unchanged(spark, tmp_path):
    pipeline = importlib.import_module("corpus_pipeline")
    names = ["score", "lang_pred", "_doc", "_text_key", "benchmark_matches", "n_replaced", "column_0"]
    docs = spark.createDataFrame([(i, f"{i} plain words in one short text", "en", *names) for i in (1, 1, 2)],
                                 "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and {tuple(r[n] for n in names) for r in kept.collect()} == {tuple(names)}
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
