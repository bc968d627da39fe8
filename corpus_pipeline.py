"""The corpus-cleaning pipeline: from raw documents to packed training sequences.

Each stage takes what the one before it kept, as ``(spark, docs, data_dir)``, and all but the last
return the columns of ``documents``. ``run`` writes every stage's result to the shared folder in
``spark.checkpoint.dir`` and reads it again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.decontamination import with_benchmark_matches
from leaselens.llm.jaccard_join import first_of_groups
from leaselens.llm.language_id import UNDETERMINED, train_network, with_language
from leaselens.llm.packing import pack_documents
from leaselens.llm.surrogates import replace_personal_data
from leaselens.llm.tables import read_corpus

KNOWN_COLUMNS = ("doc_id", "text", "lang", "n_chars")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """The stage with every column that it doesn't know renamed by place while it runs, so that none
    clashes with a column that it adds."""
    @wraps(stage)
    def with_plain_names(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        names = [c if c in KNOWN_COLUMNS else f"column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), data_dir).toDF(*docs.columns)

    return with_plain_names


@keeping_columns
def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts of which no language can be told: null, empty, or without a letter."""
    network = train_network(docs)
    if network is None:  # no text has a label to learn from
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = with_language(docs, network)
    return found.filter(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


@keeping_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near copies."""
    return first_of_groups(docs)


@keeping_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = with_benchmark_matches(docs, read_corpus(spark, data_dir, "benchmark"))
    return found.filter(F.size("benchmark_matches") == 0).select(*docs.columns)


@keeping_columns
def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by surrogates and counts the characters anew."""
    key = os.environ.get("SURROGATE_KEY", "corpus-release")
    replaced = replace_personal_data(docs, key)
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return replaced.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the tokenized documents into training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/corpus-{uuid.uuid4().hex}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
