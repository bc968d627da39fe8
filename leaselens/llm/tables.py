"""Reading the tables of a training corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table (``documents``, ``benchmark``, ``pages``, ``conversations``) of a folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_checkpoint(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared folder named in ``spark.checkpoint.dir``, so that
    later steps read them instead of computing them again and lost executors cost nothing."""
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
