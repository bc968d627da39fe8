"""Reading the stored rental tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leaselens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table (``complexes``, ``listing_pages``, ``scrape_v1``..``scrape_v3``) as a
    DataFrame bound to its declared schema. Column pruning and filters reach the Parquet scan."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))

