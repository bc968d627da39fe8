"""Readers and writers of snapshot and curated files.

Storage is Parquet partitioned by collection day, so a day can be replaced on its own and
day filters prune whole folders. CSV readers and writers cover the interchange files the
collector kept (a header file per generation, a headerless autosave).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaselens.schemas import SNAPSHOT_COLUMNS
from leaselens.session import checkpoint_dir
from leaselens.sources.snapshots import name_by_position, typed_from_text

DAY = "day_recorded"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a job's stored tables and streaming state, under the shared folder
    named in ``spark.checkpoint.dir``. Only a local session without that setting falls back
    to a fresh local temporary folder."""
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables and state")
        base = tempfile.mkdtemp(prefix="leaselens-")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def append_snapshot(df: DataFrame, path: str) -> None:
    """Append a day's rows (a second run of a day duplicates it, as a plain append does)."""
    df.write.mode("append").partitionBy(DAY).parquet(path)


def with_day_markers(df: DataFrame, days: list) -> DataFrame:
    """``df`` and one row for each day that holds nothing but the day. So a day without any row
    is stored too, and replaces what was stored of it. Readers drop the markers."""
    markers = df.sparkSession.createDataFrame([(d,) for d in days], f"{DAY} date")
    return df.unionByName(markers, allowMissingColumns=True)


def replace_days(df: DataFrame, path: str, days: list) -> None:
    """Replace ``days`` of the day-partitioned table at ``path`` by the rows of ``df`` (dynamic
    partition overwrite). A day without rows ends up empty; every other day stays as stored."""
    df = with_day_markers(df, days)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def write_curated(df: DataFrame, path: str) -> None:
    """Replace the curated table."""
    df.write.mode("overwrite").parquet(path)


def read_day_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A day-partitioned table of listings or complexes with its declared schema (day column
    last on disk), without the markers of replaced days."""
    return spark.read.schema(schema).parquet(path).filter("url IS NOT NULL")


def header_name(name: str) -> str:
    return name.strip().lower().replace(".", "_").replace(" ", "_")


# Quotes are doubled, white space is kept, and both NULL and empty text are an empty field.
CSV_FORMAT = {"escape": '"', "lineSep": "\n", "emptyValue": "", "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def _null_if_empty(text: DataFrame) -> DataFrame:
    return text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in text.columns])


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot CSV with a header, read as text and matched to the snapshot columns by
    header name (trimmed, case-insensitive, ``sq.ft`` as ``sq_ft``), then typed; quoted
    fields may hold newlines, white space is kept exactly and an empty field is NULL. Columns the
    file lacks (the offer column of the first generation) are NULL, and so is ``line_no`` when absent."""
    raw = _null_if_empty(spark.read.csv(path, header=True, multiLine=True, inferSchema=False, **CSV_FORMAT))
    by_name = {header_name(c): c for c in raw.columns}
    cols = [F.col(f"`{by_name['line_no']}`").try_cast("bigint").alias("line_no") if "line_no" in by_name
            else F.lit(None).cast("bigint").alias("line_no")]
    for name in SNAPSHOT_COLUMNS:
        text = F.col(f"`{by_name[name]}`") if name in by_name else F.lit(None).cast("string")
        cols.append(typed_from_text(text, name).alias(name))
    return raw.select(*cols)


def read_headerless_text(spark: SparkSession, path: str) -> DataFrame:
    """A headerless snapshot CSV as text columns ``c01`` to ``c15`` behind ``line_no``."""
    names = ["line_no"] + [f"c{i:02d}" for i in range(1, 16)]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = _null_if_empty(spark.read.schema(schema).csv(path, header=False, multiLine=True, **CSV_FORMAT))
    return raw.withColumn("line_no", F.col("line_no").try_cast("bigint"))


def read_headerless_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless snapshot CSV whose columns take the snapshot names by position."""
    return name_by_position(read_headerless_text(spark, path))


def _printed_word(word: F.Column) -> F.Column:
    quote = F.when(word.contains("'"), '"').otherwise("'")
    return F.concat(quote, word, quote)


def printed_listings(df: DataFrame) -> DataFrame:
    """Listing rows as text columns, lists printed as ``['a', 'b']``."""
    cols = []
    for field in df.schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, T.ArrayType):
            value = F.concat(F.lit("["), F.array_join(F.transform(value, _printed_word), ", "), F.lit("]"))
        cols.append(value.cast("string").alias(field.name))
    return df.select(*cols)


def write_listings_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write listing rows as CSV, replacing the last files: lists printed as ``['a', 'b']``,
    quotes and newlines escaped, white space kept, NULL and empty text as an empty field."""
    printed_listings(df).write.mode("overwrite").csv(path, header=header, **CSV_FORMAT)
