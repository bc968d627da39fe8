"""The hand-kept complex catalog that every join uses.

The catalog is dirty: a url may be listed twice (as an exact copy or with another unit
count), unit counts may be NULL or 0, and names may carry stray spaces. Joins use it as
stored, so a repeated url multiplies the rows it joins, exactly as a catalog lookup would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.text import strip_ws
from leaselens.schemas import CATALOG
from leaselens.sources.tables import read_table


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as stored (repeats kept)."""
    return read_table(spark, data_dir, "complexes")


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """A catalog kept as CSV with a header, skipping spaces after delimiters; header names
    are trimmed and matched by name, so column order does not matter."""
    raw = spark.read.csv(path, header=True, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=False,
                         multiLine=True, escape='"')
    renamed = raw.toDF(*[c.strip().lower().replace(" ", "_") for c in raw.columns])
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG.fields])


def load_complex_catalog(catalog: DataFrame) -> DataFrame:
    """The checked catalog: one row per catalog row, the name stripped, with how many rows
    share its url and whether its unit count can divide a vacancy.

    The url count is an aggregation joined back (not a window), so a url repeated many
    times never gathers all its rows in one task.
    """
    counts = catalog.groupBy("url").agg(F.count(F.lit(1)).alias("url_count"))
    return catalog.join(counts, on="url", how="left").select(
        "url", "units", strip_ws("apartment_name").alias("apartment_name"), "city", "address",
        "url_count",
        (F.col("units").isNotNull() & (F.col("units") > 0)).alias("units_usable"),
    )

