"""Snapshot CSV files with broken records: good records arrive exactly, broken ones are set aside
with their text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.schemas import SNAPSHOT_COLUMNS
from leaselens.sources.files import CSV_FORMAT, header_name
from leaselens.sources.snapshots import typed_from_text

REJECTED_TEXT = "rejected_text"


def field_count(record: F.Column) -> F.Column:
    """The number of fields of a CSV record; commas inside quotes don't separate fields."""
    bare = F.regexp_replace(record, r'"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","))) + 1


def read_checked_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Every record of the snapshot files at ``path``: ``line_no, accepted, problem, rejected_text``
    and the snapshot columns.

    Columns are matched by the header's names, or by position without a header. A record with more
    or fewer fields than that is not accepted: its ``problem`` is ``surplus`` or ``missing``, its
    text is kept as it stands in the file and its values are NULL. Empty fields are NULL. Store the
    records before counting the rejected ones: Spark refuses queries that read nothing but that text.
    """
    names = ["line_no", *SNAPSHOT_COLUMNS]
    if header:
        names = [header_name(c) for c in spark.read.csv(path, header=True, multiLine=True, **CSV_FORMAT).columns]
    schema = ", ".join(f"`{n}` string" for n in [*names, REJECTED_TEXT])
    # Without column pruning, all fields of a record are counted, whichever columns a query reads.
    raw = spark.read.schema(schema).option("columnPruning", False).csv(
        path, header=header, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord=REJECTED_TEXT, **CSV_FORMAT)
    accepted = F.col(REJECTED_TEXT).isNull()
    value = lambda c: F.when(accepted, F.nullif(F.col(f"`{c}`"), F.lit(""))) if c in names else F.lit(None).cast("string")
    surplus = field_count(F.col(REJECTED_TEXT)) > len(names)
    return raw.select(
        (F.col("line_no") if "line_no" in names else F.lit(None)).try_cast("bigint").alias("line_no"), accepted.alias("accepted"),
        F.when(~accepted, F.when(surplus, "surplus").otherwise("missing")).alias("problem"), REJECTED_TEXT,
        *[typed_from_text(value(c), c).alias(c) for c in SNAPSHOT_COLUMNS])
