"""One stored record per unit with its whole history, for fast lookups.

The records are a table in buckets by unit id. A lookup reads the one bucket that can hold the unit.
A history stored in the same way answers questions per unit without a shuffle of its rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.operators.sequence import nulls_last
from leaselens.plans.curation import curated_history
from leaselens.sources.files import work_dir

BUCKETS = 64
ENTRY = ["day_recorded", "price", "move_in_date", "est_vacancy"]
ENTRY_ORDER = ["day_recorded", "url", "file_version", "line_no"]


def store_by_unit(rows: DataFrame, table: str, path: str, sort: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Store ``rows`` at ``path`` as ``table``, in buckets by unit and sorted in each, replacing the
    last version. Rows are dealt to the buckets first, so each bucket is one file."""
    dealt = rows.repartition(buckets, "unique_id")
    dealt.write.mode("overwrite").option("path", path).bucketBy(buckets, "unique_id").sortBy("unique_id", *sort).saveAsTable(table)
    return rows.sparkSession.table(table)


def unit_timelines(curated: DataFrame) -> DataFrame:
    """Per unit: its first and last day, its last known price, and one ``timeline`` entry for each of
    its rows, in order of day, complex and file position."""
    entry = F.struct(nulls_last(ENTRY_ORDER).alias("place"), F.struct(*ENTRY).alias("entry"))
    units = curated.groupBy("unique_id").agg(
        F.min("day_recorded").alias("first_day"), F.max("day_recorded").alias("last_day"),
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e.entry).alias("timeline"))
    prices = F.filter(F.transform("timeline", lambda e: e.price), lambda p: p.isNotNull())
    return units.select("unique_id", "first_day", "last_day", F.try_element_at(prices, F.lit(-1)).alias("last_price"), "timeline")


def timeline_of(records: DataFrame, unique_id: str) -> DataFrame:
    """One unit's entries, a row each, from the stored records."""
    return records.filter(F.col("unique_id") == unique_id).select(F.inline("timeline"))


def unit_timelines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timelines of all units, as stored."""
    records = unit_timelines(curated_history(spark, data_dir))
    return store_by_unit(records, f"unit_timelines_{uuid.uuid4().hex}", f"{work_dir(spark, 'timelines')}/records", [])
