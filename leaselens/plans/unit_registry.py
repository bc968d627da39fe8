"""Numbers for complexes and units that never change once given.

The number inside a collected unit id is the complex's rank on that day, so it moves when another
complex drops out. The registry keeps two tables in its folder, ``complexes`` and ``units``, and only
ever adds to them: what it doesn't know gets the next free numbers, in order of its first day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.text import strip_ws
from leaselens.operators.history import drop_move_in_debris
from leaselens.operators.sequence import with_global_position
from leaselens.plans.collection import snapshot_from_pages
from leaselens.plans.curation import unified_history
from leaselens.session import materialize
from leaselens.sources.catalog import read_catalog
from leaselens.sources.files import work_dir
from leaselens.sources.tables import read_table

COMPLEXES = "url string, complex_number bigint"
UNITS = "url string, building string, unit string, area bigint, unit_number bigint"
UNIT = ["url", "building", "unit", "area"]


def identified_rows(unified: DataFrame) -> DataFrame:
    """Rows that tell which unit they are of, with the parts of its identity. The unit id isn't read."""
    known = drop_move_in_debris(unified).filter("building_id IS NOT NULL AND unit_id IS NOT NULL")
    return known.withColumns({"building": strip_ws("building_id"), "unit": strip_ws("unit_id"), "area": F.col("sq_ft")})


class UnitRegistry:
    """The registry in ``folder``, which is made if need be."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        for table, schema in (("complexes", COMPLEXES), ("units", UNITS)):
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{folder}/{table}")

    def complexes(self) -> DataFrame:
        return self.spark.read.schema(COMPLEXES).parquet(f"{self.folder}/complexes")

    def units(self) -> DataFrame:
        return self.spark.read.schema(UNITS).parquet(f"{self.folder}/units")

    def register(self, rows: DataFrame) -> None:
        """Number the complexes and units of ``rows`` that have no number yet. Rows are ranked across
        tasks, so a complex may have any number of units."""
        first_days = materialize(rows.groupBy(*UNIT).agg(F.min("day_recorded").alias("day")))
        urls = first_days.groupBy("url").agg(F.min("day").alias("day")).join(self.complexes(), "url", "left_anti")
        last = self.complexes().agg(F.coalesce(F.max("complex_number"), F.lit(0))).first()[0]
        numbered = with_global_position(urls, [F.asc_nulls_last("day"), F.col("url")])
        numbered.select("url", (F.col("position") + last).alias("complex_number")).write.mode("append").parquet(f"{self.folder}/complexes")

        new = first_days.alias("n").join(self.units().alias("k"), same_unit("n", "k"), "left_anti")
        ordered = with_global_position(new, [F.asc_nulls_last(c) for c in ("url", "day", "building", "unit", "area")])
        before = ordered.groupBy("url").agg((F.min("position") - 1).alias("before"))
        given = self.units().groupBy("url").agg(F.max("unit_number").alias("given"))
        ordered = ordered.join(before, "url").join(given, "url", "left")
        # The table is read above, so the new rows are kept before they are added to it.
        materialize(ordered.select(*UNIT, (F.col("position") - F.col("before") + F.coalesce("given", F.lit(0))).alias("unit_number"))).write.mode(
            "append").parquet(f"{self.folder}/units")

    def with_numbers(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``complex_number`` and ``unit_number``."""
        units = self.units().join(self.complexes(), "url")
        return rows.alias("r").join(units.alias("k"), same_unit("r", "k")).select("r.*", "k.complex_number", "k.unit_number")


def same_unit(a: str, b: str) -> F.Column:
    same = F.col(f"{a}.url") == F.col(f"{b}.url")
    for c in UNIT[1:]:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return same


def history_with_lasting_ids(unified: DataFrame, registry: UnitRegistry) -> DataFrame:
    """Register all units of the listing history and redo their minimum prices by lasting number."""
    rows = materialize(identified_rows(unified))
    registry.register(rows)
    unit = ["complex_number", "unit_number"]
    numbered = registry.with_numbers(rows)
    minima = numbered.groupBy(*unit).agg(F.min("price").alias("min_price"))
    return numbered.join(minima, unit).select(
        "file_version", "line_no", "url", "day_recorded", "building_id", "unit_id", *unit, "price", "min_price",
        (F.col("price") - F.col("min_price")).alias("min_price_delta"))
