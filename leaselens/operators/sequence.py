"""Per-unit ordered operations (previous value, position) that stay balanced on hot units.

A plain window partitioned by unit sends all of a unit's rows to one task. Here the order is
(day, then tie-breaking columns), so the work splits in two levels:

* a (unit, day) aggregate holds each day's row count and last value. It is partially
  aggregated, so a hot unit costs one small row per task. A window over it, at most one row
  per calendar day per unit, gives each day's row offset and the previous day's last value;
* the rows are shuffled once by (unit, day). The join back to the aggregate and the window
  inside each (unit, day) both use that partitioning, so a unit with many rows is spread
  over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselens.session import materialize


def nulls_last(columns: list[str]) -> Column:
    """A value that orders rows by ``columns``, with NULL after all others."""
    return F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c))])


def previous_and_position(rows: DataFrame, unit: str, day: str, ties: list[str], value: str,
                          prev_name: str = "prev_value", position_name: str = "position") -> DataFrame:
    """Add, per row, the ``value`` of the previous row of the same ``unit`` in
    (``day``, *``ties``) order (NULL for the first row) and the row's 1-based position."""
    order = nulls_last(ties)
    per_day = rows.groupBy(unit, day).agg(
        F.count(F.lit(1)).alias("_day_rows"),
        F.max_by(F.col(value), order).alias("_day_last"),
    )
    days = Window.partitionBy(unit).orderBy(day)
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(
        unit, day,
        F.coalesce(F.sum("_day_rows").over(before), F.lit(0)).alias("_offset"),
        F.lag("_day_last").over(days).alias("_prev_day_last"),
    )
    within = Window.partitionBy(unit, day).orderBy(*[F.asc_nulls_last(c) for c in ties])
    left, right = rows.repartition(unit, day).alias("_r"), per_day.alias("_d")
    same_day = F.col(f"_r.{unit}").eqNullSafe(F.col(f"_d.{unit}")) & F.col(f"_r.{day}").eqNullSafe(F.col(f"_d.{day}"))
    joined = left.join(right, same_day, "inner").select("_r.*", "_d._offset", "_d._prev_day_last")
    rank = F.row_number().over(within)
    return joined.select(
        "*",
        F.when(rank == 1, F.col("_prev_day_last")).otherwise(F.lag(value).over(within)).alias(prev_name),
        (F.col("_offset") + rank).cast("bigint").alias(position_name),
    ).drop("_offset", "_prev_day_last")


def with_global_position(rows: DataFrame, order: list[Column]) -> DataFrame:
    """The rows in ``order`` with their ``position`` from 1, without gaps.

    The sorted rows are kept once, numbered within their partition. The rows of the partitions
    before it, one number per partition, give each partition its start."""
    numbered = materialize(rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part, row = F.shiftright("_id", 33), F.col("_id").bitwiseAND(F.lit(2 ** 33 - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    # At most one row per partition, so the broadcast stays small; it also keeps the order.
    placed = numbered.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return placed.select((F.col("_start") + row + 1).alias("position"), *rows.columns)


def group_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and the exact ``median`` of their non-NULL values, the mean of the middle two for an
    even number. NULL keys are groups of their own. Values are sorted across tasks, so a group
    may be of any size."""
    placed = with_global_position(rows.filter(F.col(value).isNotNull()).select(*keys, value), [F.col(c) for c in [*keys, value]])
    groups = placed.groupBy(*keys).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    middle = groups.select(*keys, F.explode(F.expr("array_distinct(array(first + (n - 1) DIV 2, first + n DIV 2))")).alias("position"))
    return middle.join(placed.select("position", value), "position").groupBy(*keys).agg(F.avg(value).alias("median"))
