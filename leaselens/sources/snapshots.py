"""The three generations of snapshot files, unified into one listing history.

Generation 1 has a header but no offer column, generation 2 has all fifteen columns, and
generation 3 is a headerless autosave whose every field is text named by position. The
autosave repeats one day already in generation 2; that day is removed from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.functions.dates import parse_iso_day
from leaselens.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS

# The autosave repeats this collection day, which generation 2 already holds.
AUTOSAVE_OVERLAP_DAY = dt.date(2022, 1, 7)

UNIFIED_COLUMNS = SNAPSHOT_COLUMNS + ["line_no", "file_version"]


def typed_from_text(text: F.Column, name: str) -> F.Column:
    """A snapshot column read back from text: numbers cast (NULL if not numeric), the day
    from ISO text, the amenity list from its printed form; other text kept exactly."""
    kind = {f.name: f for f in SNAPSHOT_FIELDS}[name].dataType.simpleString()
    if name == "amenity":
        return F.when(text.isNotNull(), _amenity_words(text))
    if name == "day_recorded":
        return parse_iso_day(text)
    if kind in ("bigint", "double"):
        return text.try_cast(kind)
    return text


def name_by_position(headerless: DataFrame, like: list[str] | None = None) -> DataFrame:
    """Give a headerless snapshot (c01..c15 text) the snapshot's column names and types.

    Names are borrowed by position from ``like`` (the snapshot column order); values are
    typed by ``typed_from_text``.
    """
    names = like or SNAPSHOT_COLUMNS
    cols = [F.col("line_no")] + [typed_from_text(F.col(f"c{i:02d}"), name).alias(name)
                                 for i, name in enumerate(names, start=1)]
    return headerless.select(*cols)


def _amenity_words(text: F.Column) -> F.Column:
    # Printed lists quote each word with ' unless the word holds a ', then with ".
    pairs = F.regexp_extract_all(text, F.lit(r"'([^']*)'|\"([^\"]*)\""), 0)
    return F.transform(pairs, lambda w: F.substring(w, F.lit(2), F.length(w) - 2))


def unify_snapshot_generations(v1: DataFrame, v2: DataFrame, v3: DataFrame,
                               overlap_day: dt.date | None = AUTOSAVE_OVERLAP_DAY) -> DataFrame:
    """UNION ALL of the three generations with ``file_version`` 1..3 and the source ``line_no``.

    Generation 1 gets a NULL offer; generation 3 is named by position and loses the day that
    generation 2 already holds (pass ``overlap_day=None`` to keep it). Repeated rows stay. No shuffle: three scans and a union.
    """
    g1 = v1.withColumn("special_offer", F.lit(None).cast("string"))
    g3 = name_by_position(v3)
    if overlap_day is not None:
        g3 = g3.filter(~F.col("day_recorded").eqNullSafe(F.lit(overlap_day)))
    parts = []
    for version, frame in ((1, g1), (2, v2), (3, g3)):
        parts.append(frame.select(*SNAPSHOT_COLUMNS, "line_no", F.lit(version).alias("file_version")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
