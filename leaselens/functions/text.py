"""Column functions for the text fields of listings. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end, newlines included (str.strip semantics).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, newlines included."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def words(col: Column | str) -> Column:
    """Split text into its white-space separated words; NULL stays NULL, '' gives []."""
    return F.regexp_extract_all(_col(col), F.lit(r"(?U)(\S+)"), 1)


def clean_price(col: Column | str) -> Column:
    """Listed rent as a whole number.

    Every character that is neither a letter, digit, underscore nor white space is removed
    ('$2,150' -> 2150). The decimal point goes too, so cents glue on ('$1,317.50' -> 131750),
    exactly as the collector stored such prices. Empty or non-numeric text gives NULL.
    """
    kept = F.regexp_replace(_col(col), r"(?U)[^\w\s]", "")
    return F.when(kept == "", F.lit(None)).otherwise(kept).try_cast("bigint")
