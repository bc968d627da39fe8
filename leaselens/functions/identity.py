"""Unit identity: the fixed-width id slices of a page and the identity string built from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the text slice taken from each id comment, counted from the marker.
ID_SLICE_WIDTH = 16
UNIT_MARKER = "unitId:"
BUILDING_MARKER = " buildingId:"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_building_id(slice_: Column | str) -> Column:
    """Remove 'buildingId: ' and then ','; other white space stays."""
    c = F.replace(_col(slice_), F.lit("buildingId: "), F.lit(""))
    return F.replace(c, F.lit(","), F.lit(""))


def clean_unit_id(slice_: Column | str) -> Column:
    """Remove 'unitId: ', then '-->', then '-', then '<'; other white space stays."""
    c = _col(slice_)
    for token in ("unitId: ", "-->", "-", "<"):
        c = F.replace(c, F.lit(token), F.lit(""))
    return c


def build_unique_id(sq_ft_text: Column | str, floor: Column | str, complex_id: Column | str,
                    building_id: Column | str, unit_id: Column | str) -> Column:
    """Area text + floor (empty if NULL) + complex number + building + unit, every U+0020
    removed; NULL when any part but the floor is NULL. No separator is added, so ids can
    collide."""
    joined = F.concat(_col(sq_ft_text), F.coalesce(_col(floor), F.lit("")), _col(complex_id),
                      _col(building_id), _col(unit_id))
    return F.replace(joined, F.lit(" "), F.lit(""))


def clean_floor_label(floor: Column | str) -> Column:
    """Floor label with every 'Available' removed, not trimmed."""
    return F.replace(_col(floor), F.lit("Available"), F.lit(""))


def complex_number(rank: Column) -> Column:
    """A complex's daily rank written with at least four digits (0007, 12345)."""
    return F.format_string("%04d", rank)
