"""Date parsing and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_move_in(col: Column | str) -> Column:
    """Move-in text written month/day/four-digit year without zero padding ('1/5/2022');
    NULL when it is not such a date."""
    c = _col(col)
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "M/d/yyyy"))


def parse_iso_day(col: Column | str) -> Column:
    """'YYYY-MM-DD' text to a date, NULL when it is not one."""
    return F.try_to_date(_col(col), "yyyy-MM-dd")


def weekday_name(col: Column | str) -> Column:
    """Full English weekday name ('Friday')."""
    return F.date_format(_col(col), "EEEE")


def month_name(col: Column | str) -> Column:
    """Full English month name ('December')."""
    return F.date_format(_col(col), "MMMM")


def month_year_label(col: Column | str) -> Column:
    """Full month name and year ('January 2022')."""
    return F.date_format(_col(col), "MMMM yyyy")


def short_month_label(col: Column | str) -> Column:
    """Three-letter month, hyphen, year ('Jan-2022')."""
    return F.date_format(_col(col), "MMM-yyyy")
