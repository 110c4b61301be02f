"""Date helpers: strict parsing of typed dates and half-open month and year ranges.

Ranges are written as `date >= lo AND date < hi` rather than `year(date) = y`, so the
filter reaches the Parquet scan and skips row groups by their statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_day(text: Column) -> Column:
    """The date named by text written exactly as YYYY-MM-DD, or null for anything else
    (other separators, missing zero padding, a time part, impossible days, year 0)."""
    well_formed = text.rlike(ISO_DAY) & (F.substring(text, 1, 4) != F.lit("0000"))
    return F.when(well_formed, F.try_to_date(text, "yyyy-MM-dd"))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def year_range(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def month_range(year: int, month: int) -> tuple[dt.date, dt.date]:
    lo = dt.date(year, month, 1)
    hi = dt.date(year + 1, 1, 1) if month == 12 else dt.date(year, month + 1, 1)
    return lo, hi


def in_range(date: Column, lo: dt.date, hi: dt.date) -> Column:
    return (date >= F.lit(lo)) & (date < F.lit(hi))


def month_index(date: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1
