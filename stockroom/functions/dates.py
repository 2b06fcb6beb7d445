"""Date helpers written so that filters stay sargable.

``year(d) = y`` cannot be pushed into a Parquet scan, while a half-open date
range can, so year filters are always expressed as ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end of the current version in the validity-interval tables.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def in_year(col: Column | str, year: int) -> Column:
    """``col`` falls in calendar ``year``, as a range the scan can use."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def open_end() -> Column:
    """The timestamp that marks a version as current."""
    return F.lit(OPEN_END).cast("timestamp_ntz")


def is_current(valid_to: Column | str = "valid_to") -> Column:
    c = F.col(valid_to) if isinstance(valid_to, str) else valid_to
    return c == open_end()


def days_between(start: Column, end: Column) -> Column:
    """Whole calendar days from ``start`` to ``end`` (midnights crossed)."""
    return F.datediff(end.cast("date"), start.cast("date"))


def month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")
