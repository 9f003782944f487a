"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ourives.functions.text import ColumnOrName, _col


def to_date(c: ColumnOrName) -> Column:
    """Drop the time of day."""
    return _col(c).cast("date")


def as_of_column(as_of: dt.date | str | None) -> Column:
    """A reference date: the given one, or today when ``None``."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def calendar_years(c: ColumnOrName, as_of: dt.date | str | None = None) -> Column:
    """Year boundaries between a date and ``as_of``.

    Counts calendar years, so 2000-12-31 gives 24 on 2024-01-01.
    """
    return (F.year(as_of_column(as_of)) - F.year(_col(c))).cast("int")


def month_label(c: ColumnOrName) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(c), "yyyy-MM")
