"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: Column | str | dt.date | None) -> Column:
    """A date column for a parameter: today when None, a literal for a date or ISO text."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Year, quarter (1-4), month and day of month of a date."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
    }


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
