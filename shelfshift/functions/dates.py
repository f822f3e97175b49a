"""Date column expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def week_number(date_col: Column | str, start_date: date) -> Column:
    """Return the 1-based week number, counting seven-day periods from ``start_date``."""
    return (F.floor(F.datediff(date_col, F.lit(start_date)) / 7) + 1).cast("int")
