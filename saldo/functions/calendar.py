"""Calendar attributes of a date column for calendar reports and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "MM")


def weekday(d: Column) -> Column:
    """0 for Monday to 6 for Sunday (``dayofweek`` would start on Sunday at 1)."""
    return F.weekday(d)


def month_text(d: Column) -> Column:
    """``yyyy-MM`` label of the month of ``d``."""
    return F.date_format(d, "yyyy-MM")


def calendar_columns(d: Column) -> dict[str, Column]:
    """year, month, weekday, dom and month_str of ``d``; all NULL when ``d`` is."""
    return {
        "year": F.year(d),
        "month": month_start(d),
        "weekday": weekday(d),
        "dom": F.dayofmonth(d),
        "month_str": month_text(d),
    }
