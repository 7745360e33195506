"""Calendar parts of a date, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(date_col: Column | str) -> list[Column]:
    """year, month (1-12), day of month and the full English weekday name."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        # 'EEEE' gives 'Monday'; F.dayname would give the short 'Mon'.
        F.date_format(d, "EEEE").alias("day_of_week"),
    ]


def full_years_between(later: Column, earlier: Column) -> Column:
    """Whole years from ``earlier`` to ``later``: the year difference, one less
    when later's month and day come before earlier's. NULL if either is NULL."""
    diff = F.year(later) - F.year(earlier)
    before = (F.month(later) < F.month(earlier)) | (
        (F.month(later) == F.month(earlier)) & (F.dayofmonth(later) < F.dayofmonth(earlier))
    )
    return (diff - F.when(before, 1).otherwise(0)).cast("int")
