"""Calendar parts of a date column, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date: Column, base_year: int = 2011) -> list[Column]:
    """Year, month, day, ISO week, week key (calendar year x 100 + ISO week),
    weekday (Monday = 0), weekend flag (weekday >= 5) and month and quarter
    indices counted from ``base_year``."""
    year = F.year(date)
    week = F.weekofyear(date)
    weekday = F.weekday(date)
    return [year.alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day"),
            week.alias("iso_week"), (year * 100 + week).alias("week_key"),
            weekday.alias("weekday"), (weekday >= 5).cast("int").alias("weekend"),
            ((year - base_year) * 12 + F.month(date)).alias("month_index"),
            ((year - base_year) * 4 + F.quarter(date)).alias("quarter_index")]


def is_weekend(date: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(date) >= 5
