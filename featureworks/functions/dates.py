"""Date helpers for tables that store dates as ``yyyyMMdd`` integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ymd_to_date(col: Column | str) -> Column:
    """``yyyyMMdd`` integer to DATE; NULL when the value is not a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c.cast("string"), "yyyyMMdd")


def epoch_days(col: Column | str) -> Column:
    """Days since 1970-01-01 of a DATE column (an integer sort key)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


def month_start(col: Column | str) -> Column:
    """First day of the month of a DATE column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def month_range(first: str, last: str) -> Column:
    """Array of month-start dates from ``first`` to ``last`` inclusive (``yyyy-MM``)."""
    return F.sequence(F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")),
                      F.expr("INTERVAL 1 MONTH"))
