"""Status flags and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def default_if_null(col: Column, value: str) -> Column:
    """``value`` when the column is NULL, else the column unchanged."""
    return F.coalesce(col, F.lit(value))


def is_open(last_closed: Column, last_reopened: Column) -> Column:
    """Open when never closed, or reopened strictly after the last closure.

    A reopening at the same instant as the closure leaves the account closed.
    Never NULL.
    """
    return (
        F.when(last_closed.isNull(), F.lit(True))
        .when(last_reopened > last_closed, F.lit(True))
        .otherwise(F.lit(False))
    )


def is_active(rolling_sum: Column) -> Column:
    """Active when the rolling transaction sum is not NULL (a zero counts)."""
    return rolling_sum.isNotNull()


def week_start(day: Column) -> Column:
    """The Monday on or before the day."""
    return F.date_trunc("week", day).cast("date")


def month_start(day: Column) -> Column:
    """The first day of the day's calendar month."""
    return F.trunc(day, "month")
