"""Calendars: per-row day ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_range(start: Column, floor: dt.date, last_day: dt.date) -> Column:
    """Days from ``start`` (not before ``floor``) through ``last_day`` as an array.

    NULL when ``start`` is NULL or after ``last_day``; ``sequence`` would count
    down or fail in those cases, and ``greatest`` would replace a NULL start.
    """
    first = F.greatest(start, F.lit(floor))
    return F.when(
        start.isNotNull() & (start <= F.lit(last_day)),
        F.sequence(first, F.lit(last_day), F.expr("INTERVAL 1 DAY")),
    )
