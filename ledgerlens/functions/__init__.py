"""Column functions: lenient typing of raw values, keys and status flags."""

from ledgerlens.functions.keys import SURROGATE_NULL, surrogate_key
from ledgerlens.functions.parsing import (
    INSTANT_PATTERN,
    as_date,
    as_instant,
    as_long,
    as_text,
    is_valid_instant_text,
)
from ledgerlens.functions.status import (
    default_if_null,
    is_active,
    is_open,
    month_start,
    week_start,
)

__all__ = [
    "INSTANT_PATTERN",
    "SURROGATE_NULL",
    "as_date",
    "as_instant",
    "as_long",
    "as_text",
    "default_if_null",
    "is_active",
    "is_open",
    "is_valid_instant_text",
    "month_start",
    "surrogate_key",
    "week_start",
]
