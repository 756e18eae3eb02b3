"""Reusable DataFrame operators with column names as arguments."""

from ledgerlens.operators.aggregates import split_null_key
from ledgerlens.operators.dedupe import deduplicate
from ledgerlens.operators.spine import day_range

__all__ = ["day_range", "deduplicate", "split_null_key"]
