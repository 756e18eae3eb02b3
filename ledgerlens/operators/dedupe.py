"""Deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key tuple, NULL equal to NULL.

    Planned as a hash aggregate with a map-side partial step, so repeated keys
    are collapsed before the shuffle.
    """
    return df.dropDuplicates(list(keys))
