"""A guard for NULL keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_null_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether ``key`` is NULL.

    NULL keys never match a join, and hashed together they would all land in
    one shuffle partition; handling them apart keeps that skew out of joins
    and windows.
    """
    col = F.col(key)
    return df.where(col.isNotNull()), df.where(col.isNull())
