"""The four raw account tables.

A location is either a folder holding ``<table>.parquet`` files (or folders),
or ``catalog:<database>`` to read catalog tables of that database. Columns are
selected by name later, so extra columns are ignored and any castable raw type
is accepted.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import configure

RAW_TABLES = ("account_created", "account_closed", "account_reopened", "account_transactions")

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One raw table from a folder of Parquet files or from the catalog."""
    if location.startswith(CATALOG_PREFIX):
        database = location[len(CATALOG_PREFIX):].strip()
        return spark.table(f"{database}.{name}" if database else name)
    return spark.read.parquet(os.path.join(location, f"{name}.parquet"))


def location_tag(location: str) -> str:
    """A short name for a location, for tables that belong to it alone."""
    return hashlib.md5(location.rstrip("/").encode()).hexdigest()[:10]


@dataclass(frozen=True)
class RawSources:
    """The four raw tables, as delivered."""

    account_created: DataFrame
    account_closed: DataFrame
    account_reopened: DataFrame
    account_transactions: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def read_sources(spark: SparkSession, location: str) -> RawSources:
    """Read all four raw tables; also applies the UTC session settings."""
    configure(spark)
    return RawSources(*(read_table(spark, location, name) for name in RAW_TABLES))
