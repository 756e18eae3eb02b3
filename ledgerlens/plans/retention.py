"""Data retention: erasing users who closed all their accounts long ago."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.options import RunOptions
from ledgerlens.plans import accounts, marts, pipeline
from ledgerlens.plans.staging import stage
from ledgerlens.sources import CATALOG_PREFIX, RawSources, read_sources, resolve_schema, write_table


def expired_users(raw: RawSources, before: dt.datetime) -> DataFrame:
    """``user_id`` of users without an open account whose last closure was before
    the instant ``before``."""
    churned = accounts.churned_users(marts.dim_accounts(stage(raw)))
    return churned.where(F.col("last_closed_at") < F.lit(before)).select("user_id")


def without_users(raw: RawSources, users: DataFrame) -> RawSources:
    """The raw tables without the creation rows of ``users (user_id)`` and without
    the events of accounts that only these users own. Events of other, unknown
    and NULL account ids stay."""
    created = raw.account_created
    marked = users.select(F.col("user_id").alias("user_id_hashed"), F.lit(True).alias("erased"))
    owners = created.where("account_id_hashed is not null").select("account_id_hashed", "user_id_hashed").distinct()
    erased = (
        owners.join(marked, "user_id_hashed", "left")
        .groupBy("account_id_hashed").agg(F.min(F.coalesce("erased", F.lit(False))).alias("erased"))
        .where("erased").select("account_id_hashed")
    )
    events = (raw.account_closed, raw.account_reopened, raw.account_transactions)
    return RawSources(
        created.join(marked, "user_id_hashed", "left_anti").select(*created.columns),
        *(table.join(erased, "account_id_hashed", "left_anti").select(*table.columns) for table in events))


def named_users(table: DataFrame, column: str, users: DataFrame) -> DataFrame:
    """Those of ``users (user_id)`` whom ``column`` of ``table`` names. A user's many rows
    fold to one where they are, before they are moved to be compared."""
    return table.select(F.col(column).alias("user_id")).distinct().join(users, "user_id", "left_semi")


def purge(spark: SparkSession, raw: RawSources, before: dt.datetime, schema: str, options: RunOptions) -> DataFrame:
    """Write the raw tables without expired users to ``schema``, rebuild all models
    there, and return per raw table how many rows were erased and kept.

    ``schema`` must not hold the raw tables that are read: they tell a rerun after
    a stop whom to erase. They and replaced tables' folders are left for you to
    delete. Raises an error if a written table still names an expired user.
    """
    target = resolve_schema(spark, schema)
    expired = spark.table(write_table(expired_users(raw, before), "expired_users", spark, target))
    for name, table in without_users(raw, expired).as_dict().items():
        write_table(table, name, spark, target)
    purged = read_sources(spark, f"{CATALOG_PREFIX}{target}")
    written = purged.as_dict() | pipeline.build(purged, options, target)
    for name, table in written.items():
        for column in {"user_id", "user_id_hashed"} & set(table.columns):
            if not named_users(table, column, expired).isEmpty():
                raise RuntimeError(f"{target}.{name} still holds users to be erased")
    # The list itself names them, so it goes once nothing else needs it.
    write_table(expired.limit(0), "expired_users", spark, target)
    counts = [(name, table.count(), purged.as_dict()[name].count()) for name, table in raw.as_dict().items()]
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_kept long").select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_kept")).alias("rows_erased"), "rows_kept")
