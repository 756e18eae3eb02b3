"""Streaming jobs. Each reads raw feeds as streams, keeps a stored result
table current after every micro-batch, and returns that table once all
available input is processed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.options import RunOptions
from ledgerlens.plans import audits, lifecycle, marts
from ledgerlens.plans.incremental import BUCKET, account_bucket, dynamic_partition_overwrite
from ledgerlens.plans.staging import stage, stg_account_closed, stg_account_reopened, stg_account_transactions
from ledgerlens.session import writing_unsorted
from ledgerlens.sources import RawSources, write_table
from ledgerlens.streaming.feeds import (
    feeds_stream,
    received_name,
    received_sources,
    run_stream,
    store_batch,
)

STREAM_BUCKETS = 64


def _upsert(spark: SparkSession, rows: DataFrame, table: str, schema: str | None, partition: str) -> None:
    """Replace the partitions present in ``rows``; create the table at first."""
    name = received_name(spark, table, schema)
    if not spark.catalog.tableExists(name):
        write_table(rows, table, spark, schema, partition_by=[partition])
        return
    with dynamic_partition_overwrite(spark):
        rows.select(spark.table(name).columns).write.insertInto(name, overwrite=True)


def _bucketed(df: DataFrame, column: str = "account_id_hashed") -> DataFrame:
    return df.withColumn(BUCKET, account_bucket(F.col(column), STREAM_BUCKETS))


def _touched_buckets(batch: DataFrame) -> DataFrame:
    return _bucketed(batch).select(BUCKET).distinct()


def _received_in(received: DataFrame, touched: DataFrame) -> RawSources:
    rows = _bucketed(received).join(touched, BUCKET, "left_semi").drop(BUCKET)
    return received_sources(rows)


def _drop_emptied(spark: SparkSession, name: str, touched: DataFrame, rows: DataFrame) -> None:
    """Drop partitions of touched buckets that no longer hold any row.

    Both lists hold at most one entry per bucket, so they are collected.
    """
    wanted = {r[0] for r in touched.collect()}
    present = {r[0] for r in rows.select(BUCKET).distinct().collect()}
    for bucket in sorted(wanted - present):
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({BUCKET} = {bucket})")


def _result_table(spark, table, schema, columns) -> DataFrame:
    return spark.table(received_name(spark, table, schema)).select(columns)


def transactions_daily_totals(spark: SparkSession, location: str, schema: str | None = None,
                              prefix: str = "stream_tx_totals", files_per_batch: int | None = None) -> DataFrame:
    """Daily rows, transactions and distinct accounts of the transaction feed,
    revised for every date a batch touches (late rows included)."""
    received_table, result = f"{prefix}_received", prefix

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, received_table, schema)
        received = spark.table(received_name(spark, received_table, schema))
        staged_batch = stg_account_transactions(received_sources(batch).account_transactions)
        touched = staged_batch.where(F.col("transaction_date").isNotNull()).select("transaction_date").distinct()
        staged = stg_account_transactions(received_sources(received).account_transactions)
        rows = lifecycle.transactions_daily_totals(staged.join(touched, "transaction_date", "left_semi"))
        _upsert(spark, rows.select("row_count", "total_transactions", "accounts", "transaction_date"),
                result, schema, "transaction_date")

    run_stream(spark, feeds_stream(spark, location, ["account_transactions"], files_per_batch), prefix, handle, received_table, schema)
    return _result_table(spark, result, schema, ["transaction_date", "row_count", "total_transactions", "accounts"])


def account_open_status(spark: SparkSession, location: str, schema: str | None = None,
                        prefix: str = "stream_open_status", files_per_batch: int | None = None) -> DataFrame:
    """Latest closure and reopening and the open flag of every account seen in
    the closure or reopening feed."""
    received_table, result = f"{prefix}_received", prefix

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, received_table, schema)
        received = spark.table(received_name(spark, received_table, schema))
        sources = _received_in(received, _touched_buckets(batch))
        closed = stg_account_closed(sources.account_closed).groupBy("account_id").agg(
            F.max("closed_at").alias("last_closed_at"))
        reopened = stg_account_reopened(sources.account_reopened).groupBy("account_id").agg(
            F.max("reopened_at").alias("last_reopened_at"))
        status = (
            closed.join(reopened, "account_id", "full").where(F.col("account_id").isNotNull())
            .withColumn("is_open", marts.is_open(F.col("last_closed_at"), F.col("last_reopened_at")))
        )
        _upsert(spark, _bucketed(status, "account_id"), result, schema, BUCKET)

    run_stream(spark, feeds_stream(spark, location, ["account_closed", "account_reopened"], files_per_batch), prefix, handle, received_table, schema)
    return _result_table(spark, result, schema, ["account_id", "last_closed_at", "last_reopened_at", "is_open"])


def dim_accounts_upsert(spark: SparkSession, location: str, schema: str | None = None,
                        prefix: str = "stream_dim_accounts", files_per_batch: int | None = None, as_of: dt.date | None = None) -> DataFrame:
    """The account dimension kept current by bucket upserts as the four feeds
    arrive; events that precede their creation row count once it arrives."""
    received_table, result = f"{prefix}_received", prefix
    options = RunOptions(as_of=as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, received_table, schema)
        received = spark.table(received_name(spark, received_table, schema))
        dim = marts.dim_accounts(stage(_received_in(received, _touched_buckets(batch))), options)
        _upsert(spark, _bucketed(dim, "account_id"), result, schema, BUCKET)

    run_stream(spark, feeds_stream(spark, location, files_per_batch=files_per_batch), prefix, handle, received_table, schema)
    return _result_table(spark, result, schema, marts.DIM_ACCOUNTS_COLUMNS)


def snapshot_update(spark: SparkSession, location: str, as_of: dt.date, schema: str | None = None,
                    prefix: str = "stream_snapshot", files_per_batch: int | None = None) -> DataFrame:
    """The daily snapshot kept current as the four feeds arrive: every
    account a batch touches has all its days recomputed, so late rows revise
    their own day and, through the running sums, every later day."""
    received_table, result = f"{prefix}_received", prefix
    options = RunOptions(as_of=as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, received_table, schema)
        received = spark.table(received_name(spark, received_table, schema))
        touched = _touched_buckets(batch)
        spans = _bucketed(marts.snapshot_spans(stage(_received_in(received, touched)), options), "account_id")
        # Spans move to their bucket; their days are generated where they are written.
        rows = marts.each_day(spans.hint("rebalance", BUCKET)).select(*marts.SNAPSHOT_COLUMNS, BUCKET)
        # A bucket emptied of rows would not be overwritten; touched buckets
        # always keep rows, because creation rows are never retracted.
        with writing_unsorted(spark, STREAM_BUCKETS + 1):
            _upsert(spark, rows, result, schema, BUCKET)

    run_stream(spark, feeds_stream(spark, location, files_per_batch=files_per_batch), prefix, handle, received_table, schema)
    return _result_table(spark, result, schema, marts.SNAPSHOT_COLUMNS)


def quarantine_sink(spark: SparkSession, location: str, schema: str | None = None,
                    prefix: str = "stream_quarantine", files_per_batch: int | None = None) -> DataFrame:
    """Validate the four feeds as they arrive. The quarantine and the staged
    valid rows are recomputed for touched account buckets, so a row held as
    an unknown account is released once its creation row arrives."""
    received_table = f"{prefix}_received"

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, received_table, schema)
        received = spark.table(received_name(spark, received_table, schema))
        touched = _touched_buckets(batch)
        sources = _received_in(received, touched)
        quarantined, valid = audits.quarantine(sources)
        rows = _bucketed(quarantined)
        _upsert(spark, rows, prefix, schema, BUCKET)
        _drop_emptied(spark, received_name(spark, prefix, schema), touched, rows)
        staged = stage(RawSources(*valid.values()))
        for name, df in (("created", staged.created), ("closed", staged.closed),
                         ("reopened", staged.reopened), ("transactions", staged.transactions)):
            _upsert(spark, _bucketed(df, "account_id"), f"{prefix}_stg_account_{name}", schema, BUCKET)

    run_stream(spark, feeds_stream(spark, location, files_per_batch=files_per_batch), prefix, handle, received_table, schema)
    return _result_table(spark, prefix, schema, ["source", "account_id_hashed", "raw_value", "reason"])
