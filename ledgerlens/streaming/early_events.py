"""Streaming audit of events dated before their account's creation.

The state holds each account's earliest creation time so far, and those events
that are early by it or whose account is still unknown. Creation times only move
back as rows arrive, so an event that is not early now never will be and is let
go. Findings are withdrawn when an earlier creation row turns up. A micro-batch
writes only the accounts that it changes, and its state and findings appear
together with its number, so a batch that is repeated after a stop counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import instant_from_text
from ledgerlens.plans.staging import stg_account_created, stg_account_reopened, stg_account_transactions
from ledgerlens.session import configure, scratch_path
from ledgerlens.sources import RawSources
from ledgerlens.sources.versions import Draft, PublishedModels
from ledgerlens.streaming.feeds import feeds_stream, received_sources

#: After so many batches the state is written whole, which keeps reading it fast.
COMPLETE_EVERY = 50

_EVENT = ("source", "account_id", "spelled", "at")


def _counted(events: DataFrame) -> DataFrame:
    """Equal events with their number; a closure spelled alike counts once."""
    number = F.when(F.col("source") == "closed", F.lit(1)).otherwise(F.sum("n"))
    return events.groupBy(*_EVENT).agg(number.cast("long").alias("n"))


def _events(raw: RawSources) -> DataFrame:
    """``source, account_id, spelled, at, n`` of events with an account and a time."""
    closed = raw.account_closed.select(
        F.lit("closed").alias("source"), F.col("account_id_hashed").alias("account_id"),
        F.col("closed_ts").alias("spelled"), instant_from_text(F.col("closed_ts")).alias("at"))
    others = [("reopened", stg_account_reopened(raw.account_reopened), "reopened_at"),
              ("transactions", stg_account_transactions(raw.account_transactions), "transaction_date")]
    for source, rows, time in others:
        closed = closed.unionByName(rows.select(
            F.lit(source).alias("source"), "account_id", F.lit(None).cast("string").alias("spelled"), F.col(time).cast("timestamp").alias("at")))
    return _counted(closed.where("account_id is not null and at is not null").withColumn("n", F.lit(1)))


def _may_be_early() -> Column:
    """By the full time, but by the day for transactions; true for unknown accounts."""
    start = F.when(F.col("source") == "transactions", F.date_trunc("day", "created")).otherwise(F.col("created"))
    return F.col("created").isNull() | (F.col("at") < start)


def update(models: PublishedModels, raw: RawSources, complete: bool) -> int:
    """Take a batch of raw rows into the stored state and findings."""
    spark, draft = models.spark, models.new_version(complete=complete)
    first = not spark.catalog.tableExists(models.name("early_events"))

    def stored(name: str, schema: str) -> DataFrame:
        return spark.createDataFrame([], schema) if first else spark.table(models.name(name))

    creations = stored("creations", "account_id string, created timestamp")
    pending = stored("pending_events", "source string, account_id string, spelled string, at timestamp, n long")
    arrived = stg_account_created(raw.account_created).where("account_id is not null and created_at is not null").groupBy(
        "account_id").agg(F.min("created_at").alias("arrived"))
    earlier = draft.write("changed_creations", arrived.join(creations, "account_id", "left").where(
        "created is null or arrived < created").select("account_id", F.col("arrived").alias("created")))
    known = _replaced(creations, earlier, earlier)
    candidates = draft.write("arrived_events", _events(raw).join(known, "account_id", "left").where(_may_be_early()).drop("created"))

    touched = earlier.select("account_id").union(candidates.select("account_id")).distinct()
    events = _counted(pending.join(touched, "account_id", "left_semi").select(*_EVENT, "n").unionByName(candidates))
    early = draft.write("changed_events", events.join(known, "account_id", "left").where(_may_be_early()))
    findings = early.where("created is not null").groupBy("source", "account_id").agg(
        F.sum("n").alias("n_records"), F.to_date(F.min("at")).alias("earliest_day"))

    _store(draft, "creations", creations, earlier, earlier)
    _store(draft, "pending_events", pending, early.drop("created").select("source", "account_id", "spelled", "at", "n"), touched)
    _store(draft, "early_events", stored("early_events", "source string, account_id string, n_records long, earliest_day date"), findings, touched)
    return draft.publish()


def _replaced(stored: DataFrame, rows: DataFrame, accounts: DataFrame) -> DataFrame:
    return stored.join(accounts.select("account_id"), "account_id", "left_anti").select(*stored.columns).unionByName(rows)


def _store(draft: Draft, name: str, stored: DataFrame, rows: DataFrame, accounts: DataFrame) -> None:
    if draft.complete:
        draft.write(name, _replaced(stored, rows, accounts), "account_id")
    else:
        draft.write(name, rows, "account_id", accounts.select(F.col("account_id").alias("id"), F.lit(None).cast("date").alias("from_day")))


def early_events(spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """``source, account_id, n_records, earliest_day`` once all available input is
    processed. ``schema`` belongs to this stream and to ``location``."""
    configure(spark)
    models = PublishedModels(spark, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if models.last_version() <= batch_id:
            batch.persist()
            update(models, received_sources(batch), complete=batch_id % COMPLETE_EVERY == 0)
            batch.unpersist()

    query = (feeds_stream(spark, location, files_per_batch=files_per_batch).writeStream.foreachBatch(handle)
             .option("checkpointLocation", scratch_path(spark, os.path.join("streams", models.folder_name)))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.table(models.name("early_events"))
