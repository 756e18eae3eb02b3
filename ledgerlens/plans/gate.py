"""The gate before the stored raw rows: a delivery comes in only if it brings no new
failures of the data checks on the staging models.

Stored rows are kept in parts, such that rows which a check compares are always in one
part: creation rows by a hash of the account id, all others by the month of their
event. What fails is stored for each part. So a delivery is checked by reading the
parts that it adds to; for the rest, the stored failures stand.

An accepted delivery joins the stored rows, a refused one is set aside whole. Either
is published as one version, so that a run that stops changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import as_date, as_instant, as_text
from ledgerlens.operators import checks
from ledgerlens.plans import quality
from ledgerlens.plans.staging import STAGING_VIEWS, stage
from ledgerlens.sources import RawSources
from ledgerlens.sources.versions import Draft, PublishedModels

CREATION_PARTS = 64
STAGING_CHECKS = [check for check in quality.CHECKS if check.model in STAGING_VIEWS.values()]

_PART, _CHECK = "check_part", ["model", "check_name", "column_names"]


def _by_account(account_id: Column) -> Column:
    return F.concat(F.lit("accounts-"), F.pmod(F.xxhash64(account_id), F.lit(CREATION_PARTS)))


def _by_month(time: Column) -> Column:
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("no time"))


def _in_parts(delivery: RawSources) -> RawSources:
    created, closed, reopened, transactions = delivery.as_dict().values()
    return RawSources(
        created.withColumn(_PART, _by_account(as_text(created, "account_id_hashed"))),
        closed.withColumn(_PART, _by_month(as_instant(closed, "closed_ts"))),
        reopened.withColumn(_PART, _by_month(as_instant(reopened, "reopened_ts"))),
        transactions.withColumn(_PART, _by_month(as_date(transactions, "date"))))


def _failing_values(raw: RawSources) -> DataFrame:
    """``place, model, check_name, column_names, offending_value, n_records``: what fails
    in each part. ``place`` names the model and part."""
    staged = stage(raw)
    models = {
        "stg_account_created": staged.created.withColumn(_PART, _by_account(F.col("account_id"))),
        "stg_account_closed": staged.closed.withColumn(_PART, _by_month(F.col("closed_at"))),
        "stg_account_reopened": staged.reopened.withColumn(_PART, _by_month(F.col("reopened_at"))),
        "stg_account_transactions": staged.transactions.withColumn(_PART, _by_month(F.col("transaction_date"))),
    }
    found = [check.offending(models[check.model], _PART).select(
        _place(check.model), *(F.lit(text).alias(name) for name, text in zip(_CHECK, (check.model, check.check_name, check.column_names))),
        checks.OFFENDING, checks.N_RECORDS) for check in STAGING_CHECKS]
    return reduce(DataFrame.unionByName, found)


def _place(model: str) -> Column:
    return F.concat(F.lit(f"{model} "), F.col(_PART)).alias("place")


def _failures(found: DataFrame, name: str) -> DataFrame:
    """Failures per check: NULL rows, or distinct values that fail."""
    counted = F.when(F.col("check_name") == "not_null", F.sum(checks.N_RECORDS)).otherwise(F.count_distinct(checks.OFFENDING))
    return found.groupBy(*_CHECK).agg(counted.alias(name))


def _keep(draft: Draft, prefix: str, parted: RawSources) -> None:
    for name, rows in parted.as_dict().items():
        # Few files for each part, and several tasks for a large one.
        draft.add(f"{prefix}_{name}", rows.hint("rebalance", _PART), partition_by=_PART)


def start(rows: RawSources, models: PublishedModels, as_of: dt.date | None = None) -> int:
    """Store first rows as they are, with what fails among them. Returns the version."""
    draft = models.new_version(as_of)
    _keep(draft, "stored", _in_parts(rows))
    draft.write("failing_values", _failing_values(rows), key="place")
    return draft.publish()


def admit(delivery: RawSources, models: PublishedModels, as_of: dt.date | None = None) -> DataFrame:
    """Check a delivery against all stored rows, and store it or set it aside.

    Returns one row per check of the staging models: its failures before and after,
    how many are new, and whether it accepts the delivery. All of them must.
    """
    spark, parted = models.spark, _in_parts(delivery)
    touched, together = [], []
    for (name, rows), model in zip(parted.as_dict().items(), STAGING_VIEWS.values()):
        # Months, or at most CREATION_PARTS hashes.
        parts = [row[0] for row in rows.select(_PART).distinct().collect()]
        touched += [(f"{model} {part}",) for part in parts]
        stored = spark.table(models.name(f"stored_{name}")).where(F.col(_PART).isin(parts))
        together.append(stored.unionByName(rows))

    draft = models.new_version(as_of, complete=False)
    places = spark.createDataFrame(touched, "place string")
    before = spark.table(models.name("failing_values"))
    checked = draft.write("checked_values", _failing_values(RawSources(*together)))
    after = before.join(places, "place", "left_anti").unionByName(checked)

    every = spark.createDataFrame([(c.model, c.check_name, c.column_names) for c in STAGING_CHECKS], ", ".join(f"{c} string" for c in _CHECK))
    counts = every.join(_failures(before, "failures_before"), _CHECK, "left").join(_failures(after, "failures_after"), _CHECK, "left").na.fill(0)
    new = F.col("failures_after") - F.col("failures_before")
    verdict = draft.write("delivery_checks", counts.withColumns({"new_failures": new, "accepted": new == 0}).coalesce(1))

    if verdict.where("not accepted").isEmpty():
        _keep(draft, "stored", parted)
        draft.write("failing_values", checked, "place", places.select(F.col("place").alias("id"), F.lit(None).cast("date").alias("from_day")))
    else:
        _keep(draft, "refused", parted)
    draft.publish()
    return verdict
