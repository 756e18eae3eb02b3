"""Audits of the raw and staged logs: orphans, early events, how the
snapshot reconciles with the transaction feed, column profiles, repeated
rows and row-level validation with a quarantine."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.parsing import as_text, instant_from_text
from ledgerlens.plans.staging import Staged
from ledgerlens.sources import RawSources

RETAIL_TYPES = ("uk_retail", "uk_retail_pot", "uk_retail_joint")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _event_days(staged: Staged) -> list[tuple[str, DataFrame]]:
    """Each event log as (source, rows of account_id and event day)."""
    return [
        ("closed", staged.closed.select("account_id", F.to_date("closed_at").alias("day"),
                                        F.col("closed_at").alias("at"))),
        ("reopened", staged.reopened.select("account_id", F.to_date("reopened_at").alias("day"),
                                            F.col("reopened_at").alias("at"))),
        ("transactions", staged.transactions.select("account_id", F.col("transaction_date").alias("day"),
                                                    F.lit(None).cast("timestamp").alias("at"))),
    ]


def orphan_events(staged: Staged) -> DataFrame:
    """Per source and unknown account id: rows and first and last event day.

    Each log is aggregated per id first (map-side partial), so a hot id is
    collapsed before the anti-join against the creation log.
    """
    known = staged.created.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    per_source = [
        rows.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n_records"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .select(F.lit(source).alias("source"), "account_id", "n_records", "first_day", "last_day")
        for source, rows in _event_days(staged)
    ]
    return _union_all(per_source).join(known, "account_id", "left_anti").select(
        "source", "account_id", "n_records", "first_day", "last_day")


def events_before_creation(staged: Staged) -> DataFrame:
    """Per source and account: events dated before the account's earliest
    creation (instants for closures and reopenings, UTC days for counts)."""
    created = staged.created.where(F.col("account_id").isNotNull() & F.col("created_at").isNotNull()).groupBy(
        "account_id").agg(F.min("created_at").alias("created"))
    frames = []
    for source, rows in _event_days(staged):
        if source == "transactions":
            compact = rows.where(F.col("day").isNotNull()).groupBy("account_id", "day").agg(
                F.count(F.lit(1)).alias("n"))
            early = compact.join(created, "account_id").where(F.col("day") < F.to_date("created"))
        else:
            compact = rows.where(F.col("at").isNotNull()).groupBy("account_id", "day", "at").agg(
                F.count(F.lit(1)).alias("n"))
            early = compact.join(created, "account_id").where(F.col("at") < F.col("created"))
        frames.append(
            early.groupBy("account_id").agg(F.sum("n").alias("n_records"), F.min("day").alias("earliest_day"))
            .select(F.lit(source).alias("source"), "account_id", "n_records", "earliest_day"))
    return _union_all(frames)


def snapshot_transaction_reconciliation(staged: Staged, as_of: dt.date) -> DataFrame:
    """Rows and transactions of the feed per reason they are kept out of
    (or counted in) the daily snapshot."""
    created = staged.created.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min("created_at").alias("created"))
    compact = staged.transactions.groupBy("account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("number_of_transactions").alias("transactions"))
    known, null_ids = compact.where(F.col("account_id").isNotNull()), compact.where(F.col("account_id").isNull())
    joined = known.join(created.withColumn("known", F.lit(True)), "account_id", "left").unionByName(
        null_ids, allowMissingColumns=True)
    reason = (
        F.when(F.col("account_id").isNull(), F.lit("null_account"))
        .when(F.col("transaction_date").isNull(), F.lit("null_date"))
        .when(F.col("known").isNull(), F.lit("unknown_account"))
        .when(F.col("created").isNull(), F.lit("no_creation_time"))
        .when(F.col("transaction_date") < F.to_date("created"), F.lit("before_creation"))
        .when(F.col("transaction_date") >= F.lit(as_of), F.lit("on_or_after_as_of"))
        .otherwise(F.lit("counted"))
    )
    return joined.groupBy(reason.alias("reason")).agg(
        F.sum("rows").alias("row_count"), F.sum("transactions").alias("transactions"))


def source_profile(raw: RawSources) -> DataFrame:
    """Per raw table and column: rows, NULLs and distinct non-NULL values."""
    frames = []
    for table, df in raw.as_dict().items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, name in enumerate(df.columns):
            aggs += [F.count(F.col(name)).alias(f"__filled_{i}"), F.count_distinct(F.col(name)).alias(f"__distinct_{i}")]
        stats = df.agg(*aggs)
        entries = F.array(*[
            F.struct(F.lit(name).alias("column_name"), (F.col("__rows") - F.col(f"__filled_{i}")).alias("null_count"),
                     F.col(f"__distinct_{i}").alias("distinct_count"))
            for i, name in enumerate(df.columns)
        ])
        frames.append(stats.select(F.lit(table).alias("table_name"), F.col("__rows").alias("row_count"),
                                   F.explode(entries).alias("c")).select(
            "table_name", "c.column_name", "row_count", "c.null_count", "c.distinct_count"))
    return _union_all(frames)


# Key columns whose repeats are counted per table; None means the whole row.
DUPLICATE_KEYS = {
    "account_created": ["account_id_hashed"],
    "account_closed": None,
    "account_reopened": None,
    "account_transactions": ["date", "account_id_hashed"],
}


def duplicate_row_summary(raw: RawSources) -> DataFrame:
    """Per raw table: rows, repeated row values, surplus copies and repeated keys."""
    frames = []
    for table, df in raw.as_dict().items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
            F.sum("n").alias("total_rows"),
            F.count(F.when(F.col("n") > 1, F.lit(1))).alias("duplicate_groups"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).alias("surplus_rows"),
        )
        key = DUPLICATE_KEYS[table] or df.columns
        repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(
            F.count(F.when(F.col("n") > 1, F.lit(1))).alias("repeated_keys"))
        # Both sides are single-row aggregates; stack them and fold to one row.
        combined = copies.unionByName(repeated, allowMissingColumns=True).agg(
            *[F.max(c).alias(c) for c in ("total_rows", "duplicate_groups", "surplus_rows", "repeated_keys")])
        frames.append(combined.select(
            F.lit(table).alias("table_name"), F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
            "duplicate_groups", F.col("surplus_rows").cast("long").alias("surplus_rows"), "repeated_keys"))
    return _union_all(frames)


# ----------------------------------------------------------------- quarantine


@dataclass(frozen=True)
class Rule:
    reason: str
    failed: Column
    raw_value: Column


def _time_rules(df: DataFrame, name: str) -> list[Rule]:
    """NULL times, and (for text columns) text that is not a real instant."""
    rules = [Rule("null_time", F.col(name).isNull(), F.lit(None).cast("string"))]
    if isinstance(df.schema[name].dataType, T.StringType):
        text = F.col(name)
        rules.append(Rule("bad_time", text.isNotNull() & instant_from_text(text).isNull(), text))
    return rules


def _id_rule(df: DataFrame) -> Rule:
    return Rule("null_account_id", F.col("account_id_hashed").isNull(), F.lit(None).cast("string"))


def _source_rules(raw: RawSources) -> dict[str, list[Rule]]:
    created, closed, reopened, tx = (raw.account_created, raw.account_closed, raw.account_reopened,
                                     raw.account_transactions)
    account_type = as_text(created, "account_type")
    return {
        "account_created": [
            _id_rule(created),
            *_time_rules(created, "created_ts"),
            Rule("bad_account_type", account_type.isNotNull() & ~account_type.isin(*RETAIL_TYPES), account_type),
        ],
        "account_closed": [_id_rule(closed), *_time_rules(closed, "closed_ts")],
        "account_reopened": [_id_rule(reopened), *_time_rules(reopened, "reopened_ts")],
        "account_transactions": [
            _id_rule(tx),
            Rule("null_date", F.col("date").isNull(), F.lit(None).cast("string")),
            Rule("null_count", F.col("transactions_num").isNull(), F.lit(None).cast("string")),
        ],
    }


REFERENCING = ("account_closed", "account_reopened", "account_transactions")


def _flag_unknown(df: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Adds ``__unknown``: the row's non-NULL id is absent from the creation log."""
    flagged_known = known_ids.withColumn("__known", F.lit(True))
    ids = F.col("account_id_hashed")
    with_ids = df.where(ids.isNotNull()).join(flagged_known, "account_id_hashed", "left")
    return with_ids.unionByName(df.where(ids.isNull()), allowMissingColumns=True).withColumn(
        "__unknown", ids.isNotNull() & F.col("__known").isNull()).drop("__known")


def quarantine(raw: RawSources) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split raw rows into a quarantine (one row per row and failed rule,
    with the offending field as text) and the valid rows of each table."""
    known_ids = raw.account_created.where(F.col("account_id_hashed").isNotNull()).select(
        "account_id_hashed").distinct()
    rules = _source_rules(raw)
    quarantined, valid = [], {}
    for table, df in raw.as_dict().items():
        table_rules = list(rules[table])
        if table in REFERENCING:
            df = _flag_unknown(df, known_ids)
            table_rules.append(Rule("unknown_account", F.col("__unknown"), as_text(df, "account_id_hashed")))
        failures = F.filter(
            F.array(*[F.when(r.failed, F.struct(F.lit(r.reason).alias("reason"), r.raw_value.alias("raw_value")))
                      for r in table_rules]),
            lambda x: x.isNotNull(),
        )
        judged = df.withColumn("__failures", failures)
        quarantined.append(
            judged.where(F.size("__failures") > 0)
            .select(F.lit(table).alias("source"), as_text(df, "account_id_hashed").alias("account_id_hashed"),
                    F.explode("__failures").alias("f"))
            .select("source", "account_id_hashed", "f.raw_value", "f.reason"))
        valid[table] = judged.where(F.size("__failures") == 0).drop("__failures", "__unknown")
    return _union_all(quarantined), valid
