"""Staging models: typed, renamed copies of the four raw tables.

Each keeps every raw row (closures drop exact repeats of id and raw time
text). Raw columns are read by name and may arrive typed or as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from ledgerlens.functions import as_date, as_instant, as_long, as_text, default_if_null, surrogate_key
from ledgerlens.operators import deduplicate
from ledgerlens.sources import RawSources, publish_view

UNASSIGNED = "unassigned"
_RAW_TIME = "__raw_time_text"


def stg_account_created(raw: DataFrame) -> DataFrame:
    """Creation log: ids as text, a NULL account type becomes 'unassigned',
    created_at as a UTC instant (unreadable times become NULL)."""
    return raw.select(
        as_text(raw, "account_id_hashed").alias("account_id"),
        as_text(raw, "user_id_hashed").alias("user_id"),
        default_if_null(as_text(raw, "account_type"), UNASSIGNED).alias("account_type"),
        as_instant(raw, "created_ts").alias("created_at"),
    )


def _event_log(raw: DataFrame, raw_time: str, name: str, dedupe: bool) -> DataFrame:
    staged = raw.select(
        as_text(raw, "account_id_hashed").alias("account_id"),
        as_text(raw, raw_time).alias(_RAW_TIME),
        as_instant(raw, raw_time).alias(name),
    )
    if dedupe:
        # Repeats are judged on the raw text, so two spellings of one instant
        # both stay (with equal parsed times).
        staged = deduplicate(staged, ["account_id", _RAW_TIME])
    return staged.drop(_RAW_TIME)


def stg_account_closed(raw: DataFrame) -> DataFrame:
    """Closure log, one row per distinct (account id, raw closure text)."""
    return _event_log(raw, "closed_ts", "closed_at", dedupe=True)


def stg_account_reopened(raw: DataFrame, dedupe: bool = False) -> DataFrame:
    """Reopening log; repeats stay unless ``dedupe`` removes them like closures."""
    return _event_log(raw, "reopened_ts", "reopened_at", dedupe=dedupe)


def stg_account_reopened_deduplicated(raw: DataFrame) -> DataFrame:
    """Reopening log deduplicated on (account id, raw reopening text)."""
    return stg_account_reopened(raw, dedupe=True)


def stg_account_transactions(raw: DataFrame) -> DataFrame:
    """Daily counts with a hashed row key of the raw date text and raw account id."""
    return raw.select(
        surrogate_key(as_text(raw, "date"), as_text(raw, "account_id_hashed")).alias("account_transaction_id"),
        as_text(raw, "account_id_hashed").alias("account_id"),
        as_long(raw, "transactions_num").alias("number_of_transactions"),
        as_date(raw, "date").alias("transaction_date"),
    )


@dataclass(frozen=True)
class Staged:
    """The four staging models."""

    created: DataFrame
    closed: DataFrame
    reopened: DataFrame
    transactions: DataFrame


STAGING_VIEWS = {
    "created": "stg_account_created",
    "closed": "stg_account_closed",
    "reopened": "stg_account_reopened",
    "transactions": "stg_account_transactions",
}


def stage(raw: RawSources, dedupe_reopened: bool = False) -> Staged:
    """Build the four staging models from the raw tables."""
    return Staged(
        created=stg_account_created(raw.account_created),
        closed=stg_account_closed(raw.account_closed),
        reopened=stg_account_reopened(raw.account_reopened, dedupe=dedupe_reopened),
        transactions=stg_account_transactions(raw.account_transactions),
    )


def publish_staging(staged: Staged) -> Staged:
    """Publish the staging models as session views under their names."""
    for attr, alias in STAGING_VIEWS.items():
        publish_view(getattr(staged, attr), alias)
    return staged
