"""Jobs: each takes a Spark session and the location of the four raw tables
and returns one result as a DataFrame.

A location is a folder of ``<table>.parquet`` files or ``catalog:<database>``.
Jobs that depend on a run date use ``as_of`` (default: the bundled reporting
date, 2025-01-01, so the snapshot ends on 2024-12-31).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.options import REPORTING_AS_OF, RunOptions
from ledgerlens.plans import (
    accounts,
    activity,
    audits,
    incremental,
    intervals,
    learning,
    lifecycle,
    marts,
    pipeline,
    quality,
    reach,
    repaired,
    retention,
    staging,
    transitions,
)
from ledgerlens.plans.models import ModelSet
from ledgerlens.session import scratch_path, writing_unsorted
from ledgerlens.sources import location_tag, publish_view, read_sources, read_table, write_table
from ledgerlens.sources.versions import PublishedModels
from ledgerlens.streaming import jobs as stream_jobs
from ledgerlens.streaming.early_events import early_events


def _models(spark: SparkSession, location: str, as_of: dt.date = REPORTING_AS_OF, **options) -> ModelSet:
    return ModelSet.load(spark, location, RunOptions(as_of=as_of, **options))


def _intervals(spark: SparkSession, location: str) -> DataFrame:
    models = _models(spark, location)
    return intervals.snapshot_intervals(models.staged, models.options)


# ------------------------------------------------------------------ staging


def stg_account_created(spark: SparkSession, location: str) -> DataFrame:
    """Typed creation log, published as the view stg_account_created."""
    raw = read_sources(spark, location)
    return publish_view(staging.stg_account_created(raw.account_created), "stg_account_created")


def stg_account_closed(spark: SparkSession, location: str) -> DataFrame:
    """Typed closure log without repeats, published as stg_account_closed."""
    raw = read_sources(spark, location)
    return publish_view(staging.stg_account_closed(raw.account_closed), "stg_account_closed")


def stg_account_reopened(spark: SparkSession, location: str) -> DataFrame:
    """Typed reopening log, repeats kept, published as stg_account_reopened."""
    raw = read_sources(spark, location)
    return publish_view(staging.stg_account_reopened(raw.account_reopened), "stg_account_reopened")


def stg_account_reopened_deduplicated(spark: SparkSession, location: str) -> DataFrame:
    """Reopening log deduplicated on account id and raw time text."""
    raw = read_sources(spark, location)
    return staging.stg_account_reopened_deduplicated(raw.account_reopened)


def stg_account_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Typed daily counts with a row key, published as stg_account_transactions."""
    raw = read_sources(spark, location)
    return publish_view(staging.stg_account_transactions(raw.account_transactions), "stg_account_transactions")


# -------------------------------------------------------------------- marts


def dim_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Account dimension with the reported (repeat-factor) totals, as a table."""
    return spark.table(write_table(_models(spark, location).dim_accounts, "dim_accounts", spark))


def dim_accounts_true_totals(spark: SparkSession, location: str) -> DataFrame:
    """Account dimension with plain transaction sums."""
    return _models(spark, location, fan_out=False).dim_accounts


def fct_accounts_snapshot_day(spark: SparkSession, location: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Daily account snapshot through the day before ``as_of``, as a table."""
    return spark.table(write_table(_models(spark, location, as_of).snapshot, "fct_accounts_snapshot_day", spark))


def snapshot_true_totals(spark: SparkSession, location: str) -> DataFrame:
    """Daily snapshot with plain daily, running and eight-day sums."""
    return _models(spark, location, fan_out=False).snapshot


def snapshot_seven_day_window(spark: SparkSession, location: str) -> DataFrame:
    """Daily snapshot whose rolling count and activity cover seven days."""
    return _models(spark, location, preceding_days=6).snapshot


def snapshot_through_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Daily snapshot whose calendar includes the as_of day itself."""
    return _models(spark, location, include_as_of=True).snapshot


def snapshot_partitioned_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Daily snapshot as a table partitioned by month, for reports on single
    days or months."""
    spans = marts.in_months(_models(spark, location).snapshot_spans)
    # Rebalancing gives each month few files, and large months several tasks. Spans move,
    # and their days are generated where they are written.
    snapshot = marts.each_day(spans.hint("rebalance", "month")).select(*marts.SNAPSHOT_COLUMNS, "month")
    with writing_unsorted(spark):
        return spark.table(write_table(snapshot, "fct_accounts_snapshot_month", spark, partition_by=["month"]))


def dim_users(spark: SparkSession, location: str) -> DataFrame:
    """User dimension from the creation log and the latest snapshot rows, as a table."""
    return spark.table(write_table(_models(spark, location).dim_users, "dim_users", spark))


def accounts_daily(spark: SparkSession, location: str) -> DataFrame:
    """Reporting table: the snapshot with account type and first creation time."""
    return spark.table(write_table(_models(spark, location).accounts_daily, "accounts_daily", spark))


def accounts_daily_from_models(spark: SparkSession, location: str) -> DataFrame:
    """The reporting table joined from the snapshot and both dimensions."""
    models = _models(spark, location)
    return marts.accounts_daily(models.snapshot, models.dim_accounts, models.dim_users)


def raw_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return read_table(spark, location, name)


# ------------------------------------------------------- build and checks


def _checked_models(models: ModelSet) -> dict[str, DataFrame]:
    """All models. The snapshot is stored in the checkpoint folder and read there
    by the models and checks that need it. The reporting table is built in a pass
    of its own, since joining stored account-days would shuffle all of them."""
    staged = models.staged
    path = scratch_path(models.spark, f"checked-snapshot-{uuid.uuid4().hex}")
    models.snapshot.write.parquet(path)
    snapshot = models.spark.read.parquet(path)
    return {
        "stg_account_created": staged.created,
        "stg_account_closed": staged.closed,
        "stg_account_reopened": staged.reopened,
        "stg_account_transactions": staged.transactions,
        "dim_accounts": models.dim_accounts,
        "dim_users": marts.dim_users(staged, snapshot),
        "fct_accounts_snapshot_day": snapshot,
        "accounts_daily": models.accounts_daily,
    }


def run_data_checks(spark: SparkSession, location: str) -> DataFrame:
    """The twenty declared checks on freshly built models: failures per check."""
    return quality.run_checks(_checked_models(_models(spark, location)))


def check_offending_values(spark: SparkSession, location: str) -> DataFrame:
    """Offending values or tuples, with row counts, of every failing check."""
    return quality.offending_values(_checked_models(_models(spark, location)))


def build_all_models(spark: SparkSession, location: str, schema: str | None = None) -> DataFrame:
    """Rebuild and publish all models, run the checks, report model sizes."""
    return pipeline.build_all_models(spark, location, schema, RunOptions(as_of=REPORTING_AS_OF))


# ------------------------------------------------------------------ reports

LAST_DAY = REPORTING_AS_OF - dt.timedelta(days=1)
STATUS_DAY = dt.date(2024, 6, 30)
STATUS_INSTANT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def daily_active_users_7d(spark: SparkSession, location: str) -> DataFrame:
    """Per day: users and accounts active in the eight-day window, open users."""
    return activity.daily_active_users_7d(_models(spark, location).accounts_daily)


def approx_daily_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Per day: sketch estimate of users with an active account."""
    return activity.approx_daily_active_users(_models(spark, location).accounts_daily)


def daily_account_status_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per day and account type: accounts, open, active, transactions."""
    return activity.daily_account_status_counts(_models(spark, location).accounts_daily)


def active_users_by_period(spark: SparkSession, location: str) -> DataFrame:
    """Weekly and monthly transacting users and accounts."""
    return activity.active_users_by_period(_models(spark, location).accounts_daily)


def dau_mau_ratio(spark: SparkSession, location: str) -> DataFrame:
    """Daily over trailing-30-day transacting users."""
    return activity.dau_mau_ratio(_models(spark, location).accounts_daily)


def user_growth_accounting(spark: SparkSession, location: str) -> DataFrame:
    """Per month: new, retained, returned and lapsed transacting users."""
    return activity.user_growth_accounting(_models(spark, location).accounts_daily)


def account_survival_curve(spark: SparkSession, location: str) -> DataFrame:
    """Per account type and age: the share of accounts not closed by then."""
    return activity.account_survival_curve(_models(spark, location).accounts_daily, LAST_DAY)


def unusual_account_activity(spark: SparkSession, location: str) -> DataFrame:
    """Account-days far from the account's usual number of transactions."""
    return activity.unusual_account_activity(_models(spark, location, fan_out=False).snapshot)


def user_status_on_day(spark: SparkSession, location: str, day: dt.date = STATUS_DAY) -> DataFrame:
    """Per user on one past day: accounts, open and active accounts."""
    return activity.user_status_on_day(intervals.on_day(_intervals(spark, location), day), day)


def user_daily_status(spark: SparkSession, location: str) -> DataFrame:
    """Per user and day: accounts, open, active, transactions."""
    models = _models(spark, location)
    partitions, _ = marts.snapshot_partitions(marts.creation_groups(models.staged), models.options)
    return activity.user_daily_status(activity.days_by_user(models.snapshot_spans, partitions), "month")


def month_end_account_status(spark: SparkSession, location: str) -> DataFrame:
    """Snapshot rows on each month's last day."""
    return activity.month_end_account_status(intervals.on_month_ends(_intervals(spark, location)))


def account_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Runs of consecutive open or closed days per account."""
    models = _models(spark, location)
    return intervals.account_status_history(models.staged, models.options)


def account_activity_streaks(spark: SparkSession, location: str) -> DataFrame:
    """Longest run of consecutive transacting days per account."""
    return activity.account_activity_streaks(_models(spark, location).snapshot)


def reactivated_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Accounts transacting again after 30 or more quiet days."""
    return activity.reactivated_accounts(_models(spark, location).snapshot)


def time_to_first_transaction(spark: SparkSession, location: str) -> DataFrame:
    """Days from an account's first snapshot day to its first transaction."""
    return activity.time_to_first_transaction(_models(spark, location).snapshot)


def closed_yet_active_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Accounts closed yet active on the last snapshot day."""
    return activity.closed_yet_active_accounts(intervals.on_day(_intervals(spark, location), LAST_DAY), LAST_DAY)


def dormant_open_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Open accounts without a transaction row for over 90 days, or ever."""
    return activity.dormant_open_accounts(intervals.on_final_days(_intervals(spark, location)), LAST_DAY)


def cohort_retention_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Monthly transacting share of each creation-month cohort."""
    return activity.cohort_retention_monthly(_models(spark, location).snapshot, LAST_DAY)


def weekly_closure_rate(spark: SparkSession, location: str) -> DataFrame:
    """Share of accounts open on a Monday that are closed at the week's end."""
    return activity.weekly_closure_rate(_models(spark, location).snapshot, LAST_DAY)


def account_state_transition_rates(spark: SparkSession, location: str) -> DataFrame:
    """Day-to-day transitions between closed, idle and active."""
    return transitions.transition_rates(_models(spark, location).snapshot_spans)


def account_state_stationary_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Long-run share of account-days per state."""
    return transitions.stationary_distribution(spark, account_state_transition_rates(spark, location))


def churned_users(spark: SparkSession, location: str) -> DataFrame:
    """Users whose accounts are all closed."""
    return accounts.churned_users(_models(spark, location).dim_accounts)


def fan_out_inflation_audit(spark: SparkSession, location: str) -> DataFrame:
    """Accounts whose reported total is inflated by the repeat factors."""
    return accounts.fan_out_inflation_audit(_models(spark, location).staged)


def account_type_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per account type: accounts, open, transacting, total and mean totals."""
    return accounts.account_type_summary(_models(spark, location, fan_out=False).dim_accounts)


def account_type_summary_reported(spark: SparkSession, location: str) -> DataFrame:
    """Per account type: the summary over reported totals and their inflation."""
    return accounts.account_type_summary_reported(_models(spark, location).staged)


def approx_transaction_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Per account type: approximate quantiles of plain lifetime totals."""
    return accounts.approx_transaction_quantiles(_models(spark, location, fan_out=False).dim_accounts)


def dim_vs_snapshot_status_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Accounts whose dimension and latest snapshot open flags disagree."""
    models = _models(spark, location)
    return accounts.dim_vs_snapshot_status_mismatch(models.dim_accounts, models.snapshot)


def new_accounts_per_day(spark: SparkSession, location: str) -> DataFrame:
    """Accounts opened per UTC day and type."""
    return lifecycle.new_accounts_per_day(_models(spark, location).staged.created)


def lifecycle_events_per_day(spark: SparkSession, location: str) -> DataFrame:
    """Per UTC day: accounts created, closures and reopenings."""
    return lifecycle.lifecycle_events_per_day(_models(spark, location).staged)


def new_users_per_week(spark: SparkSession, location: str) -> DataFrame:
    """Users per week of first creation and the accounts they opened."""
    return lifecycle.new_users_per_week(_models(spark, location).staged.created)


def user_account_type_mix(spark: SparkSession, location: str) -> DataFrame:
    """Per user: accounts per type."""
    return lifecycle.user_account_type_mix(_models(spark, location).staged.created)


def user_activity_span(spark: SparkSession, location: str) -> DataFrame:
    """Per user: first and last transaction day and active days."""
    return lifecycle.user_activity_span(_models(spark, location).staged)


def transactions_daily_totals(spark: SparkSession, location: str) -> DataFrame:
    """Per transaction date: rows, transactions and distinct accounts."""
    return lifecycle.transactions_daily_totals(_models(spark, location).staged.transactions)


def approx_monthly_transacting_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Per month: sketch estimate of distinct transacting accounts."""
    return lifecycle.approx_monthly_transacting_accounts(_models(spark, location).staged.transactions)


def top_accounts_by_transactions(spark: SparkSession, location: str) -> DataFrame:
    """The hundred known accounts with the most transactions."""
    return lifecycle.top_accounts_by_transactions(_models(spark, location).staged)


def account_status_at_instant(spark: SparkSession, location: str,
                              instant: dt.datetime = STATUS_INSTANT) -> DataFrame:
    """Status of every account at one instant."""
    return lifecycle.account_status_at_instant(_models(spark, location).staged, instant)


def reopen_latency(spark: SparkSession, location: str) -> DataFrame:
    """Each reopening with the closure it undoes and the seconds between."""
    return lifecycle.reopen_latency(_models(spark, location).staged)


def orphan_events(spark: SparkSession, location: str) -> DataFrame:
    """Event ids missing from the creation log."""
    return audits.orphan_events(_models(spark, location).staged)


def events_before_creation(spark: SparkSession, location: str) -> DataFrame:
    """Events dated before their account's creation."""
    return audits.events_before_creation(_models(spark, location).staged)


def snapshot_transaction_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Feed rows and transactions per reason they miss the snapshot."""
    return audits.snapshot_transaction_reconciliation(_models(spark, location).staged, REPORTING_AS_OF)


def source_profile(spark: SparkSession, location: str) -> DataFrame:
    """Rows, NULLs and distinct values of every raw column."""
    return audits.source_profile(read_sources(spark, location))


def duplicate_row_summary(spark: SparkSession, location: str) -> DataFrame:
    """Exact repeated rows and repeated keys per raw table."""
    return audits.duplicate_row_summary(read_sources(spark, location))


def quarantine_invalid_source_rows(spark: SparkSession, location: str, schema: str | None = None,
                                   publish: bool = True) -> DataFrame:
    """Raw rows breaking a staging rule, one row per row and reason.

    With ``publish``, the valid rows of each table go to ``<table>_valid``
    and the quarantine to ``quarantined_source_rows`` in ``schema``.
    """
    quarantined, valid = audits.quarantine(read_sources(spark, location))
    if publish:
        for table, df in valid.items():
            write_table(df, f"{table}_valid", spark, schema)
        return spark.table(write_table(quarantined, "quarantined_source_rows", spark, schema))
    return quarantined


def build_repaired_models(spark: SparkSession, location: str, schema: str = "repaired_accounts") -> DataFrame:
    """Repair the raw rows, build all models from them and publish these in
    ``schema`` if every data check passes; returns the reporting table."""
    models = PublishedModels(spark, schema)
    repaired.build(_models(spark, location).staged, RunOptions(as_of=REPORTING_AS_OF), models)
    return spark.table(models.name("accounts_daily"))


def reach_by_month_span(spark: SparkSession, location: str) -> DataFrame:
    """Estimated users transacting in every span of months, by account type. The
    monthly summaries that answer this are stored as monthly_user_summaries."""
    models = _models(spark, location)
    daily = marts.reporting_snapshot(repaired.repair(models.staged), models.options)
    return reach.reach_by_month_span(spark.table(write_table(reach.monthly_user_summaries(daily), "monthly_user_summaries", spark)))


MONTHLY_RUNS = (dt.date(2024, 11, 1), dt.date(2024, 12, 1), REPORTING_AS_OF)


def roll_back_models(spark: SparkSession, location: str, schema: str | None = None) -> DataFrame:
    """Publish the repaired models for three run dates, each as a version, withdraw
    the last one and return the version log. ``schema`` is a new one if not given."""
    models = PublishedModels(spark, schema or f"model_versions_{uuid.uuid4().hex}")
    staged = _models(spark, location).staged
    versions = [repaired.build(staged, RunOptions(as_of=as_of), models) for as_of in MONTHLY_RUNS]
    models.withdraw(versions[-1])
    return models.versions().where(F.col("model").isin(*repaired.MARTS))


RETENTION_START = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def purge_expired_users(spark: SparkSession, location: str, schema: str = "retained_accounts") -> DataFrame:
    """Erase users whose last account closed before the retention period from the
    raw tables and all models, written to ``schema``; rows erased per table."""
    return retention.purge(spark, read_sources(spark, location), RETENTION_START, schema, RunOptions(as_of=REPORTING_AS_OF))


# -------------------------------------------------------------- incremental

INCREMENTAL_FIRST_AS_OF = dt.date(2024, 12, 1)
UPSERT_CUTOFF = dt.date(2024, 7, 1)


def snapshot_incremental_append(spark: SparkSession, location: str, schema: str | None = None,
                                table: str | None = None) -> DataFrame:
    """Store the snapshot as of 2024-12-01, then append the days up to 2025-01-01.
    Each location has a table of its own if no name is given."""
    raw = read_sources(spark, location)
    table = table or f"fct_accounts_snapshot_day_{location_tag(location)}"
    incremental.append_snapshot(raw, table, RunOptions(as_of=INCREMENTAL_FIRST_AS_OF), schema)
    return incremental.append_snapshot(raw, table, RunOptions(as_of=REPORTING_AS_OF), schema)


def dim_accounts_upsert(spark: SparkSession, location: str, schema: str | None = None,
                        table: str = "dim_accounts_upserted") -> DataFrame:
    """Store the dimension of events before 2024-07-01, then merge the rest."""
    raw = read_sources(spark, location)
    first, second = incremental.split_by_event_day(raw, UPSERT_CUTOFF)
    options = RunOptions(as_of=REPORTING_AS_OF)
    incremental.store_dimension(first, table, options, schema)
    return incremental.merge_dimension(raw, second, table, options, schema)


# ---------------------------------------------------------------- streaming


def stream_transactions_daily_totals(spark: SparkSession, location: str) -> DataFrame:
    """Streaming daily totals of the transaction feed."""
    return stream_jobs.transactions_daily_totals(spark, location, prefix=f"stream_tx_totals_{location_tag(location)}")


def stream_account_open_status(spark: SparkSession, location: str) -> DataFrame:
    """Streaming open status per account from closures and reopenings."""
    return stream_jobs.account_open_status(spark, location, prefix=f"stream_open_status_{location_tag(location)}")


def stream_dim_accounts_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Account dimension upserted while the four feeds stream in."""
    return stream_jobs.dim_accounts_upsert(spark, location, as_of=REPORTING_AS_OF, prefix=f"stream_dim_accounts_{location_tag(location)}")


def stream_snapshot_update(spark: SparkSession, location: str) -> DataFrame:
    """Daily snapshot revised while the four feeds stream in."""
    return stream_jobs.snapshot_update(spark, location, REPORTING_AS_OF, prefix=f"stream_snapshot_{location_tag(location)}")


def stream_quarantine_sink(spark: SparkSession, location: str) -> DataFrame:
    """Streaming validation with a quarantine and staged valid rows."""
    return stream_jobs.quarantine_sink(spark, location, prefix=f"stream_quarantine_{location_tag(location)}")


def stream_events_before_creation(spark: SparkSession, location: str) -> DataFrame:
    """Streaming audit of early events; findings are withdrawn when a creation row
    with an earlier time arrives."""
    return early_events(spark, location, f"stream_early_events_{location_tag(location)}")


# --------------------------------------------------------------- learning


def closure_risk_scores(spark: SparkSession, location: str) -> DataFrame:
    """Learned probability that each open account closes within a month."""
    learned_from = LAST_DAY - dt.timedelta(days=learning.HORIZON_DAYS)
    days = marts.on_turning_days(_models(spark, location).snapshot_spans, learned_from)
    return learning.closure_risk_scores(days, LAST_DAY)


def transaction_volume_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Daily transactions per account type forecast for four weeks ahead."""
    return learning.transaction_volume_forecast(_models(spark, location).staged, LAST_DAY)


def user_segments(spark: SparkSession, location: str) -> DataFrame:
    """Behaviour segments of users by account mix, tenure and activity."""
    models = _models(spark, location)
    plain = _models(spark, location, fan_out=False).dim_accounts
    return learning.user_segments(learning.user_features(models.staged, models.dim_users, plain, LAST_DAY))
