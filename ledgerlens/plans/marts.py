"""Marts: the account dimension, the daily snapshot, the user dimension and
the reporting table.

Transaction sums follow the warehouse SQL the models were specified in, which
joins all of an account's closures, reopenings and transactions before one
``sum``. That join repeats each count once per closure and per reopening (and
per identical creation row), so the reported sum is

    true sum * k * max(1, closures) * max(1, reopenings)

``RunOptions.fan_out=False`` gives the plain sums. Here the factor is computed
from per-account (or per-day) counts instead of materialising the fan-out, so
every plan stays linear in rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_active, is_open, month_start
from ledgerlens.operators import day_range, split_null_key
from ledgerlens.options import RunOptions
from ledgerlens.plans.staging import Staged

DIM_ACCOUNTS_COLUMNS = [
    "account_id", "user_id", "account_type", "account_created_at", "account_last_closed_at",
    "account_last_reopened_at", "account_last_transaction_date", "total_account_transactions",
    "is_account_open",
]

SNAPSHOT_COLUMNS = [
    "date_day", "account_id", "user_id", "account_created_at", "account_last_closed_at",
    "account_last_reopened_at", "number_of_transactions", "number_of_account_transactions_to_date",
    "number_of_account_transactions_last_7_days", "is_account_open", "is_account_active_last_7_days",
]

DIM_USERS_COLUMNS = [
    "user_id", "first_account_created_at", "total_accounts_opened", "total_open_accounts",
    "total_active_accounts_last_7_days",
]

ACCOUNTS_DAILY_COLUMNS = [
    "date_day", "account_type", "account_id", "user_id", "user_first_account_created_at",
    "account_created_at", "account_last_closed_at", "account_last_reopened_at",
    "number_of_transactions", "number_of_account_transactions_to_date",
    "number_of_account_transactions_last_7_days", "is_account_open", "is_account_active_last_7_days",
]

# Target number of account-day rows per task when the snapshot's calendar is
# generated; partitions are sized from the creation log before expanding. A task
# sorts all events of its accounts, which should fit its share of memory.
SNAPSHOT_ROWS_PER_PARTITION = 500_000

# Up to this many account ids are broadcast to pick their events.
BROADCAST_ACCOUNTS = 200_000


def repeat_factor(closures: Column, reopenings: Column, copies: Column | None = None) -> Column:
    factor = F.greatest(F.lit(1), F.coalesce(closures, F.lit(0))) * F.greatest(
        F.lit(1), F.coalesce(reopenings, F.lit(0))
    )
    return factor if copies is None else factor * copies


# ---------------------------------------------------------------- dim_accounts


def account_event_summary(staged: Staged) -> DataFrame:
    """Per known account id: latest closure, reopening and transaction day,
    the numbers of closure and reopening rows (NULL times included) and the
    plain transaction sum.

    The three logs are unioned and aggregated once; the map-side partial
    aggregate collapses a hot account's many rows before the shuffle.
    """
    closed = staged.closed.select(
        "account_id", F.col("closed_at").alias("c_at"), F.lit(1).alias("c_row"))
    reopened = staged.reopened.select(
        "account_id", F.col("reopened_at").alias("r_at"), F.lit(1).alias("r_row"))
    tx = staged.transactions.select(
        "account_id", F.col("transaction_date").alias("t_day"), F.col("number_of_transactions").alias("t_n"))
    events = closed.unionByName(reopened, allowMissingColumns=True).unionByName(tx, allowMissingColumns=True)
    return (
        events.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.max("c_at").alias("account_last_closed_at"),
            F.count("c_row").alias("n_closures"),
            F.max("r_at").alias("account_last_reopened_at"),
            F.count("r_row").alias("n_reopenings"),
            F.max("t_day").alias("account_last_transaction_date"),
            F.sum("t_n").alias("true_total"),
        )
    )


def _dim_account_rows(staged: Staged) -> DataFrame:
    creations = staged.created.groupBy("account_id", "user_id", "account_type", "created_at").agg(
        F.count(F.lit(1)).alias("copies"))
    known, unknown = split_null_key(creations, "account_id")
    joined = known.join(account_event_summary(staged), "account_id", "left")
    return joined.unionByName(unknown, allowMissingColumns=True)


def _reported_total() -> Column:
    return F.col("true_total") * repeat_factor(F.col("n_closures"), F.col("n_reopenings"), F.col("copies"))


def dim_accounts(staged: Staged, options: RunOptions = RunOptions()) -> DataFrame:
    """Current state and lifetime activity per distinct creation row.

    One row per distinct (account_id, user_id, account_type, created_at); all
    events of the account count, with no date cut-off. Events of ids missing
    from the creation log are dropped.
    """
    total = _reported_total() if options.fan_out else F.col("true_total")
    return _dim_account_rows(staged).select(
        "account_id",
        "user_id",
        "account_type",
        F.col("created_at").alias("account_created_at"),
        "account_last_closed_at",
        "account_last_reopened_at",
        "account_last_transaction_date",
        total.alias("total_account_transactions"),
        is_open(F.col("account_last_closed_at"), F.col("account_last_reopened_at")).alias("is_account_open"),
    )


def dim_accounts_with_true_totals(staged: Staged) -> DataFrame:
    """Dimension keys and open flag with the reported total and ``true_total``, the
    plain sum."""
    return _dim_account_rows(staged).select(
        "account_id", "user_id", "account_type", F.col("created_at").alias("account_created_at"),
        _reported_total().alias("total_account_transactions"), "true_total",
        is_open(F.col("account_last_closed_at"), F.col("account_last_reopened_at")).alias("is_account_open"))


# ------------------------------------------------------------------- snapshot


def _dated_events(staged: Staged, last_day) -> DataFrame:
    """Closures, reopenings and transactions of known accounts up to ``last_day``,
    with their UTC day."""
    closed = staged.closed.select(
        "account_id", F.to_date("closed_at").alias("day"), F.col("closed_at").alias("c_max"),
        F.lit(1).alias("c_row"))
    reopened = staged.reopened.select(
        "account_id", F.to_date("reopened_at").alias("day"), F.col("reopened_at").alias("r_max"),
        F.lit(1).alias("r_row"))
    tx = staged.transactions.select(
        "account_id", F.col("transaction_date").alias("day"), F.col("number_of_transactions").alias("t_n"))
    events = closed.unionByName(reopened, allowMissingColumns=True).unionByName(tx, allowMissingColumns=True)
    return events.where(F.col("account_id").isNotNull() & F.col("day").isNotNull() & (F.col("day") <= F.lit(last_day)))


def _day_measures() -> list[Column]:
    return [F.max("c_max").alias("c_max"), F.count("c_row").alias("c_n"), F.max("r_max").alias("r_max"),
            F.count("r_row").alias("r_n"), F.sum("t_n").alias("t_n")]


def daily_events(staged: Staged, last_day) -> DataFrame:
    """Per known account and UTC day up to ``last_day``: latest closure and
    reopening that day, their row counts and the day's plain transaction sum."""
    return _dated_events(staged, last_day).groupBy("account_id", "day").agg(*_day_measures())


def _day_count(created_at: Column, options: RunOptions) -> Column:
    days = day_range(F.to_date(created_at), options.spine_start, options.last_day)
    return F.coalesce(F.size(days), F.lit(0)) + F.lit(1)


def creation_groups(staged: Staged) -> DataFrame:
    return staged.created.groupBy("account_id", "created_at").agg(F.count(F.lit(1)).alias("copies"))


def snapshot_partitions(groups: DataFrame, options: RunOptions) -> tuple[int, int]:
    """Number of partitions for the snapshot, and of accounts with several
    different creation times.

    Partitions are sized from the number of account-days the creation groups
    will expand to (one small aggregate over the creation log), never below the
    cluster's default parallelism. An explicit count also keeps adaptive
    execution from coalescing the compact shuffle into too few tasks.
    """
    accounts = groups.groupBy("account_id").agg(
        F.sum(_day_count(F.col("created_at"), options)).alias("days"), F.count(F.lit(1)).alias("series"))
    several = F.count_if(F.col("account_id").isNotNull() & (F.col("series") > 1))
    expected, n_several = accounts.agg(F.sum("days"), several).first()
    wanted = -(-int(expected or 0) // SNAPSHOT_ROWS_PER_PARTITION)
    return max(wanted, groups.sparkSession.sparkContext.defaultParallelism, 1), n_several


def of_several_series(staged: Staged, n_several: int) -> Staged:
    """The rows of accounts that have several different creation times."""
    ids = creation_groups(staged).where("account_id is not null").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("series")).where("series > 1").select("account_id")
    if n_several <= BROADCAST_ACCOUNTS:
        ids = F.broadcast(ids)
    return Staged(*(rows.join(ids, "account_id", "left_semi") for rows in (
        staged.created, staged.closed, staged.reopened, staged.transactions)))


def account_spans(staged: Staged, options: RunOptions, partitions: int) -> DataFrame:
    """State of each known account with one creation time, as one row per span of
    days, from ``first_day`` through ``final_day``, on which nothing changes.

    A span starts on the first snapshot day, on a day with events, on the day after
    one with transactions, which has no count of its own, and on the day on which
    one leaves the rolling window. An account without snapshot days has one row with
    NULL days.
    """
    created_day = F.to_date("created_at")
    begin = F.when(created_day <= F.lit(options.last_day), F.greatest(created_day, F.lit(options.spine_start)))
    starts = staged.created.where("account_id is not null").select(
        "account_id", "created_at", F.lit(1).alias("creation"), begin.alias("day"))

    # Raw rows are shuffled once, by account, and then summed up per day and sorted where
    # they are; account-days are generated from the spans and never move.
    rows = (
        starts.unionByName(_dated_events(staged, options.last_day), allowMissingColumns=True)
        .repartition(partitions, "account_id")
        .groupBy("account_id", "created_at", "day", "creation").agg(F.count("creation").alias("copies"), *_day_measures())
        .withColumns({"copies": F.when(F.col("creation").isNotNull(), F.col("copies")),
                      "begin": F.when(F.col("creation").isNotNull(), F.col("day"))})
    )
    turns = F.when(F.col("t_n").isNotNull(), F.array(*map(F.lit, (0, 1, options.preceding_days + 1)))).otherwise(F.array(F.lit(0)))
    measures = ("c_max", "c_n", "r_max", "r_n", "t_n")
    rows = (
        rows.withColumn("later", F.explode(turns))
        .select("account_id", "created_at", "copies", "begin", F.date_add("day", F.col("later")).alias("day"),
                *(F.when(F.col("later") == 0, F.col(c)).alias(c) for c in measures))
        .where(F.col("day").isNull() | (F.col("day") <= F.lit(options.last_day)))
        # Ranges are spans of numbers, not of dates.
        .withColumn("number", F.unix_date("day"))
    )
    by_day = Window.partitionBy("account_id").orderBy(F.col("number").asc_nulls_first())
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    state = rows.select(
        "account_id", "day", "number", "t_n",
        F.max("created_at").over(whole).alias("created_at"), F.max("copies").over(whole).alias("copies"),
        F.max("begin").over(whole).alias("begin"), F.count("copies").over(whole).alias("series"),
        F.max("c_max").over(upto).alias("account_last_closed_at"), F.sum("c_n").over(upto).alias("closures"),
        F.max("r_max").over(upto).alias("account_last_reopened_at"), F.sum("r_n").over(upto).alias("reopenings"),
    ).where("series = 1 and (day >= begin or (day is null and begin is null))")

    factor = repeat_factor(F.col("closures"), F.col("reopenings"), F.col("copies")) if options.fan_out else F.lit(1)
    following = F.lead("day").over(by_day)
    return state.withColumn("daily", F.col("t_n") * factor).select(
        F.col("day").alias("first_day"), following.alias("following"),
        "account_id", "created_at", "account_last_closed_at", "account_last_reopened_at",
        F.sum("daily").over(by_day.rangeBetween(Window.currentRow, Window.currentRow)).alias("number_of_transactions"),
        F.sum("daily").over(upto).alias("number_of_account_transactions_to_date"),
        F.sum("daily").over(by_day.rangeBetween(-options.preceding_days, Window.currentRow))
        .alias("number_of_account_transactions_last_7_days"),
        # Rows of one day have the same state; the last of them stays.
    ).where("following is null or following > first_day").withColumn(
        "final_day", F.when(F.col("first_day").isNotNull(), F.coalesce(F.date_sub("following", 1), F.lit(options.last_day)))
    ).drop("following")


def _several_series_state(staged: Staged, options: RunOptions, partitions: int) -> DataFrame:
    """Daily state of accounts with several different creation times, whose running
    and rolling sums go over the days of all of them."""
    days = day_range(F.to_date("created_at"), options.spine_start, options.last_day)
    spine = creation_groups(staged).select("account_id", "created_at", "copies", days.alias("days"), F.lit(True).alias("is_day"))
    events = daily_events(staged, options.last_day).select(
        "account_id", F.array("day").alias("days"), F.lit(False).alias("is_day"),
        "c_max", "c_n", "r_max", "r_n", "t_n")
    rows = (
        spine.unionByName(events, allowMissingColumns=True)
        .repartition(partitions, "account_id")
        .select("*", F.explode_outer("days").alias("date_day"))
        .drop("days")
    )
    by_day = Window.partitionBy("account_id").orderBy(F.col("date_day").asc_nulls_first())
    upto = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = by_day.rangeBetween(Window.currentRow, Window.currentRow)
    state = rows.select(
        "account_id", "created_at", "copies", "date_day", "is_day",
        F.max("c_max").over(upto).alias("account_last_closed_at"),
        F.sum("c_n").over(upto).alias("closures"),
        F.max("r_max").over(upto).alias("account_last_reopened_at"),
        F.sum("r_n").over(upto).alias("reopenings"),
        F.sum("t_n").over(same).alias("day_total"),
    ).where(F.col("is_day"))

    if options.fan_out:
        daily = F.col("day_total") * repeat_factor(F.col("closures"), F.col("reopenings"), F.col("copies"))
    else:
        daily = F.col("day_total")
    series = Window.partitionBy("account_id").orderBy(
        F.col("date_day").asc_nulls_first(), F.col("created_at").asc_nulls_first())
    return state.withColumn("number_of_transactions", daily).select(
        F.col("date_day").alias("first_day"), F.col("date_day").alias("final_day"),
        "account_id", "created_at", "account_last_closed_at", "account_last_reopened_at",
        "number_of_transactions",
        F.sum("number_of_transactions").over(
            series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).alias("number_of_account_transactions_to_date"),
        F.sum("number_of_transactions").over(
            series.rowsBetween(-options.preceding_days, Window.currentRow)
        ).alias("number_of_account_transactions_last_7_days"),
    )


def spans_without_account(staged: Staged, options: RunOptions, partitions: int) -> DataFrame:
    """One span for each creation time of creation rows without an account id."""
    created_day = F.to_date("created_at")
    begin = F.when(created_day <= F.lit(options.last_day), F.greatest(created_day, F.lit(options.spine_start)))
    return creation_groups(staged).where("account_id is null").repartition(partitions, "account_id").select(
        begin.alias("first_day"), F.when(begin.isNotNull(), F.lit(options.last_day)).alias("final_day"), "account_id", "created_at")


def _snapshot_spans(staged: Staged, owners: DataFrame, options: RunOptions, partitions: int | None,
                    from_day: dt.date | None = None) -> DataFrame:
    """Account-days as spans from ``first_day`` through ``final_day``, once per row of
    ``owners`` with that account id. Creation rows without an account id have days too;
    nothing joins to them, so every measure is NULL, and they count as open and inactive.

    All days of an account are in one partition, and Spark knows it: grouping them by
    keys that include the account needs no further shuffle.
    """
    wanted, n_several = snapshot_partitions(creation_groups(staged), options)
    partitions = partitions or wanted
    rows = account_spans(staged, options, partitions)
    if n_several:
        rows = rows.unionByName(_several_series_state(of_several_series(staged, n_several), options, partitions))
    rows = rows.unionByName(spans_without_account(staged, options, partitions), allowMissingColumns=True)
    rows = rows.join(owners, "account_id", "left")
    if from_day:
        rows = rows.where(F.col("first_day").isNull() | (F.col("final_day") >= F.lit(from_day))).withColumn(
            "first_day", F.when(F.col("first_day").isNotNull(), F.greatest("first_day", F.lit(from_day))))
    return with_flags(rows).withColumnRenamed("created_at", "account_created_at")


def each_day(spans: DataFrame) -> DataFrame:
    """One row for each day of each span, as ``date_day``; spans without days keep one."""
    days = F.sequence("first_day", "final_day", F.expr("INTERVAL 1 DAY"))
    return spans.select("*", F.explode_outer(days).alias("date_day"))


def in_months(spans: DataFrame) -> DataFrame:
    """``spans`` cut where months end, with the first day of their ``month``."""
    first, final = F.col("first_day"), F.col("final_day")
    months = F.sequence(month_start(first), month_start(final), F.expr("INTERVAL 1 MONTH"))
    return spans.select("*", F.explode_outer(months).alias("month")).withColumns({
        "first_day": F.greatest(first, "month"), "final_day": F.least(final, F.last_day("month"))})


def on_turning_days(spans: DataFrame, *days: dt.date) -> DataFrame:
    """Snapshot rows of each span's last day and of the given ``days``. Every state an
    account was in is among them, and every day with transactions."""
    last = F.col("final_day")
    chosen = [F.when(F.lit(day).between(F.col("first_day"), last), F.lit(day)).otherwise(last) for day in days]
    return spans.select(F.explode(F.array_distinct(F.array(last, *chosen))).alias("date_day"), *SNAPSHOT_COLUMNS[1:])


def with_flags(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "is_account_open", is_open(F.col("account_last_closed_at"), F.col("account_last_reopened_at"))
    ).withColumn("is_account_active_last_7_days", is_active(F.col("number_of_account_transactions_last_7_days")))


def fct_accounts_snapshot_day(staged: Staged, options: RunOptions = RunOptions(),
                              partitions: int | None = None, from_day: dt.date | None = None) -> DataFrame:
    """End-of-day state and daily, running and rolling transaction counts for
    every account and day from its creation day through the last calendar day.

    Closures and reopenings are taken as of the end of each day, including
    ones dated before creation; transactions count on their own day only, so
    ones before creation or after the calendar drop out. An account created
    on or after ``as_of`` (or at an unknown time) gets one row with a NULL day.
    Each row repeats once per creation row of its account, carrying that
    row's user id. With ``from_day``, rows of earlier days are left out.
    """
    return each_day(snapshot_spans(staged, options, partitions, from_day)).select(SNAPSHOT_COLUMNS)


def snapshot_spans(staged: Staged, options: RunOptions = RunOptions(),
                   partitions: int | None = None, from_day: dt.date | None = None) -> DataFrame:
    """``fct_accounts_snapshot_day`` before its days are generated: each row stands for
    equal rows on all days from ``first_day`` through ``final_day``."""
    owners = staged.created.where(F.col("account_id").isNotNull()).select("account_id", "user_id")
    return _snapshot_spans(staged, owners, options.resolved(), partitions, from_day).select(
        "first_day", "final_day", *SNAPSHOT_COLUMNS[1:])


# ------------------------------------------------------------------ dim_users


def dim_users(staged: Staged, snapshot: DataFrame) -> DataFrame:
    """One row per user of the creation log (NULL included): the first
    creation time and, from each of the user's accounts' latest snapshot row,
    the numbers of accounts opened, open and active.

    The latest row per (user, account) is picked by an aggregate (``max_by``)
    rather than a window, so a map-side partial step shrinks it before the
    shuffle; a NULL day orders first.
    """
    first = staged.created.groupBy("user_id").agg(F.min("created_at").alias("first_account_created_at"))
    order = F.struct(
        F.coalesce(F.col("date_day"), F.lit("0001-01-01").cast("date")).alias("day"),
        F.col("account_created_at").alias("created"),
    )
    flags = F.struct(F.col("is_account_open").alias("open"), F.col("is_account_active_last_7_days").alias("active"))
    latest = (
        snapshot.where(F.col("user_id").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("user_id", "account_id")
        .agg(F.max_by(flags, order).alias("last"))
    )
    counts = latest.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_accounts_opened"),
        F.count(F.when(F.col("last.open"), F.lit(1))).alias("total_open_accounts"),
        F.count(F.when(F.col("last.active"), F.lit(1))).alias("total_active_accounts_last_7_days"),
    )
    return first.join(counts, "user_id", "left").select(DIM_USERS_COLUMNS)


# ------------------------------------------------------------- accounts_daily


def accounts_daily(snapshot: DataFrame, dim_accounts_df: DataFrame, dim_users_df: DataFrame) -> DataFrame:
    """The snapshot with the account type and the user's first creation time.

    Each snapshot row repeats once per matching account-dimension row; NULL ids
    never match. This form joins the stored models; ``reporting_snapshot``
    builds the same rows without re-shuffling account-days by user.
    """
    types = dim_accounts_df.select("account_id", "account_type")
    firsts = dim_users_df.select("user_id", F.col("first_account_created_at").alias("user_first_account_created_at"))
    return snapshot.join(types, "account_id", "left").join(firsts, "user_id", "left").select(ACCOUNTS_DAILY_COLUMNS)


def reporting_from_stored(staged: Staged, snapshot: DataFrame, dim_accounts_df: DataFrame) -> DataFrame:
    """``accounts_daily`` from the stored snapshot.

    What it adds is first put together per account and user. The account-days
    are then joined once, on both ids, so a user with many accounts is spread.
    """
    firsts = staged.created.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("created_at").alias("user_first_account_created_at"))
    owners = staged.created.where(F.col("account_id").isNotNull()).select("account_id", "user_id").distinct()
    types = dim_accounts_df.where(F.col("account_id").isNotNull()).select("account_id", "account_type")
    added = owners.join(firsts, "user_id", "left").join(types, "account_id").select(
        F.col("account_id").alias("of_account"), F.col("user_id").alias("of_user"), "account_type", "user_first_account_created_at")
    same = (F.col("account_id") == F.col("of_account")) & F.col("user_id").eqNullSafe(F.col("of_user"))
    return snapshot.join(added, same, "left").select(ACCOUNTS_DAILY_COLUMNS)


def reporting_snapshot(staged: Staged, options: RunOptions = RunOptions(),
                       partitions: int | None = None) -> DataFrame:
    """``accounts_daily`` computed in the snapshot's own pass.

    The user's first creation time and the account types are attached to each
    creation row, and these to the account's spans of days; the largest table
    is never shuffled.
    """
    options = options.resolved()
    created = staged.created
    firsts = created.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("created_at").alias("user_first_account_created_at"))
    types = created.where(F.col("account_id").isNotNull()).select(
        "account_id", "user_id", "account_type", "created_at").distinct().select("account_id", "account_type")
    owners = (
        created.where(F.col("account_id").isNotNull())
        .select("account_id", "user_id")
        .join(firsts, "user_id", "left")
        .join(types, "account_id")
    )
    return each_day(_snapshot_spans(staged, owners, options, partitions)).select(ACCOUNTS_DAILY_COLUMNS)
