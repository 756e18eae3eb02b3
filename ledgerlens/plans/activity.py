"""Activity reports over the daily snapshot and the reporting table.

All of them aggregate account-day rows. The snapshot is partitioned by
account, so per-account steps (runs, streaks, first days) need no further
shuffle, and per-day or per-user rollups shuffle only partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_start, week_start
from ledgerlens.plans import marts


def _day():
    return F.col("date_day")


def _active():
    return F.col("is_account_active_last_7_days")


def _open():
    return F.col("is_account_open")


def _transacting():
    return F.col("number_of_transactions").isNotNull()


def _account_status(rows: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: distinct accounts, open and active ones, and transactions.

    Rows are folded to one per account first, which leaves plain counts.
    """
    folded = rows.groupBy(*keys, "account_id").agg(
        F.max(_open()).alias("open"), F.max(_active()).alias("active"),
        F.sum("number_of_transactions").alias("transactions"))
    known = F.col("account_id").isNotNull()
    return folded.groupBy(*keys).agg(
        F.count("account_id").alias("accounts"),
        F.count_if(known & F.col("open")).alias("open_accounts"),
        F.count_if(known & F.col("active")).alias("active_accounts"),
        F.sum("transactions").alias("transactions"),
    )


def daily_active_users_7d(accounts_daily: DataFrame) -> DataFrame:
    """Per day: users and accounts active in the eight-day window, and users
    with an open account.

    The days of a month are the bits of a number, so that an account's days fold to one
    row per month before they are shuffled, and those of a user after it.
    """
    bit = F.expr("shiftleft(1L, day(date_day))")
    none = F.lit(0).cast("long")
    months = accounts_daily.where(_day().isNotNull()).groupBy("account_id", "user_id", month_start(_day()).alias("month")).agg(
        F.bit_or(bit).alias("days"), F.bit_or(F.when(_active(), bit).otherwise(none)).alias("active"),
        F.bit_or(F.when(_open(), bit).otherwise(none)).alias("open"))
    named = months.select("month", F.inline(F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "days", "active", "open"),
        F.struct(F.lit("account").alias("kind"), F.col("account_id").alias("id"), "days", "active", none.alias("open")),
    )))
    folded = named.groupBy("month", "kind", "id").agg(*(F.bit_or(c).alias(c) for c in ("days", "active", "open")))
    days = folded.withColumn("date_day", F.explode(F.sequence("month", F.last_day("month"), F.expr("INTERVAL 1 DAY"))))

    def on_day(name: str) -> Column:
        return F.col(name).bitwiseAND(bit) != 0

    user, account = (F.col("id").isNotNull() & (F.col("kind") == kind) for kind in ("user", "account"))
    return days.where(on_day("days")).groupBy("date_day").agg(
        F.count_if(user & on_day("active")).alias("active_users"),
        F.count_if(account & on_day("active")).alias("active_accounts"),
        F.count_if(user & on_day("open")).alias("open_users"),
    )


def approx_daily_active_users(accounts_daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimate of users with an active account.

    Sketches merge map-side, so the shuffle carries one small sketch per day
    and task instead of the distinct ids; repeated rows do not change a sketch.
    """
    return (
        accounts_daily.where(_day().isNotNull())
        .groupBy("date_day")
        .agg(F.approx_count_distinct(F.when(_active(), F.col("user_id")), rsd).cast("double")
             .alias("active_users_estimate"))
    )


def daily_account_status_counts(accounts_daily: DataFrame) -> DataFrame:
    """Per day and account type: accounts, open and active accounts, and the
    reported transactions of the day."""
    return _account_status(accounts_daily.where(_day().isNotNull()), "date_day", "account_type")


def active_users_by_period(accounts_daily: DataFrame) -> DataFrame:
    """Weekly (Monday start) and monthly users and accounts with a transaction
    row in the period; periods without one have zeros."""
    # An account's days fold to one row per period where they are, before anything moves.
    periods = accounts_daily.where(_day().isNotNull()).select("user_id", "account_id", _transacting().alias("transacting"), F.inline(F.array(
        F.struct(F.lit("week").alias("grain"), week_start(_day()).alias("period_start")),
        F.struct(F.lit("month").alias("grain"), month_start(_day()).alias("period_start")),
    ))).groupBy("account_id", "user_id", "grain", "period_start").agg(F.max("transacting").alias("transacting"))
    user, account = (F.when(F.col("transacting"), F.col(c)) for c in ("user_id", "account_id"))
    return periods.groupBy("grain", "period_start").agg(
        F.count_distinct(user).alias("active_users"), F.count_distinct(account).alias("active_accounts"))


def dau_mau_ratio(accounts_daily: DataFrame, window_days: int = 30) -> DataFrame:
    """Per day: users transacting that day, users transacting in the 30 days
    ending that day, and their ratio.

    An active day keeps its user in the trailing count until the user's next
    active day, or for 30 days. Each such span adds one where it starts and takes
    one away where it ends, so a running sum over the calendar gives the count.
    """
    # Rows without a transacting user fold into one per day, which keeps the day.
    user = F.when(_transacting(), F.col("user_id")).alias("user_id")
    active = accounts_daily.where(_day().isNotNull()).select("date_day", user).distinct()
    following = F.lead("date_day").over(Window.partitionBy("user_id").orderBy("date_day"))
    one = F.col("user_id").isNotNull().cast("long")
    changes = active.withColumn("end", F.least(following, F.date_add("date_day", window_days))).select(F.inline(F.array(
        F.struct("date_day", one.alias("dau"), one.alias("change"), F.lit(True).alias("in_calendar")),
        F.struct(F.col("end").alias("date_day"), F.lit(0).cast("long").alias("dau"), (-one).alias("change"),
                 F.lit(False).alias("in_calendar")),
    )))
    days = changes.groupBy("date_day").agg(
        F.sum("dau").alias("dau"), F.sum("change").alias("change"), F.max("in_calendar").alias("in_calendar"))
    return (
        days.withColumn("mau", F.sum("change").over(Window.orderBy("date_day")))
        .where("in_calendar")
        .select("date_day", "dau", "mau", F.when(F.col("mau") > 0, F.col("dau") / F.col("mau")).alias("ratio"))
    )


def user_growth_accounting(accounts_daily: DataFrame) -> DataFrame:
    """Per month: transacting users, split into new, retained and returned ones,
    and the users of the month before who lapsed.

    Each active month of a user tells how the user came into it. If the user is
    not active in the next month, it also adds a lapse there.
    """
    # Rows without a transacting user fold into one per month, which keeps the month.
    user = F.when(_transacting(), F.col("user_id")).alias("user_id")
    active = accounts_daily.where(_day().isNotNull()).select(month_start(_day()).alias("month"), user).distinct()
    by_month = Window.partitionBy("user_id").orderBy("month")
    known, next_month = F.col("user_id").isNotNull(), F.add_months("month", 1)
    seen = active.withColumns({"previous": F.lag("month").over(by_month), "following": F.lead("month").over(by_month)})
    came = (F.when(known & F.col("previous").isNull(), "new")
            .when(known & (F.col("previous") == F.add_months("month", -1)), "retained").when(known, "returned"))
    lapse = F.when(known & ~F.col("following").eqNullSafe(next_month), "lapsed")
    changes = seen.select(F.inline(F.array(
        F.struct("month", came.alias("change"), F.lit(True).alias("in_calendar")),
        F.struct(next_month.alias("month"), lapse.alias("change"), F.lit(False).alias("in_calendar")),
    )))
    new, retained, returned, lapsed = (
        F.count_if(F.col("change") == change).alias(f"{change}_users") for change in ("new", "retained", "returned", "lapsed"))
    return (
        changes.groupBy("month")
        .agg(F.count_if(F.col("change").isin("new", "retained", "returned")).alias("active_users"),
             new, retained, returned, lapsed, F.max("in_calendar").alias("in_calendar"))
        .where("in_calendar").drop("in_calendar")
    )


def user_status_on_day(snapshot: DataFrame, day: dt.date) -> DataFrame:
    """Per user on one day: accounts in the snapshot, open and active ones."""
    rows = snapshot.where((_day() == F.lit(day)) & F.col("user_id").isNotNull())
    return _account_status(rows, "user_id").drop("transactions")


def days_by_user(spans: DataFrame, partitions: int) -> DataFrame:
    """The account-days of ``spans``, each user's month in one partition. Spans move
    there; their days are generated afterwards."""
    known = spans.where("user_id is not null and first_day is not null").select(
        "first_day", "final_day", "account_id", "user_id", "number_of_transactions", "is_account_open", "is_account_active_last_7_days")
    return marts.each_day(marts.in_months(known).repartition(partitions, "user_id", "month"))


def user_daily_status(snapshot: DataFrame, *spread_by: str) -> DataFrame:
    """Per user and day: accounts, open and active accounts, transactions. Rows that are
    spread by user and columns that follow from the day, ``spread_by``, are not shuffled."""
    days = snapshot.where(F.col("user_id").isNotNull() & _day().isNotNull())
    return _account_status(days, "user_id", *spread_by, "date_day").drop(*spread_by)


def month_end_account_status(snapshot: DataFrame) -> DataFrame:
    """Every snapshot row on the last day of its month, repeats included."""
    return snapshot.where(_day() == F.last_day(_day())).select(
        month_start(_day()).alias("month"), "account_id", "is_account_open",
        "is_account_active_last_7_days", "number_of_account_transactions_to_date")


def _account_days(snapshot: DataFrame) -> DataFrame:
    """Distinct (account, day) with any-open and any-transacting flags."""
    return (
        snapshot.where(F.col("account_id").isNotNull() & _day().isNotNull())
        .groupBy("account_id", "date_day")
        .agg(F.max(_open()).alias("open"), F.max(_transacting()).alias("transacting"))
    )


def _islands(df: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``run_key``: equal for consecutive days within ``keys``."""
    ordinal = F.row_number().over(Window.partitionBy(*keys).orderBy("date_day"))
    return df.withColumn("run_key", F.date_sub("date_day", ordinal.cast("int")))


def account_status_history(snapshot: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days an account stayed open or closed.

    A day counts as open when any of the account's rows that day says open.
    """
    days = _islands(_account_days(snapshot), ["account_id", "open"])
    return (
        days.groupBy("account_id", "open", "run_key")
        .agg(F.min("date_day").alias("valid_from"), F.max("date_day").alias("valid_to"),
             F.count(F.lit(1)).alias("days"))
        .select("account_id", "valid_from", "valid_to",
                F.when(F.col("open"), F.lit("open")).otherwise(F.lit("closed")).alias("status"), "days")
    )


def _transacting_days(snapshot: DataFrame) -> DataFrame:
    return (
        snapshot.where(F.col("account_id").isNotNull() & _day().isNotNull() & _transacting())
        .select("account_id", "date_day").distinct()
    )


def account_activity_streaks(snapshot: DataFrame) -> DataFrame:
    """Per account: longest run of consecutive transacting days, its first
    day (earliest on ties) and the number of transacting days."""
    accounts = snapshot.where(F.col("account_id").isNotNull() & _day().isNotNull()).select("account_id").distinct()
    runs = (
        _islands(_transacting_days(snapshot), ["account_id"])
        .groupBy("account_id", "run_key")
        .agg(F.count(F.lit(1)).alias("length"), F.min("date_day").alias("start"))
    )
    best = runs.groupBy("account_id").agg(
        F.max(F.struct(F.col("length"), F.datediff(F.lit("9999-12-31").cast("date"), "start").alias("earliness"),
                       F.col("start"))).alias("best"),
        F.sum("length").alias("transacting_days"),
    )
    return accounts.join(best, "account_id", "left").select(
        "account_id",
        F.coalesce(F.col("best.length"), F.lit(0)).cast("long").alias("longest_streak_days"),
        F.col("best.start").alias("streak_start"),
        F.coalesce(F.col("transacting_days"), F.lit(0)).cast("long").alias("transacting_days"),
    )


def reactivated_accounts(snapshot: DataFrame, quiet_days: int = 30) -> DataFrame:
    """Accounts transacting again after ``quiet_days`` or more days without a
    transaction row: number of such returns and the latest one."""
    days = _transacting_days(snapshot)
    previous = F.lag("date_day").over(Window.partitionBy("account_id").orderBy("date_day"))
    gaps = days.withColumn("previous", previous).where(
        F.col("previous").isNotNull() & (F.datediff("date_day", "previous") > quiet_days))
    return gaps.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("reactivations"), F.max("date_day").alias("last_reactivation_day"))


def time_to_first_transaction(snapshot: DataFrame) -> DataFrame:
    """Per account: first snapshot day and days until the first transaction row."""
    firsts = snapshot.where(F.col("account_id").isNotNull() & _day().isNotNull()).groupBy("account_id").agg(
        F.min("date_day").alias("created_day"),
        F.min(F.when(_transacting(), _day())).alias("first_transaction_day"),
    )
    return firsts.withColumn(
        "days_to_first", F.datediff("first_transaction_day", "created_day").cast("long"))


def closed_yet_active_accounts(snapshot: DataFrame, last_day: dt.date) -> DataFrame:
    """Accounts closed yet active on the last snapshot day."""
    return (
        snapshot.where((_day() == F.lit(last_day)) & F.col("account_id").isNotNull() & ~_open() & _active())
        .select("account_id", "user_id", "account_last_closed_at",
                F.col("number_of_account_transactions_last_7_days").alias("last_7_days"))
        .dropDuplicates()
    )


def dormant_open_accounts(snapshot: DataFrame, last_day: dt.date, quiet_days: int = 90) -> DataFrame:
    """Accounts open on the last day with no transaction row for more than
    ``quiet_days`` days, or never. An account with several users is listed once,
    with the smallest user id."""
    listed = (_day() == F.lit(last_day)) & _open()
    return (
        snapshot.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
            F.max(listed).alias("listed"), F.min(F.when(listed, F.col("user_id"))).alias("user_id"),
            F.max(F.when(_transacting(), _day())).alias("last_active_day"))
        .where("listed")
        .withColumn("days_since_active", F.datediff(F.lit(last_day), "last_active_day").cast("long"))
        .where(F.col("last_active_day").isNull() | (F.col("days_since_active") > quiet_days))
        .select("account_id", "user_id", "last_active_day", "days_since_active")
    )


def cohort_retention_monthly(snapshot: DataFrame, last_day: dt.date) -> DataFrame:
    """Per creation-month cohort and month of age: share of the cohort's
    accounts with a transaction row in that month."""
    days = _account_days(snapshot)
    cohorts = days.groupBy("account_id").agg(month_start(F.min("date_day")).alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_accounts"))
    last_month = F.trunc(F.lit(last_day), "month")
    grid = sizes.select(
        "cohort_month", "cohort_accounts",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, "cohort_month").cast("int"))).alias("months_since"),
    )
    active_months = days.where("transacting").select(
        "account_id", month_start(F.col("date_day")).alias("month")).distinct()
    active = (
        active_months.join(cohorts, "account_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    return (
        grid.join(active, ["cohort_month", "months_since"], "left")
        .select(
            "cohort_month",
            F.col("months_since").cast("long").alias("months_since"),
            "cohort_accounts",
            F.coalesce("active_accounts", F.lit(0)).alias("active_accounts"),
        )
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_accounts"))
    )


def weekly_closure_rate(snapshot: DataFrame, last_day: dt.date) -> DataFrame:
    """Per week: accounts open on its Monday and the share of them closed on
    its last day (Sunday, or the last snapshot day if earlier)."""
    days = _account_days(snapshot).withColumn("week_start", week_start(F.col("date_day")))
    end_day = F.least(F.date_add("week_start", 6), F.lit(last_day))
    marked = days.withColumn("is_start", F.col("date_day") == F.col("week_start")).withColumn(
        "is_end", F.col("date_day") == end_day).where(F.col("is_start") | F.col("is_end"))
    per_account = marked.groupBy("week_start", "account_id").agg(
        F.max(F.when(F.col("is_start"), F.col("open"))).alias("open_at_start"),
        F.max(F.col("is_end")).alias("seen_at_end"),
        F.max(F.when(F.col("is_end"), F.col("open"))).alias("open_at_end"),
    )
    weeks = marked.where("is_start").select("week_start").distinct()
    counts = per_account.where(F.col("open_at_start")).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("open_at_start"),
        F.count(F.when(F.col("seen_at_end") & ~F.col("open_at_end"), F.lit(1))).alias("closed_at_end"),
    )
    return (
        weeks.join(counts, "week_start", "left")
        .select("week_start", F.coalesce("open_at_start", F.lit(0)).alias("open_at_start"),
                F.coalesce("closed_at_end", F.lit(0)).alias("closed_at_end"))
        .withColumn("rate", F.when(F.col("open_at_start") > 0, F.col("closed_at_end") / F.col("open_at_start")))
    )


def account_survival_curve(accounts_daily: DataFrame, last_day: dt.date) -> DataFrame:
    """Per account type and age in days at which accounts close for the first
    time: accounts still at risk, closures, and the share that outlives this age.

    This is the product-limit estimate: accounts that never closed count as at
    risk up to their age on ``last_day``.
    """
    account = Window.partitionBy("account_id")
    ages = (
        accounts_daily.where(F.col("account_id").isNotNull() & _day().isNotNull())
        .groupBy("account_id", "account_type")
        .agg(F.min("date_day").alias("first_day"), F.min(F.when(~_open(), _day())).alias("closed_day"))
        .select("account_type", F.min("first_day").over(account).alias("first_day"),
                F.min("closed_day").over(account).alias("closed_day"))
        .withColumn("age_days", F.datediff(F.coalesce("closed_day", F.lit(last_day)), "first_day").cast("long"))
        .groupBy("account_type", "age_days")
        .agg(F.count(F.lit(1)).alias("leaving"), F.count("closed_day").alias("closures"))
    )
    # From here on there is at most one row for each type and day of age.
    by_type = Window.partitionBy("account_type")
    at_risk = F.sum("leaving").over(by_type.orderBy(F.desc("age_days")))
    staying = 1 - F.col("closures") / F.col("at_risk")
    return (
        ages.withColumn("at_risk", at_risk)
        .withColumn("survival", F.product(staying).over(by_type.orderBy("age_days")))
        .where("closures > 0")
        .select("account_type", "age_days", "at_risk", "closures", "survival")
    )


def unusual_account_activity(snapshot: DataFrame, least_score: float = 5.0) -> DataFrame:
    """Account-days whose transactions depart from what the account usually does.

    ``snapshot`` holds plain daily counts. An account's usual day is the median
    of its open days. Counts are compared on a square-root scale, on which random
    counts spread by about one whatever their size; accounts with a wider spread
    are judged by their own. ``score`` is the distance in such spreads: positive
    for bursts, negative for days that are too quiet. Days on which the account is
    closed are judged only if they have transactions. An account without open
    days is expected to have none.
    """
    days = (
        snapshot.where(F.col("account_id").isNotNull() & _day().isNotNull())
        .groupBy("account_id", "date_day")
        .agg(F.max(_open()).alias("open"), F.coalesce(F.max("number_of_transactions"), F.lit(0)).alias("transactions"))
        .withColumn("level", 2 * F.sqrt(F.greatest("transactions", F.lit(0)) + F.lit(0.375)))
    )
    account, open_level = Window.partitionBy("account_id"), F.when(F.col("open"), F.col("level"))
    usual = F.coalesce(F.median(open_level).over(account), F.lit(2 * 0.375**0.5))
    spread = F.greatest(F.lit(1.0), F.stddev_pop(open_level).over(account))
    return (
        days.withColumns({"usual": usual, "spread": spread})
        .where(F.col("open") | (F.col("transactions") > 0))
        .withColumn("score", (F.col("level") - F.col("usual")) / F.col("spread"))
        .where(F.abs("score") >= least_score)
        .select("account_id", "date_day", F.col("open").alias("is_account_open"), "transactions",
                F.greatest(F.lit(0.0), F.col("usual") ** 2 / 4 - 0.375).alias("usual_transactions"), "score")
    )
