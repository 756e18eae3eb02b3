"""Activity reports on a few made-up account-days, with results worked out by hand."""

import datetime as dt

import pytest

from ledgerlens.plans import activity, marts
from ledgerlens.plans.models import ModelSet
from tests.cases import GOLDEN_OPTIONS, d, golden_sources, rows

SCHEMA = ("date_day date, account_type string, account_id string, user_id string, number_of_transactions long, "
          "is_account_open boolean, is_account_active_last_7_days boolean")


@pytest.fixture
def account_days(spark):
    """An account with two users (a), a repeated row (b), null ids and a null day."""
    return spark.createDataFrame([
        (d("01-31"), "x", "a", "u", 2, True, True),
        (d("01-31"), "x", "a", "v", 2, True, True),
        (d("01-31"), "y", "b", "v", None, False, False),
        (d("02-01"), "x", "a", "u", None, True, True),
        (d("02-01"), "y", "b", "v", 1, False, True),
        (d("02-01"), "y", "b", "v", 1, False, True),
        (d("02-05"), None, None, None, None, True, False),
        (d("03-01"), "x", "a", "u", 4, False, False),
        (d("03-02"), "x", "a", "u", None, False, False),
        (None, "x", "c", "w", 9, True, True),
    ], SCHEMA)


def test_active_users_and_accounts_per_day(account_days):
    assert rows(activity.daily_active_users_7d(account_days), "date_day") == [
        (d("01-31"), 2, 1, 2), (d("02-01"), 2, 2, 1), (d("02-05"), 0, 0, 0), (d("03-01"), 0, 0, 0), (d("03-02"), 0, 0, 0)]


def test_accounts_count_once_per_day_and_type(account_days):
    assert rows(activity.daily_account_status_counts(account_days), "date_day", "account_type") == [
        (d("01-31"), "x", 1, 1, 1, 4), (d("01-31"), "y", 1, 0, 0, None),
        (d("02-01"), "x", 1, 1, 1, None), (d("02-01"), "y", 1, 0, 1, 2),
        (d("02-05"), None, 0, 0, 0, None), (d("03-01"), "x", 1, 0, 0, 4), (d("03-02"), "x", 1, 0, 0, None)]


def test_weeks_start_on_monday_and_quiet_periods_have_zeros(account_days):
    # 31 January and 1 February 2024 are in one week and in two months.
    assert rows(activity.active_users_by_period(account_days), "grain", "period_start") == [
        ("month", d("01-01"), 2, 1), ("month", d("02-01"), 1, 1), ("month", d("03-01"), 1, 1),
        ("week", d("01-29"), 2, 2), ("week", d("02-05"), 0, 0), ("week", d("02-26"), 1, 1)]


def test_trailing_users_leave_after_thirty_days(account_days):
    # The last day that counts 31 January is 29 February; 1 February counts to 1 March.
    assert rows(activity.dau_mau_ratio(account_days), "date_day") == [
        (d("01-31"), 2, 2, 1.0), (d("02-01"), 1, 2, 0.5), (d("02-05"), 0, 2, 0.0),
        (d("03-01"), 1, 2, 0.5), (d("03-02"), 0, 1, 0.0)]


def test_status_of_users(account_days):
    assert rows(activity.user_status_on_day(account_days, d("02-01"))) == [("u", 1, 1, 1), ("v", 1, 0, 1)]
    assert rows(activity.user_daily_status(account_days), "user_id", "date_day") == [
        ("u", d("01-31"), 1, 1, 1, 2), ("u", d("02-01"), 1, 1, 1, None), ("u", d("03-01"), 1, 0, 0, 4),
        ("u", d("03-02"), 1, 0, 0, None), ("v", d("01-31"), 2, 1, 1, 2), ("v", d("02-01"), 1, 0, 1, 2)]


def test_runs_of_open_days_and_of_transacting_days(account_days):
    assert rows(activity.account_status_history(account_days), "account_id", "valid_from") == [
        ("a", d("01-31"), d("02-01"), "open", 2), ("a", d("03-01"), d("03-02"), "closed", 2),
        ("b", d("01-31"), d("02-01"), "closed", 2)]
    # Both runs of account a last one day; the earlier one is named.
    assert rows(activity.account_activity_streaks(account_days), "account_id") == [
        ("a", 1, d("01-31"), 2), ("b", 1, d("02-01"), 1)]


def test_first_transaction_and_month_cohorts(account_days):
    assert rows(activity.time_to_first_transaction(account_days), "account_id") == [
        ("a", d("01-31"), d("01-31"), 0), ("b", d("01-31"), d("02-01"), 1)]
    assert rows(activity.cohort_retention_monthly(account_days, dt.date(2024, 3, 2)), "months_since") == [
        (d("01-01"), 0, 2, 1, 0.5), (d("01-01"), 1, 2, 1, 0.5), (d("01-01"), 2, 2, 1, 0.5)]


def test_users_are_new_stay_return_and_lapse(spark, account_days):
    assert rows(activity.user_growth_accounting(account_days), "month") == [
        (d("01-01"), 2, 2, 0, 0, 0), (d("02-01"), 1, 0, 1, 0, 1), (d("03-01"), 1, 0, 0, 1, 1)]


def test_survival_counts_open_accounts_as_long_as_observed(spark):
    # Made-up accounts: a closes at age 1 and reopens, b at age 3, c stays open (age 2
    # on the last day) and has two types, e closes on its first day.
    days = spark.createDataFrame([
        ("x", "a", d("01-01"), True), ("x", "a", d("01-02"), False), ("x", "a", d("01-03"), True),
        ("x", "b", d("01-01"), True), ("x", "b", d("01-04"), False), ("x", "b", d("01-04"), False),
        ("x", "c", d("01-02"), True), ("y", "c", d("01-03"), True), ("y", "e", d("01-04"), False),
        ("y", None, d("01-01"), False), ("y", "f", None, False),
    ], "account_type string, account_id string, date_day date, is_account_open boolean")
    found = rows(activity.account_survival_curve(days, d("01-04")), "account_type", "age_days")
    assert [r[:4] for r in found] == [("x", 1, 3, 1), ("x", 3, 1, 1), ("y", 0, 2, 1)]
    assert [r[4] for r in found] == pytest.approx([2 / 3, 0, 1 / 2])


def test_unusual_days_are_bursts_gaps_and_activity_after_closure(spark):
    # Made-up accounts: a steady one with a burst and a gap, a quiet one, a closed one.
    first = d("01-01")
    counts = [("steady", i, {20: 400, 30: None}.get(i, 48 + i % 5), True) for i in range(60)]
    counts += [("quiet", i, i % 2, True) for i in range(60)]
    counts += [("closed", i, 30 if i == 7 else None, False) for i in range(60)]
    days = spark.createDataFrame([(a, first + dt.timedelta(i), n, o) for a, i, n, o in counts],
                                 "account_id string, date_day date, number_of_transactions long, is_account_open boolean")
    found = rows(activity.unusual_account_activity(days, 3.0), "account_id", "date_day")
    assert [(r[0], (r[1] - first).days, r[5] > 0) for r in found] == [
        ("closed", 7, True), ("steady", 20, True), ("steady", 30, False)]


@pytest.mark.parametrize("extra_owner", [False, True])
def test_reporting_table_from_the_stored_snapshot(spark, extra_owner):
    raw = golden_sources(spark)
    if extra_owner:
        more = spark.createDataFrame([("a1", None, "odd", None), (None, "u1", "odd", None)], raw.account_created.schema)
        raw = type(raw)(raw.account_created.union(more), raw.account_closed, raw.account_reopened, raw.account_transactions)
    models = ModelSet(raw, GOLDEN_OPTIONS)
    assert rows(marts.reporting_from_stored(models.staged, models.snapshot, models.dim_accounts)) == rows(models.accounts_daily)
