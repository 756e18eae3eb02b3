import datetime as dt

from ledgerlens.plans import marts
from ledgerlens.plans.staging import stage
from tests.cases import GOLDEN_OPTIONS, d, golden_sources, rows, t


def _staged(spark):
    return stage(golden_sources(spark))


def test_dim_accounts_golden(spark):
    out = marts.dim_accounts(_staged(spark), GOLDEN_OPTIONS)
    assert out.columns == marts.DIM_ACCOUNTS_COLUMNS
    got = {r.account_id: (r.account_last_closed_at, r.account_last_reopened_at, r.account_last_transaction_date,
                          r.total_account_transactions, r.is_account_open) for r in out.collect()}
    assert got == {
        "a1": (None, None, d("01-12"), 7, True),
        "a2": (t("01-09 12:00"), t("01-10 12:00"), d("01-11"), 32, True),
        "a3": (t("01-10 15:00"), t("01-10 15:00"), d("01-11"), 7, False),
        "a4": (t("01-12 09:00"), None, None, None, False),
        "a5": (t("01-11 00:00"), None, None, None, False),
    }


def test_dim_accounts_plain_totals(spark):
    out = marts.dim_accounts(_staged(spark), GOLDEN_OPTIONS.with_(fan_out=False))
    assert out.where("account_id = 'a2'").first().total_account_transactions == 8


def _expected_snapshot():
    n = None
    e = []
    e.append(("a1", d("01-01"), n, n, n, n, n, True, False))
    e.append(("a1", d("01-02"), n, n, 3, 3, 3, True, True))
    for day in range(3, 10):
        e.append(("a1", dt.date(2024, 1, day), n, n, n, 3, 3, True, True))
    for day in (10, 11):
        e.append(("a1", dt.date(2024, 1, day), n, n, n, 3, n, True, False))
    e += [
        ("a2", d("01-06"), n, n, 1, 1, 1, True, True),
        ("a2", d("01-07"), t("01-07 12:00"), n, n, 1, 1, False, True),
        ("a2", d("01-08"), t("01-07 12:00"), t("01-08 12:00"), n, 1, 1, True, True),
        ("a2", d("01-09"), t("01-09 12:00"), t("01-08 12:00"), 4, 5, 5, False, True),
        ("a2", d("01-10"), t("01-09 12:00"), t("01-10 12:00"), n, 5, 5, True, True),
        ("a2", d("01-11"), t("01-09 12:00"), t("01-10 12:00"), 20, 25, 25, True, True),
        ("a3", d("01-09"), n, n, n, n, n, True, False),
        ("a3", d("01-10"), t("01-10 15:00"), t("01-10 15:00"), n, n, n, False, False),
        ("a3", d("01-11"), t("01-10 15:00"), t("01-10 15:00"), 0, 0, 0, False, True),
        ("a4", n, n, n, n, n, n, True, False),
        ("a5", d("01-10"), n, n, n, n, n, True, False),
        ("a5", d("01-11"), t("01-11 00:00"), n, n, n, n, False, False),
    ]
    return e


def _snapshot_rows(df):
    return sorted(
        ((r.account_id, r.date_day, r.account_last_closed_at, r.account_last_reopened_at, r.number_of_transactions,
          r.number_of_account_transactions_to_date, r.number_of_account_transactions_last_7_days,
          r.is_account_open, r.is_account_active_last_7_days) for r in df.collect()),
        key=lambda x: (x[0], x[1] or dt.date.min),
    )


def test_snapshot_golden(spark):
    out = marts.fct_accounts_snapshot_day(_staged(spark), GOLDEN_OPTIONS)
    assert out.columns == marts.SNAPSHOT_COLUMNS
    assert _snapshot_rows(out) == _expected_snapshot()


def test_snapshot_options(spark):
    staged = _staged(spark)
    plain = marts.fct_accounts_snapshot_day(staged, GOLDEN_OPTIONS.with_(fan_out=False))
    a2 = {r.date_day: (r.number_of_transactions, r.number_of_account_transactions_to_date)
          for r in plain.where("account_id = 'a2'").collect()}
    assert a2[d("01-09")] == (2, 3) and a2[d("01-11")] == (5, 8)
    seven = marts.fct_accounts_snapshot_day(staged, GOLDEN_OPTIONS.with_(preceding_days=6))
    assert not seven.where("account_id = 'a1' and date_day = '2024-01-09'").first().is_account_active_last_7_days
    through = marts.fct_accounts_snapshot_day(staged, GOLDEN_OPTIONS.with_(include_as_of=True))
    assert through.count() == 27
    a4 = through.where("account_id = 'a4'").collect()
    assert len(a4) == 1 and a4[0].date_day == d("01-12") and a4[0].is_account_open is False


def test_dim_users_golden(spark):
    staged = _staged(spark)
    snap = marts.fct_accounts_snapshot_day(staged, GOLDEN_OPTIONS)
    out = marts.dim_users(staged, snap)
    assert out.columns == marts.DIM_USERS_COLUMNS
    assert rows(out, "user_id") == [
        ("u1", t("01-01 09:00"), 2, 2, 1),
        ("u2", t("01-09 08:00"), 2, 1, 1),
        ("u3", t("01-10 23:59"), 1, 0, 0),
    ]


def test_reporting_table_equals_joined_models(spark):
    staged = _staged(spark)
    snap = marts.fct_accounts_snapshot_day(staged, GOLDEN_OPTIONS)
    joined = marts.accounts_daily(snap, marts.dim_accounts(staged, GOLDEN_OPTIONS), marts.dim_users(staged, snap))
    fused = marts.reporting_snapshot(staged, GOLDEN_OPTIONS)
    assert fused.columns == marts.ACCOUNTS_DAILY_COLUMNS
    assert fused.count() == 23
    assert fused.exceptAll(joined).count() == 0 and joined.exceptAll(fused).count() == 0
    a3 = fused.where("account_id = 'a3'").first()
    assert a3.account_type == "unassigned" and a3.user_first_account_created_at == t("01-09 08:00")


def test_snapshot_plan_has_no_nested_loops_or_python(spark):
    out = marts.fct_accounts_snapshot_day(_staged(spark), GOLDEN_OPTIONS, partitions=4)
    plan = out._jdf.queryExecution().executedPlan().toString()
    for banned in ("NestedLoop", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


def test_days_are_generated_after_sorting(spark):
    for rows in (marts.fct_accounts_snapshot_day(_staged(spark), GOLDEN_OPTIONS), marts.reporting_snapshot(_staged(spark), GOLDEN_OPTIONS)):
        plan = rows._jdf.queryExecution().executedPlan().toString().splitlines()
        assert any("Generate" in line and "date_day" in line for line in plan)
        assert not any("date_day" in line for line in plan if "Sort [" in line or "Exchange" in line or "Window [" in line)
