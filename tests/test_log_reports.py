"""Reports over the staged logs, the dimension and the raw tables, with results
worked out by hand from the small inputs in ``cases``."""

import datetime as dt

import pytest

from ledgerlens.plans import accounts, audits
from ledgerlens.plans.models import ModelSet
from tests.cases import GOLDEN_OPTIONS, d, dirty_sources, golden_sources, rows, t


@pytest.fixture
def models(spark):
    return ModelSet(golden_sources(spark), GOLDEN_OPTIONS)


def test_events_that_the_models_leave_out(models):
    assert rows(audits.orphan_events(models.staged)) == [("closed", "zz", 1, d("01-05"), d("01-05"))]
    assert rows(audits.events_before_creation(models.staged)) == [("transactions", "a3", 1, d("01-08"))]
    assert rows(audits.snapshot_transaction_reconciliation(models.staged, GOLDEN_OPTIONS.as_of), "reason") == [
        ("before_creation", 1, 7), ("counted", 5, 11), ("on_or_after_as_of", 1, 4)]


def test_reports_over_the_dimension(models):
    assert rows(accounts.churned_users(models.dim_accounts), "user_id") == [
        ("u2", 2, t("01-12 09:00")), ("u3", 1, t("01-11 00:00"))]
    assert rows(accounts.account_type_summary(models.with_options(fan_out=False).dim_accounts), "account_type") == [
        ("uk_retail", 2, 1, 1, 7, 7.0), ("uk_retail_joint", 1, 0, 0, None, None),
        ("uk_retail_pot", 1, 1, 1, 8, 8.0), ("unassigned", 1, 0, 1, 7, 7.0)]
    # Two closures and two reopenings repeat each count of a2 four times.
    assert rows(accounts.fan_out_inflation_audit(models.staged)) == [
        ("a2", "u1", "uk_retail_pot", t("01-06 10:00"), 32, 8, 4)]
    # a4 is created and closed after the snapshot's last day.
    assert rows(accounts.dim_vs_snapshot_status_mismatch(models.dim_accounts, models.snapshot)) == [("a4", False, True, None)]


def test_repeats_and_profile_of_raw_tables(spark):
    raw = dirty_sources(spark)
    assert rows(audits.duplicate_row_summary(raw), "table_name") == [
        ("account_closed", 4, 0, 0, 0), ("account_created", 4, 1, 1, 1),
        ("account_reopened", 2, 1, 1, 1), ("account_transactions", 3, 0, 0, 1)]
    profile = audits.source_profile(raw).where("table_name = 'account_created'").drop("table_name")
    assert rows(profile, "column_name") == [
        ("account_id_hashed", 4, 1, 2), ("account_type", 4, 0, 3), ("created_ts", 4, 0, 3), ("user_id_hashed", 4, 1, 2)]


def test_quarantine_names_every_broken_rule(spark):
    quarantined, valid = audits.quarantine(dirty_sources(spark))
    assert rows(quarantined) == sorted([
        ("account_created", None, None, "null_account_id"), ("account_created", None, "not a date", "bad_time"),
        ("account_created", None, "business", "bad_account_type"), ("account_created", "b2", "", "bad_account_type"),
        ("account_closed", "b2", "bad", "bad_time"), ("account_closed", "b2", "worse", "bad_time"),
        ("account_transactions", "a1", None, "null_date"), ("account_transactions", "a1", "a1", "unknown_account")], key=repr)
    assert {table: df.count() for table, df in valid.items()} == {
        "account_created": 2, "account_closed": 2, "account_reopened": 2, "account_transactions": 2}
