"""The account type summary over reported totals, and the snapshot by month."""

from ledgerlens import jobs
from ledgerlens.options import RunOptions
from ledgerlens.plans import accounts
from ledgerlens.plans.models import ModelSet
from tests.cases import GOLDEN_OPTIONS, golden_sources, rows


def test_reported_totals_beside_plain_ones(spark):
    models = ModelSet(golden_sources(spark), GOLDEN_OPTIONS)
    found = {r.account_type: r for r in accounts.account_type_summary_reported(models.staged).collect()}
    # Account a2 has two different closures and two reopenings, so its eight transactions count four times.
    pot = found["uk_retail_pot"]
    assert (pot.accounts, pot.total_transactions, pot.true_transactions, pot.inflation) == (1, 32, 8, 4.0)
    retail = found["uk_retail"]
    assert (retail.accounts, retail.accounts_with_transactions, retail.mean_transactions, retail.inflation) == (2, 1, 7.0, 1.0)
    assert found["uk_retail_joint"][3:] == (0, None, None, None, None)
    plain = ModelSet(golden_sources(spark), RunOptions(as_of=GOLDEN_OPTIONS.as_of, fan_out=False)).dim_accounts
    assert {(r[0], r[1], r[2], r[3], r[4]) for r in accounts.account_type_summary(plain).collect()} == {
        (r[0], r[1], r[2], r[3], r[6]) for r in found.values()}


def test_snapshot_by_month_holds_the_snapshot_and_is_pruned(spark, sf0001):
    for _ in range(2):
        stored = jobs.snapshot_partitioned_by_month(spark, sf0001)
    snapshot = jobs._models(spark, sf0001).snapshot
    assert stored.columns == [*snapshot.columns, "month"]
    assert stored.count() == snapshot.count()
    assert stored.drop("month").exceptAll(snapshot).isEmpty()
    assert stored.where("not month <=> trunc(date_day, 'month')").isEmpty()
    assert len(stored.where("month = '2024-03-01'").inputFiles()) <= len(stored.inputFiles())
    plan = stored.where("month = '2024-03-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
