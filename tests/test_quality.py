from ledgerlens.plans import quality
from ledgerlens.plans.models import ModelSet
from ledgerlens.plans.staging import stage
from tests.cases import GOLDEN_OPTIONS, dirty_sources, golden_sources


def _models(models: ModelSet):
    s = models.staged
    return {
        "stg_account_created": s.created, "stg_account_closed": s.closed,
        "stg_account_reopened": s.reopened, "stg_account_transactions": s.transactions,
        "dim_accounts": models.dim_accounts, "dim_users": models.dim_users,
        "fct_accounts_snapshot_day": models.snapshot, "accounts_daily": models.accounts_daily,
    }


def test_twenty_checks_pass_on_golden_case(spark):
    out = quality.run_checks(_models(ModelSet(golden_sources(spark), GOLDEN_OPTIONS)))
    got = out.collect()
    assert len(got) == 20
    assert all(r.passed for r in got), [r for r in got if not r.passed]
    assert quality.offending_values(_models(ModelSet(golden_sources(spark), GOLDEN_OPTIONS))).count() == 0


def test_dirty_staging_failures(spark):
    staged = stage(dirty_sources(spark))
    models = {"stg_account_created": staged.created, "stg_account_closed": staged.closed,
              "stg_account_reopened": staged.reopened, "stg_account_transactions": staged.transactions}
    selected = [c for c in quality.CHECKS if c.model in models]
    got = {(r.model, r.check_name, r.column_names): r.failures for r in quality.run_checks(models, selected).collect()}
    failing = {k: v for k, v in got.items() if v}
    assert failing == {
        ("stg_account_created", "unique", "account_id"): 1,
        ("stg_account_created", "not_null", "account_id"): 1,
        ("stg_account_created", "accepted_values", "account_type"): 2,
        ("stg_account_closed", "unique_combination", "account_id,closed_at"): 2,
        ("stg_account_closed", "not_null", "closed_at"): 2,
        ("stg_account_reopened", "unique_combination", "account_id,reopened_at"): 1,
        ("stg_account_transactions", "unique_combination", "account_id,transaction_date"): 1,
        ("stg_account_transactions", "unique", "account_transaction_id"): 1,
        ("stg_account_transactions", "not_null", "transaction_date"): 1,
    }
    assert len(got) == 14
    offending = {(r.model, r.check_name, tuple(r.offending_value)): r.n_records
                 for r in quality.offending_values(models, selected).collect()}
    assert offending[("stg_account_closed", "unique_combination", ("b1", "2024-01-11 10:00:00"))] == 2
    assert offending[("stg_account_closed", "unique_combination", ("b2", None))] == 2
    assert offending[("stg_account_closed", "not_null", (None,))] == 2
    assert offending[("stg_account_created", "accepted_values", ("business",))] == 1
    assert offending[("stg_account_created", "accepted_values", ("",))] == 1
