"""The project's twenty declared data checks on the built models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import checks

ACCOUNT_TYPES = ("unassigned", "uk_retail", "uk_retail_pot", "uk_retail_joint")


@dataclass(frozen=True)
class Check:
    model: str
    check_name: str
    columns: tuple[str, ...]

    @property
    def column_names(self) -> str:
        return ",".join(self.columns)

    def offending(self, df: DataFrame, *by: str) -> DataFrame:
        """Values that fail, for each value of the columns ``by``."""
        if self.check_name == "unique":
            return checks.unique(df, self.columns[0], *by)
        if self.check_name == "not_null":
            return checks.not_null(df, self.columns[0], *by)
        if self.check_name == "accepted_values":
            return checks.accepted_values(df, self.columns[0], ACCOUNT_TYPES, *by)
        if self.check_name == "unique_combination":
            return checks.unique_combination(df, self.columns, *by)
        raise ValueError(self.check_name)

    def failures(self, offending: DataFrame) -> DataFrame:
        """One row with the failure count: offending rows for not_null,
        offending values or tuples otherwise."""
        if self.check_name == "not_null":
            measure = F.coalesce(F.sum(checks.N_RECORDS), F.lit(0)).cast("long")
        else:
            measure = F.count(F.lit(1))
        return offending.agg(measure.alias("failures"))


# The checks declared on each model, in declaration order.
CHECKS = (
    Check("stg_account_created", "unique", ("account_id",)),
    Check("stg_account_created", "not_null", ("account_id",)),
    Check("stg_account_created", "accepted_values", ("account_type",)),
    Check("stg_account_closed", "not_null", ("account_id",)),
    Check("stg_account_closed", "not_null", ("closed_at",)),
    Check("stg_account_closed", "unique_combination", ("account_id", "closed_at")),
    Check("stg_account_reopened", "not_null", ("account_id",)),
    Check("stg_account_reopened", "not_null", ("reopened_at",)),
    Check("stg_account_reopened", "unique_combination", ("account_id", "reopened_at")),
    Check("stg_account_transactions", "unique", ("account_transaction_id",)),
    Check("stg_account_transactions", "not_null", ("account_transaction_id",)),
    Check("stg_account_transactions", "not_null", ("account_id",)),
    Check("stg_account_transactions", "not_null", ("transaction_date",)),
    Check("stg_account_transactions", "unique_combination", ("account_id", "transaction_date")),
    Check("dim_accounts", "unique", ("account_id",)),
    Check("dim_accounts", "not_null", ("account_id",)),
    Check("dim_users", "unique", ("user_id",)),
    Check("dim_users", "not_null", ("user_id",)),
    Check("fct_accounts_snapshot_day", "unique_combination", ("date_day", "account_id")),
    Check("accounts_daily", "unique_combination", ("date_day", "account_id")),
)


def _labelled(check: Check, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(check.model).alias("model"),
        F.lit(check.check_name).alias("check_name"),
        F.lit(check.column_names).alias("column_names"),
        *df.columns,
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def run_checks(models: dict[str, DataFrame], selected=CHECKS) -> DataFrame:
    """One row per check: model, check_name, column_names, failures, passed.

    All checks form one plan, so shared scans and shuffles of a model are
    reused; offending rows stay on the executors and only counts come back.
    """
    rows = [_labelled(c, c.failures(c.offending(models[c.model]))) for c in selected]
    return _union(rows).withColumn("passed", F.col("failures") == 0)


def offending_values(models: dict[str, DataFrame], selected=CHECKS) -> DataFrame:
    """For each failing check, its offending values or tuples with row counts."""
    rows = [_labelled(c, c.offending(models[c.model])) for c in selected]
    return _union(rows).select("model", "check_name", "column_names", checks.OFFENDING, checks.N_RECORDS)
