"""Reports over the account dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans import marts
from ledgerlens.plans.staging import Staged

DIM_KEY = ["account_id", "user_id", "account_type", "account_created_at"]


def churned_users(dim_accounts: DataFrame) -> DataFrame:
    """Users all of whose dimension rows are closed, with their last closure."""
    return (
        dim_accounts.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max(F.col("is_account_open").cast("int")).alias("any_open"),
            F.count_distinct("account_id").alias("accounts"),
            F.max("account_last_closed_at").alias("last_closed_at"),
        )
        .where(F.col("any_open") == 0)
        .select("user_id", "accounts", "last_closed_at")
    )


def fan_out_inflation_audit(staged: Staged) -> DataFrame:
    """Dimension rows whose reported total differs from the plain sum.

    Both totals come from the same per-account aggregate, so no join of the
    two dimension variants is needed.
    """
    rows = marts.dim_accounts_with_true_totals(staged)
    return rows.where(
        F.col("true_total").isNotNull() & (F.col("true_total") != 0)
        & (F.col("total_account_transactions") != F.col("true_total"))
    ).select(
        *DIM_KEY,
        F.col("total_account_transactions").alias("reported_total"),
        "true_total",
        F.expr("total_account_transactions div true_total").alias("inflation_factor"),
    )


def account_type_summary(dim_true: DataFrame) -> DataFrame:
    """Per account type: accounts, open ones, ones with transactions, and the
    total and mean of the plain lifetime totals."""
    total = F.col("total_account_transactions")
    return dim_true.groupBy("account_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(F.col("is_account_open"), F.lit(1))).alias("open_accounts"),
        F.count(total).alias("accounts_with_transactions"),
        F.sum(total).alias("total_transactions"),
        F.avg(total).alias("mean_transactions"),
    )


def account_type_summary_reported(staged: Staged) -> DataFrame:
    """Per account type: the summary over reported lifetime totals, with the sum
    of the plain totals and how many times larger the reported sum is."""
    total = F.col("total_account_transactions")
    return marts.dim_accounts_with_true_totals(staged).groupBy("account_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if("is_account_open").alias("open_accounts"),
        F.count(total).alias("accounts_with_transactions"),
        F.sum(total).alias("total_transactions"),
        F.avg(total).alias("mean_transactions"),
        F.sum("true_total").alias("true_transactions"),
    ).withColumn("inflation", F.when(F.col("true_transactions") != 0, F.col("total_transactions") / F.col("true_transactions")))


def approx_transaction_quantiles(dim_true: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per account type: median, 90th and 99th percentile of the plain
    lifetime totals, from mergeable quantile sketches (rank error at most
    n / accuracy)."""
    total = F.col("total_account_transactions")
    quantiles = F.percentile_approx(total, [0.5, 0.9, 0.99], accuracy)
    return (
        dim_true.where(total.isNotNull())
        .groupBy("account_type")
        .agg(F.count(F.lit(1)).alias("accounts"), quantiles.alias("q"))
        .select("account_type", "accounts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def dim_vs_snapshot_status_mismatch(dim_accounts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Accounts with one dimension row whose open flag differs from the flag
    on their latest snapshot row (NULL day earliest)."""
    single = (
        dim_accounts.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n"), F.first("is_account_open").alias("dim_is_open"))
        .where(F.col("n") == 1)
    )
    order = F.struct(F.coalesce("date_day", F.lit("0001-01-01").cast("date")).alias("day"),
                     F.col("account_created_at").alias("created"))
    latest = (
        snapshot.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max_by(F.struct(F.col("is_account_open").alias("open"), F.col("date_day").alias("day")), order)
             .alias("last"))
    )
    return (
        single.join(latest, "account_id")
        .where(F.col("dim_is_open") != F.col("last.open"))
        .select("account_id", "dim_is_open", F.col("last.open").alias("snapshot_is_open"),
                F.col("last.day").alias("snapshot_day"))
    )
