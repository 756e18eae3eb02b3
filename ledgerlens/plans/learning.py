"""Scores, forecasts and segments learned from the models, with Spark ML.

Features are built with DataFrame aggregates per account or user (the
snapshot is partitioned by account, so they need no extra shuffle), and the
estimators are Spark ML's distributed ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.staging import Staged
from ledgerlens.session import checkpoint_dir


def _materialized(df: DataFrame) -> DataFrame:
    """Write a training frame (one row per account or user) to the shared
    checkpoint folder, so iterative fits reread it instead of recomputing the
    snapshot, and a lost executor does not restart the lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fit_until_stable(estimator, data: DataFrame, iterations: str, limit: int = 100):
    """Fit with a higher limit for as long as the limit is what ended the fit;
    ``iterations`` names the count in the model's summary."""
    while True:
        model = estimator.copy({estimator.maxIter: limit}).fit(data)
        if getattr(model.summary, iterations) < limit:
            return model
        limit *= 4


# Closures are predicted for this many days ahead.
HORIZON_DAYS = 30

RISK_FEATURES = ["age_days", "log_to_date", "log_last_7", "is_active", "days_since_tx", "closures", "reopenings"]


def _account_features(snapshot: DataFrame, day: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per account open on ``day``: activity and history features as of that day, and
    as ``label`` whether it has a closed row in the ``horizon_days`` days after it.

    All of them come from one pass over the account's rows.
    """
    date, is_open = F.col("date_day"), F.col("is_account_open")
    known, later = date <= F.lit(day), date.between(day + dt.timedelta(days=1), day + dt.timedelta(days=horizon_days))
    today = (date == F.lit(day)) & is_open

    def times(name: str) -> Column:
        return F.size(F.collect_set(F.when(known, F.col(name)))).cast("double")

    found = snapshot.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max(today).alias("listed"),
        F.first(F.when(today, F.col("user_id")), ignorenulls=True).alias("user_id"),
        F.min(F.when(today, F.to_date("account_created_at"))).alias("created_day"),
        F.max(F.when(today, F.col("number_of_account_transactions_to_date"))).alias("to_date"),
        F.max(F.when(today, F.col("number_of_account_transactions_last_7_days"))).alias("last_7"),
        F.max(F.when(today, F.col("is_account_active_last_7_days").cast("double"))).alias("is_active"),
        F.max(F.when(known & F.col("number_of_transactions").isNotNull(), date)).alias("last_tx_day"),
        times("account_last_closed_at").alias("closures"),
        times("account_last_reopened_at").alias("reopenings"),
        F.coalesce(F.max(F.when(later & ~is_open, F.lit(1.0))), F.lit(0.0)).alias("label"),
    )
    return found.where("listed").select(
        "account_id", "user_id",
        F.datediff(F.lit(day), "created_day").cast("double").alias("age_days"),
        F.log1p(F.greatest(F.coalesce("to_date", F.lit(0)), F.lit(0))).alias("log_to_date"),
        F.log1p(F.greatest(F.coalesce("last_7", F.lit(0)), F.lit(0))).alias("log_last_7"),
        "is_active",
        F.coalesce(F.datediff(F.lit(day), "last_tx_day"), F.lit(10_000)).cast("double").alias("days_since_tx"),
        "closures", "reopenings", "label",
    )


def closure_risk_model(snapshot: DataFrame, last_day: dt.date, horizon_days: int = HORIZON_DAYS, seed: int = 7):
    """Train a logistic regression on accounts open ``horizon_days`` before
    ``last_day``, labelled by whether they closed within the horizon.

    Returns (model, held-out area under ROC, assembler); a fifth of the
    training accounts, chosen by id hash, is held out.
    """
    train_day = last_day - dt.timedelta(days=horizon_days)
    labelled = _account_features(snapshot, train_day, horizon_days)
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
    data = _materialized(assembler.transform(labelled).withColumn(
        "fold", F.pmod(F.xxhash64("account_id", F.lit(seed)), F.lit(5))))
    train, held_out = data.where(F.col("fold") != 0), data.where(F.col("fold") == 0)
    model = _fit_until_stable(LogisticRegression(regParam=0.01, labelCol="label"), train, "totalIterations")
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    return model, auc, assembler


def closure_risk_scores(snapshot: DataFrame, last_day: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per account open on ``last_day``: the learned probability of closing
    within the next ``horizon_days`` days."""
    model, _, assembler = closure_risk_model(snapshot, last_day, horizon_days)
    scored = model.transform(assembler.transform(_account_features(snapshot, last_day)))
    return scored.select("account_id", "user_id", vector_to_array("probability")[1].alias("closure_risk"),
                         *RISK_FEATURES)


def daily_type_totals(staged: Staged, last_day: dt.date) -> DataFrame:
    """Plain daily transaction totals per account type of known accounts, up
    to ``last_day`` (types from each account's earliest creation row)."""
    types = (
        staged.created.where(F.col("account_id").isNotNull())
        .groupBy("account_id").agg(F.min(F.struct(F.coalesce("created_at", F.lit("9999-12-31").cast("timestamp")),
                                                  "account_type")).alias("first"))
        .select("account_id", F.col("first.account_type").alias("account_type"))
    )
    daily = (
        staged.transactions.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull()
                                  & (F.col("transaction_date") <= F.lit(last_day)))
        .groupBy("account_id", "transaction_date").agg(F.sum("number_of_transactions").alias("n"))
    )
    return daily.join(types, "account_id").groupBy("account_type", F.col("transaction_date").alias("day")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("transactions"))


def transaction_volume_forecast(staged: Staged, last_day: dt.date, horizon_days: int = 28,
                                half_life_days: int = 28) -> DataFrame:
    """Forecast per account type and day for ``horizon_days`` after ``last_day``.

    A day's forecast is the mean of the same weekday over the whole feed, days
    without rows counting as zero, where a day's weight halves with every
    ``half_life_days`` of age. A type without transactions is forecast zero.
    """
    totals = daily_type_totals(staged, last_day)
    types = staged.created.where(F.col("account_id").isNotNull()).select("account_type").distinct()
    spans = types.join(totals.groupBy("account_type").agg(F.min("day").alias("first_day")), "account_type", "left")
    first_day = F.least(F.coalesce("first_day", F.lit(last_day)), F.date_sub(F.lit(last_day), 6))
    calendar = spans.select("account_type", F.explode(F.sequence(first_day, F.lit(last_day))).alias("day"))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last_day), "day") / half_life_days)
    profile = (
        calendar.join(totals, ["account_type", "day"], "left").fillna(0, ["transactions"]).withColumn("weight", weight)
        .groupBy("account_type", F.dayofweek("day").alias("weekday"))
        .agg((F.sum(F.col("weight") * F.col("transactions")) / F.sum("weight")).alias("forecast_transactions"))
    )
    horizon = types.select("account_type", F.explode(F.sequence(
        F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=horizon_days)))).alias("forecast_day"))
    return horizon.withColumn("weekday", F.dayofweek("forecast_day")).join(profile, ["account_type", "weekday"]).select(
        "account_type", "forecast_day", "forecast_transactions")


SEGMENT_FEATURES = ["accounts", "open_share", "active_share", "tenure_days", "pot_share", "joint_share",
                    "log_transactions"]


def user_features(staged: Staged, dim_users: DataFrame, dim_true: DataFrame, last_day: dt.date) -> DataFrame:
    mix = (
        staged.created.where(F.col("user_id").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("user_id").agg(
            F.count_distinct("account_id").alias("n"),
            F.count_distinct(F.when(F.col("account_type") == "uk_retail_pot", F.col("account_id"))).alias("pots"),
            F.count_distinct(F.when(F.col("account_type") == "uk_retail_joint", F.col("account_id"))).alias("joints"),
        )
    )
    totals = dim_true.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("total_account_transactions").alias("transactions"))
    users = dim_users.where(F.col("user_id").isNotNull() & (F.col("total_accounts_opened") > 0))
    return users.join(mix, "user_id").join(totals, "user_id", "left").select(
        "user_id",
        F.col("total_accounts_opened").cast("double").alias("accounts"),
        (F.col("total_open_accounts") / F.col("total_accounts_opened")).alias("open_share"),
        (F.col("total_active_accounts_last_7_days") / F.col("total_accounts_opened")).alias("active_share"),
        F.coalesce(F.datediff(F.lit(last_day), F.to_date("first_account_created_at")), F.lit(0)).cast("double")
        .alias("tenure_days"),
        (F.col("pots") / F.col("n")).alias("pot_share"),
        (F.col("joints") / F.col("n")).alias("joint_share"),
        F.log1p(F.greatest(F.coalesce("transactions", F.lit(0)), F.lit(0))).alias("log_transactions"),
    )


def user_segments(features: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster users on standardised features with k-means, iterating until
    the centres move less than the tolerance."""
    assembled = _materialized(VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features").transform(features))
    scaled = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True).fit(assembled).transform(
        assembled)
    model = _fit_until_stable(KMeans(k=k, seed=seed, tol=1e-6), scaled, "numIter")
    return model.transform(scaled).select("user_id", F.col("prediction").cast("long").alias("segment"),
                                          *SEGMENT_FEATURES)
