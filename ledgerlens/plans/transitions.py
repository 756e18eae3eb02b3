"""Daily account-state transitions and their long-run distribution."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATES = ("closed", "idle", "active")


def account_state_transition_rates(snapshot: DataFrame) -> DataFrame:
    """``transition_rates`` of single days."""
    day = F.col("date_day")
    return transition_rates(snapshot.withColumns({"first_day": day, "final_day": day}).drop("date_day"))


def transition_rates(spans: DataFrame) -> DataFrame:
    """Counts and probabilities of day-to-day moves between closed, idle and
    active, over accounts whose rows agree on every day.

    A span of equal days stays in its state from each day to the next, so its days
    need not be generated. An account's rows are sorted once, in the partition that
    holds them; repeated rows are then next to each other, as are rows that disagree.
    """
    state = (F.when(~F.col("is_account_open"), F.lit("closed"))
             .when(F.col("is_account_active_last_7_days"), F.lit("active")).otherwise(F.lit("idle")))
    rows = spans.where("account_id is not null and first_day is not null").select(
        "account_id", "first_day", "final_day", state.alias("to_state"), "user_id", "account_created_at")
    account = Window.partitionBy("account_id")
    ordered = account.orderBy("first_day")
    repeats = F.lag("first_day").over(ordered).eqNullSafe(F.col("first_day"))
    # An account's rows of one day differ only if its creation rows do.
    same_creation = (F.lag("user_id").over(ordered).eqNullSafe(F.col("user_id"))
                     & F.lag("account_created_at").over(ordered).eqNullSafe(F.col("account_created_at")))
    steps = (
        rows.withColumns({
            "repeats": repeats, "disagrees": repeats & ~same_creation,
            "from_state": F.lag("to_state").over(ordered), "from_day": F.lag("final_day").over(ordered)})
        .withColumn("left_out", F.max("disagrees").over(account))
        .where("not left_out and not repeats")
    )
    follows = F.coalesce(F.col("from_day") == F.date_sub("first_day", 1), F.lit(False))
    moves = (
        steps.select(F.inline(F.array(
            F.struct("from_state", "to_state", follows.cast("int").alias("days")),
            F.struct(F.col("to_state").alias("from_state"), "to_state", F.datediff("final_day", "first_day").alias("days")))))
        .where("days > 0")
        .groupBy("from_state", "to_state").agg(F.sum("days").alias("transitions"))
    )
    leaving = Window.partitionBy("from_state")
    return moves.withColumn("probability", F.col("transitions") / F.sum("transitions").over(leaving))


STATIONARY_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("probability", T.DoubleType()),
])


def stationary_distribution(spark: SparkSession, rates: DataFrame) -> DataFrame:
    """Stationary distribution p = pP of the transition chain.

    The chain has at most three states, so its matrix (at most nine rows of
    aggregated counts) is brought to the driver and solved there. The result
    is the limit of p0 P^n from p0, the share of each state among the counted
    transitions; P^n is taken by repeated squaring, with a Cesaro mean over
    one more period so periodic chains converge as well.
    """
    entries = rates.select("from_state", "to_state", "transitions", "probability").collect()
    states = sorted({r.from_state for r in entries})
    if not states:
        return spark.createDataFrame([], STATIONARY_SCHEMA)
    index = {s: i for i, s in enumerate(states)}
    n = len(states)
    matrix = np.zeros((n, n))
    start = np.zeros(n)
    for r in entries:
        start[index[r.from_state]] += r.transitions
        if r.to_state in index:
            matrix[index[r.from_state], index[r.to_state]] = r.probability
    start = start / start.sum()
    power = matrix.copy()
    for _ in range(64):
        power = power @ power
        # Rounding errors would double with every squaring.
        power = power / np.maximum(power.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    averaged = sum(np.linalg.matrix_power(matrix, k) for k in range(n)) / n
    p = start @ power @ averaged
    if p.sum() > 0:
        p = p / p.sum()
    return spark.createDataFrame([(s, float(p[index[s]])) for s in states], STATIONARY_SCHEMA)
