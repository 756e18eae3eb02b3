"""How many users transact in any span of months, from small stored summaries.

A summary is a sketch of distinct users. Sketches merge without counting a user
twice, so one per month and account type answers every span, and a new month adds
only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_start

#: Sketches have 2^14 registers: estimates are off by 0.8 % as a rule, and take 16 KB.
SKETCH_SIZE = 14

ALL_TYPES = "all"


def monthly_user_summaries(accounts_daily: DataFrame) -> DataFrame:
    """``month, account_type, users``: a sketch of the users with a transaction row, empty
    where there are none. The type ``all`` covers every type."""
    user = F.when(F.col("number_of_transactions").isNotNull(), F.col("user_id"))
    by_type = accounts_daily.where("date_day is not null").groupBy(month_start(F.col("date_day")).alias("month"), "account_type").agg(
        F.hll_sketch_agg(user, SKETCH_SIZE).alias("users"))
    every = by_type.groupBy("month").agg(F.hll_union_agg("users").alias("users"))
    return by_type.unionByName(every.withColumn("account_type", F.lit(ALL_TYPES)))


def reach_by_month_span(summaries: DataFrame) -> DataFrame:
    """Per account type and span of months: the estimated number of distinct users.

    A month's sketch is handed to each span start up to that month, where a running
    union gives the spans one after the other. Months without a summary add nobody.
    """
    first, last = (F.lit(month).cast("date") for month in summaries.agg(F.min("month"), F.max("month")).first())
    one_month = F.expr("INTERVAL 1 MONTH")
    calendar = summaries.select("account_type").distinct().withColumn("month", F.explode(F.sequence(first, last, one_month)))
    known = summaries.select(F.col("account_type").alias("of_type"), F.col("month").alias("of_month"), "users")
    months = calendar.join(known, F.col("account_type").eqNullSafe(F.col("of_type")) & (F.col("month") == F.col("of_month")), "left")
    starts = months.select("account_type", "month", "users", F.explode(F.sequence(first, "month", one_month)).alias("first_month"))
    so_far = Window.partitionBy("account_type", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    union = starts.withColumn("union", F.hll_union_agg("users").over(so_far))
    return union.select("account_type", "first_month", F.col("month").alias("last_month"),
                        F.coalesce(F.hll_sketch_estimate("union"), F.lit(0)).cast("double").alias("users_estimate"))
