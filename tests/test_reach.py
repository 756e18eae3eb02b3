"""Estimates for spans of months against exact counts, on made-up account-days."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.plans import reach

MONTHS = [dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
SCHEMA = "user_id string, account_type string, date_day date, number_of_transactions long"


def test_every_span_counts_a_user_once(spark):
    # Users have several months and types. In December nobody has a row, in March
    # nobody transacts, and type z never does. A count of zero is a transaction row.
    n = F.col("id")
    days = spark.range(30_000).select(
        F.concat(F.lit("u"), n % 7_000).alias("user_id"), F.element_at(F.array(F.lit("x"), F.lit("y")), (n % 2 + 1).cast("int")).alias("account_type"),
        F.element_at(F.array(*(F.lit(MONTHS[i]) for i in (0, 2, 3))), (n % 3 + 1).cast("int")).alias("date_day"),
        F.lit(0).cast("long").alias("number_of_transactions"))
    quiet = spark.createDataFrame([("u1", "z", dt.date(2024, 3, 31), None), ("u2", "x", None, 5)], SCHEMA)
    days = days.union(quiet)
    found = {tuple(r)[:3]: r.users_estimate for r in reach.reach_by_month_span(reach.monthly_user_summaries(days)).collect()}
    seen = [(r.user_id, r.account_type, r.date_day.replace(day=1)) for r in days.collect() if r.date_day and r.number_of_transactions is not None]
    assert len(found) == 4 * 15
    for (kind, first, last), estimate in found.items():
        exact = len({u for u, t, m in seen if first <= m <= last and kind in (t, "all")})
        assert abs(estimate - exact) <= 0.05 * exact, (kind, first, last, exact, estimate)
    assert found["all", MONTHS[1], MONTHS[1]] == found["z", MONTHS[0], MONTHS[4]] == 0 < found["y", MONTHS[0], MONTHS[0]]


def test_no_days_give_no_spans(spark):
    days = spark.createDataFrame([], SCHEMA)
    assert reach.reach_by_month_span(reach.monthly_user_summaries(days)).isEmpty()
