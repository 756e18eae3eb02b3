import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import learning
from ledgerlens.plans.staging import stage
from ledgerlens.sources import RawSources


def test_closure_risk_beats_chance_on_held_out_accounts(spark, data_root):
    models = jobs._models(spark, os.path.join(data_root, "sf0.01"))
    _, auc, _ = learning.closure_risk_model(models.snapshot, jobs.LAST_DAY)
    assert auc > 0.55
    scores = jobs.closure_risk_scores(spark, os.path.join(data_root, "sf0.01"))
    got = scores.agg(F.min("closure_risk"), F.max("closure_risk"), F.count_distinct("account_id"), F.count("*")).first()
    assert 0.0 <= got[0] <= got[1] <= 1.0 and got[2] == got[3]


def test_forecast_follows_the_weekday(spark):
    # Made-up feed: one account whose counts follow the weekday number.
    last = dt.date(2024, 12, 31)
    days = [last - dt.timedelta(days=i) for i in range(60)]
    created = spark.createDataFrame([("a", "u", "uk_retail", dt.datetime(2024, 1, 1))],
                                    "account_id_hashed string, user_id_hashed string, account_type string, created_ts timestamp")
    tx = spark.createDataFrame([(d, "a", d.isoweekday()) for d in days],
                               "date date, account_id_hashed string, transactions_num bigint")
    empty = spark.createDataFrame([], "account_id_hashed string, closed_ts string")
    staged = stage(RawSources(created, empty, empty.withColumnRenamed("closed_ts", "reopened_ts"), tx))
    out = learning.transaction_volume_forecast(staged, last, horizon_days=14).collect()
    assert len(out) == 14
    for row in out:
        assert row.forecast_transactions == pytest.approx(row.forecast_day.isoweekday())


def test_segments_cover_every_user_once(spark, data_root):
    segments = jobs.user_segments(spark, os.path.join(data_root, "sf0.01"))
    got = segments.agg(F.count("*"), F.count_distinct("user_id"), F.max("segment")).first()
    assert got[0] == got[1] and got[2] <= 3
