"""What moves between tasks: an account's events do, once; its days do not."""

import re

import pytest

from ledgerlens import jobs
from ledgerlens.options import REPORTING
from ledgerlens.plans import activity, marts, retention, transitions
from ledgerlens.plans.models import ModelSet
from ledgerlens.sources import write_table
from ledgerlens.streaming import jobs as stream_jobs
from tests.cases import GOLDEN_OPTIONS, d, golden_sources, rows


def shuffled_by(df):
    """The columns of every hash shuffle in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+)#\d+", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


@pytest.mark.parametrize("report", [
    lambda models: activity.daily_account_status_counts(models.accounts_daily),
    lambda models: activity.daily_active_users_7d(models.accounts_daily),
    lambda models: activity.active_users_by_period(models.accounts_daily),
    lambda models: transitions.account_state_transition_rates(models.snapshot),
])
def test_days_fold_per_account_before_they_are_shuffled(spark, report):
    keys = shuffled_by(report(ModelSet(golden_sources(spark), GOLDEN_OPTIONS)))
    assert keys and not any("date_day" in k and {"account_id", "id"} & set(k) for k in keys)


def test_a_task_gets_at_most_a_million_account_days(spark):
    groups = spark.range(3000).selectExpr("string(id) AS account_id", "timestamp'2010-01-01' AS created_at", "1L AS copies")
    partitions, _ = marts.snapshot_partitions(groups, REPORTING)
    assert 3000 * 5479 / partitions < 1_000_000


def test_rows_of_a_user_fold_before_they_are_compared(spark):
    rows = spark.createDataFrame([("u1",), ("u1",), ("u2",), (None,)], "user string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = retention.named_users(rows, "user", spark.createDataFrame([("u1",), ("u3",)], "user_id string"))
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Join LeftSemi") < plan.index("Aggregate")
        assert [r.user_id for r in found.collect()] == ["u1"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_days_are_not_shuffled_to_their_users(spark):
    models = ModelSet(golden_sources(spark), GOLDEN_OPTIONS)
    keys = shuffled_by(activity.user_daily_status(activity.days_by_user(models.snapshot_spans, 5), "month"))
    assert ["user_id", "month"] in keys and not any("date_day" in k for k in keys)


def test_a_table_is_written_by_month_without_sorting_its_days(spark, tmp_path):
    models = ModelSet(golden_sources(spark), GOLDEN_OPTIONS)
    for table, frame in models.raw.as_dict().items():
        frame.write.parquet(str(tmp_path / f"{table}.parquet"))
    written = []

    def plan_of(days, *args, **kwargs):
        written.append((days._jdf.queryExecution().optimizedPlan().toString(), spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write_table(days, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "write_table", plan_of)
        found = jobs.snapshot_partitioned_by_month(spark, str(tmp_path))
    [(plan, writers)] = written
    assert plan.index("Generate explode(sequence(first_day") < plan.index("RebalancePartitions") and int(writers) > 0
    assert found.where("not month <=> trunc(date_day, 'month')").isEmpty()
    assert found.count() == jobs.fct_accounts_snapshot_day(spark, str(tmp_path)).count()


def test_streamed_days_are_generated_where_they_are_written(spark, tmp_path, monkeypatch):
    sources = golden_sources(spark)
    for table, frame in sources.as_dict().items():
        frame.write.parquet(str(tmp_path / f"{table}.parquet"))
    plans, upsert = [], stream_jobs._upsert

    def noted(session, days, *args):
        plans.append(days._jdf.queryExecution().optimizedPlan().toString())
        upsert(session, days, *args)

    monkeypatch.setattr(stream_jobs, "_upsert", noted)
    found = stream_jobs.snapshot_update(spark, str(tmp_path), GOLDEN_OPTIONS.as_of, prefix="streamed_layout")
    assert plans and all(p.index("Generate explode(sequence(first_day") < p.index("RebalancePartitions") for p in plans)
    assert rows(found) == rows(ModelSet(sources, GOLDEN_OPTIONS).snapshot)
