import datetime as dt
import os

import numpy as np
import pytest

from ledgerlens import jobs
from ledgerlens.plans import activity, marts, transitions
from ledgerlens.plans.staging import stage
from ledgerlens.sources import RawSources, read_sources, write_table
from tests.cases import rows

CREATED = "account_id_hashed string, user_id_hashed string, account_type string, created_ts timestamp"


@pytest.fixture
def one_account(spark):
    """Made-up feeds: one account, created on 2024-12-10, without events."""
    created = spark.createDataFrame([("a", "u", "uk_retail", dt.datetime(2024, 12, 10, 9, tzinfo=dt.timezone.utc))], CREATED)
    closed = spark.createDataFrame([], "account_id_hashed string, closed_ts string")
    transactions = spark.createDataFrame([], "date date, account_id_hashed string, transactions_num bigint")
    return RawSources(created, closed, closed.withColumnRenamed("closed_ts", "reopened_ts"), transactions)


def test_table_is_written_over_files_of_a_stopped_write(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS reruns")
    folder = spark.catalog.getDatabase("reruns").locationUri
    spark.range(3).write.parquet(f"{folder}/numbers")
    for count in (4, 5):
        name = write_table(spark.range(count), "numbers", spark, "reruns")
        assert spark.table(name).count() == count
    assert not spark.catalog.tableExists("reruns.numbers__new")


def test_dormant_account_with_two_users_is_listed_once(spark, data_root):
    snapshot = jobs._models(spark, os.path.join(data_root, "odd")).snapshot
    found = activity.dormant_open_accounts(snapshot, jobs.LAST_DAY).groupBy("account_id").count()
    assert found.where("count > 1").isEmpty() and found.count() > 50


def test_status_instant_is_utc():
    assert jobs.STATUS_INSTANT.utcoffset() == dt.timedelta(0)


def test_stationary_distribution_of_random_chains(spark):
    rng = np.random.default_rng(0)
    for _ in range(5):
        counts = rng.integers(1, 10**6, (3, 3))
        rows = [(a, b, int(counts[i, j]), float(counts[i, j] / counts[i].sum()))
                for i, a in enumerate(transitions.STATES) for j, b in enumerate(transitions.STATES)]
        rates = spark.createDataFrame(rows, "from_state string, to_state string, transitions long, probability double")
        found = {r.state: r.probability for r in transitions.stationary_distribution(spark, rates).collect()}
        p = np.array([found[s] for s in transitions.STATES])
        assert p == pytest.approx(p @ (counts / counts.sum(axis=1, keepdims=True)), abs=1e-9) and p.sum() == pytest.approx(1)


def test_jobs_that_continue_keep_each_location_apart(spark, data_root):
    """A second location, here with fewer rows, must not get the first one's results."""
    for folder in ("odd", "sf0.001"):
        location = os.path.join(data_root, folder)
        status = rows(jobs.stream_account_open_status(spark, location))
        latest = marts.account_event_summary(stage(read_sources(spark, location))).where("n_closures + n_reopenings > 0")
        assert [r[:3] for r in status] == rows(latest.select("account_id", "account_last_closed_at", "account_last_reopened_at"))
    assert jobs.snapshot_incremental_append(spark, location).count() == 30261
