import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.options import REPORTING_AS_OF
from ledgerlens.plans import marts
from ledgerlens.plans.staging import stg_account_closed, stg_account_reopened
from ledgerlens.sources import read_sources
from ledgerlens.streaming import jobs as stream_jobs


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_feeds(spark, data_root):
    """The small tables rewritten as several files each, in shuffled order,
    so streams arrive in several interleaved batches."""
    out = tempfile.mkdtemp(prefix="ledgerlens-feeds-")
    raw = read_sources(spark, os.path.join(data_root, "sf0.001"))
    for name, df in raw.as_dict().items():
        df.orderBy(F.rand(7)).repartition(3).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_stream_daily_totals(spark, split_feeds):
    got = stream_jobs.transactions_daily_totals(spark, split_feeds, schema="s1", files_per_batch=1)
    _same(got, jobs.transactions_daily_totals(spark, split_feeds))


def test_stream_open_status(spark, split_feeds):
    got = stream_jobs.account_open_status(spark, split_feeds, schema="s2", files_per_batch=1)
    raw = read_sources(spark, split_feeds)
    closed = stg_account_closed(raw.account_closed).groupBy("account_id").agg(F.max("closed_at").alias("last_closed_at"))
    reopened = stg_account_reopened(raw.account_reopened).groupBy("account_id").agg(
        F.max("reopened_at").alias("last_reopened_at"))
    want = closed.join(reopened, "account_id", "full").where("account_id is not null").withColumn(
        "is_open", marts.is_open(F.col("last_closed_at"), F.col("last_reopened_at")))
    _same(got, want.select(got.columns))


def test_stream_dimension_and_snapshot(spark, split_feeds):
    dim = stream_jobs.dim_accounts_upsert(spark, split_feeds, schema="s3", as_of=REPORTING_AS_OF, files_per_batch=1)
    _same(dim, jobs.dim_accounts(spark, split_feeds))
    snap = stream_jobs.snapshot_update(spark, split_feeds, REPORTING_AS_OF, schema="s4", files_per_batch=1)
    _same(snap, jobs.fct_accounts_snapshot_day(spark, split_feeds))
    # A rerun resumes from saved progress and changes nothing.
    again = stream_jobs.snapshot_update(spark, split_feeds, REPORTING_AS_OF, schema="s4")
    _same(again, jobs.fct_accounts_snapshot_day(spark, split_feeds))


def test_stream_quarantine(spark, split_feeds):
    got = stream_jobs.quarantine_sink(spark, split_feeds, schema="s5", files_per_batch=1)
    _same(got, jobs.quarantine_invalid_source_rows(spark, split_feeds))
