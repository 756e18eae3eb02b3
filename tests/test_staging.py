import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions import surrogate_key
from ledgerlens.plans import staging
from tests.cases import dirty_sources, golden_sources


def test_surrogate_key_examples(spark):
    df = spark.createDataFrame([("2024-01-02", "a1"), (None, "a1")], "d string, a string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("d"), F.col("a"))).collect()]
    assert keys == ["5598be2a2584d68eeeece56251136777", "f267461648f19edca78c02f96f54a1ec"]


def test_created_keeps_every_row_and_reads_text(spark):
    raw = dirty_sources(spark)
    out = staging.stg_account_created(raw.account_created)
    assert out.columns == ["account_id", "user_id", "account_type", "created_at"]
    got = sorted(out.collect(), key=lambda r: (r.account_id or "", r.created_at or dt.datetime.min))
    assert len(got) == 4
    assert got[0].account_id is None and got[0].created_at is None and got[0].account_type == "business"
    b2 = [r for r in got if r.account_id == "b2"][0]
    assert b2.account_type == "" and b2.user_id is None
    assert b2.created_at == dt.datetime(2024, 1, 11, 1, 30)


def test_default_type_for_null(spark):
    out = staging.stg_account_created(golden_sources(spark).account_created)
    assert out.where("account_id = 'a3'").first().account_type == "unassigned"


def test_closed_dedupes_on_raw_text(spark):
    out = staging.stg_account_closed(dirty_sources(spark).account_closed)
    b1 = out.where("account_id = 'b1'").collect()
    assert len(b1) == 2 and b1[0].closed_at == b1[1].closed_at == dt.datetime(2024, 1, 11, 10)
    b2 = out.where("account_id = 'b2'").collect()
    assert len(b2) == 2 and all(r.closed_at is None for r in b2)
    golden = staging.stg_account_closed(golden_sources(spark).account_closed)
    assert golden.count() == 6


def test_reopened_keeps_repeats_unless_deduplicated(spark):
    raw = dirty_sources(spark).account_reopened
    assert staging.stg_account_reopened(raw).count() == 2
    assert staging.stg_account_reopened_deduplicated(raw).count() == 1


def test_transactions_text_casts(spark):
    out = staging.stg_account_transactions(dirty_sources(spark).account_transactions)
    assert out.columns == ["account_transaction_id", "account_id", "number_of_transactions", "transaction_date"]
    got = {(r.account_id, r.number_of_transactions): r for r in out.collect()}
    assert got[("b1", 2)].account_transaction_id == got[("b1", None)].account_transaction_id
    big = got[("a1", 3000000000)]
    assert big.account_transaction_id == "f267461648f19edca78c02f96f54a1ec" and big.transaction_date is None


def test_instant_text_rules(spark):
    # Made-up spellings covering each accepted and rejected form.
    cases = [
        ("2024-01-10 00:00:00", dt.datetime(2024, 1, 10)),
        ("  2024-01-10T10:00:00Z ", dt.datetime(2024, 1, 10, 10)),
        ("2024-02-06T09:20:31.652435-05:00", dt.datetime(2024, 2, 6, 14, 20, 31, 652435)),
        ("2024-11-07T04:55:37.544176+01:00", dt.datetime(2024, 11, 7, 3, 55, 37, 544176)),
        ("2024-02-30 10:00:00", None),
        ("2024-01-01 24:00:00", None),
        ("2024", None),
        ("", None),
        ("10/01/2024 10:00:00", None),
        ("2024-1-5 10:00:00", None),
        ("yesterday", None),
    ]
    raw = spark.createDataFrame([("x", s) for s, _ in cases], "account_id_hashed string, reopened_ts string")
    out = staging.stg_account_reopened(raw).collect()
    assert [r.reopened_at for r in out] == [want for _, want in cases]
