"""Erasing expired users, on made-up accounts."""

from ledgerlens.plans import retention
from ledgerlens.sources import RawSources, read_sources
from tests.cases import GOLDEN_OPTIONS, golden_sources, rows, t


def test_expired_users_are_erased_and_shared_accounts_keep_their_events(spark):
    raw = golden_sources(spark)
    # u3 has closed a5 and a6, but a6 also belongs to u1 and a7 to nobody known.
    created = spark.createDataFrame([("a6", "u3", None, t("01-02 09:00")), ("a6", "u1", None, t("01-02 09:00")),
                                     ("a7", None, None, t("01-02 09:00"))], raw.account_created.schema)
    closed = spark.createDataFrame([("a6", "2024-01-05 00:00:00"), ("a7", "2024-01-05 00:00:00"), (None, None)],
                                   raw.account_closed.schema)
    raw = RawSources(raw.account_created.union(created), raw.account_closed.union(closed),
                     raw.account_reopened, raw.account_transactions)
    before = GOLDEN_OPTIONS.as_of
    assert rows(retention.purge(spark, raw, before, "retained", GOLDEN_OPTIONS)) == [
        ("account_closed", 10, 1, 9), ("account_created", 8, 2, 6), ("account_reopened", 3, 0, 3),
        ("account_transactions", 7, 0, 7)]
    assert spark.table("retained.dim_users").where("user_id = 'u3'").isEmpty()
    assert spark.table("retained.account_closed").where("account_id_hashed = 'a6'").count() == 1
    purged = read_sources(spark, "catalog:retained")
    assert retention.expired_users(purged, before).isEmpty()
