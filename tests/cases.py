"""Small hand-built inputs with outputs derived by hand from the model rules.

All ids and times are made up for the tests.
"""

import datetime as dt

from ledgerlens.options import RunOptions
from ledgerlens.sources import RawSources

GOLDEN_OPTIONS = RunOptions(as_of=dt.date(2024, 1, 12))


def t(text):
    return dt.datetime.fromisoformat("2024-" + text)


def d(text):
    return dt.date.fromisoformat("2024-" + text)


def golden_sources(spark) -> RawSources:
    """Five accounts covering repeat factors, the eight-day window, ties,
    zero counts, creation on as_of and a closure at midnight."""
    created = spark.createDataFrame(
        [
            ("a1", "u1", "uk_retail", t("01-01 09:00")),
            ("a2", "u1", "uk_retail_pot", t("01-06 10:00")),
            ("a3", "u2", None, t("01-09 08:00")),
            ("a4", "u2", "uk_retail_joint", t("01-12 07:00")),
            ("a5", "u3", "uk_retail", t("01-10 23:59")),
        ],
        "account_id_hashed string, user_id_hashed string, account_type string, created_ts timestamp",
    )
    closed = spark.createDataFrame(
        [
            ("a2", "2024-01-07 12:00:00"),
            ("a2", "2024-01-07 12:00:00"),
            ("a2", "2024-01-09 12:00:00"),
            ("a3", "2024-01-10 15:00:00"),
            ("a4", "2024-01-12 09:00:00"),
            ("a5", "2024-01-11 00:00:00"),
            ("zz", "2024-01-05 00:00:00"),
        ],
        "account_id_hashed string, closed_ts string",
    )
    reopened = spark.createDataFrame(
        [("a2", "2024-01-08 12:00:00"), ("a2", "2024-01-10 12:00:00"), ("a3", "2024-01-10 15:00:00")],
        "account_id_hashed string, reopened_ts string",
    )
    tx = spark.createDataFrame(
        [
            (d("01-02"), "a1", 3),
            (d("01-12"), "a1", 4),
            (d("01-06"), "a2", 1),
            (d("01-09"), "a2", 2),
            (d("01-11"), "a2", 5),
            (d("01-08"), "a3", 7),
            (d("01-11"), "a3", 0),
        ],
        "date date, account_id_hashed string, transactions_num bigint",
    )
    return RawSources(created, closed, reopened, tx)


def dirty_sources(spark) -> RawSources:
    """Every raw column as text, with bad casts, repeats and NULL keys."""
    created = spark.createDataFrame(
        [
            ("b1", "u1", "uk_retail", "2024-01-10 00:00:00"),
            ("b1", "u1", "uk_retail", "2024-01-10 00:00:00"),
            (None, "u2", "business", "not a date"),
            ("b2", None, "", "2024-01-10T23:30:00-02:00"),
        ],
        "account_id_hashed string, user_id_hashed string, account_type string, created_ts string",
    )
    closed = spark.createDataFrame(
        [("b1", "2024-01-11 10:00:00"), ("b1", "2024-01-11T10:00:00Z"), ("b2", "bad"), ("b2", "worse")],
        "account_id_hashed string, closed_ts string",
    )
    reopened = spark.createDataFrame(
        [("b1", "2024-01-11 11:00:00"), ("b1", "2024-01-11 11:00:00")],
        "account_id_hashed string, reopened_ts string",
    )
    tx = spark.createDataFrame(
        [("2024-01-11", "b1", "2"), ("2024-01-11", "b1", "x"), (None, "a1", "3000000000")],
        "date string, account_id_hashed string, transactions_num string",
    )
    return RawSources(created, closed, reopened, tx)


def rows(df, *order):
    if order:
        return [tuple(r) for r in df.orderBy(*order).collect()]
    return sorted((tuple(r) for r in df.collect()), key=repr)
