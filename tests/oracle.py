"""Compare a Spark result with DuckDB SQL over the same raw Parquet tables."""

import collections
import datetime as dt
import math
import os

import duckdb

RAW = ("account_created", "account_closed", "account_reopened", "account_transactions")


def duckdb_rows(location, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(location, name + '.parquet')}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def multiset(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, location, sql):
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(duckdb_rows(location, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
