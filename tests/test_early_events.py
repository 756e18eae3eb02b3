import os
import random

import pytest

from ledgerlens import jobs
from ledgerlens.sources import RAW_TABLES, RawSources
from tests.cases import rows

COLUMNS = {"account_created": "account_id_hashed string, user_id_hashed string, account_type string, created_ts string",
           "account_closed": "account_id_hashed string, closed_ts string", "account_reopened": "account_id_hashed string, reopened_ts string",
           "account_transactions": "date string, account_id_hashed string, transactions_num string"}


def made_up_rows(seed):
    """Rows of three accounts and a null one, all within a few days."""
    rng = random.Random(seed)

    def row(table):
        account, time = rng.choice(["a", "b", "c", None]), f"2024-01-0{rng.randint(1, 9)} 0{rng.randint(0, 9)}:00:00"
        time = rng.choice([time] * 9 + [None, "soon"])
        return {"account_created": (account, "u", "x", time), "account_transactions": (time and time[:10], account, "1")}.get(table, (account, time))

    return [(table, row(table)) for table in [*RAW_TABLES, *RAW_TABLES[1:]] * 8]


def sources(spark, received):
    return RawSources(*(spark.createDataFrame([r for name, r in received if name == table], COLUMNS[table]) for table in RAW_TABLES))


def test_stream_equals_the_batch_audit_and_resumes(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    found = rows(jobs.stream_events_before_creation(spark, location))
    assert found and found == rows(jobs.events_before_creation(spark, location))
    assert rows(jobs.stream_events_before_creation(spark, location)) == found
