import os

import pytest

from ledgerlens import jobs
from ledgerlens.plans.marts_sql import MART_QUERIES_SQL
from tests.oracle import assert_same


@pytest.mark.parametrize("name", sorted(MART_QUERIES_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_models_match_reference_sql(spark, data_root, name, folder):
    location = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, location), location, MART_QUERIES_SQL[name])
