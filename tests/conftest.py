import os
import tempfile

import pytest

from ledgerlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="ledgerlens-warehouse-")
    session = local_session(
        "ledgerlens-tests",
        partitions=8,
        extra={"spark.sql.warehouse.dir": warehouse, "spark.sql.ansi.enabled": "true"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
