import pytest

from ledgerlens.session import checkpoint_dir
from tests.llm.cases import documents

DOCUMENT_SCHEMA = "doc_id long, text string, kept string, batch string"


@pytest.fixture(scope="session")
def document_rows():
    return documents()


@pytest.fixture(scope="session")
def docs(spark, document_rows):
    """The made-up documents, with further columns named like some results."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in document_rows], DOCUMENT_SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session", autouse=True)
def checkpoints(spark):
    return checkpoint_dir(spark)
