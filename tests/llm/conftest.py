import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df


@pytest.fixture(scope="session")
def sample_texts(data_dir):
    """Return the sample document texts keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
