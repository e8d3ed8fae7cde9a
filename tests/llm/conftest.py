import pyarrow.parquet as pq
import pytest

from wavetally.llm.jobs import get_default_model_path


@pytest.fixture(scope="session")
def model_path():
    return get_default_model_path()


@pytest.fixture(scope="session")
def sample_texts(data_dir):
    """Return the sample document texts, keyed by ``doc_id``."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
