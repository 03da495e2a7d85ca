"""Fixtures for the sample corpora."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


@pytest.fixture(scope="session")
def large_dir():
    """Return the path of a corpus with enough labels to evaluate the classifiers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
