"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from logwake.llm.tokenizing import BYTE_BPE, WORD_BPE, tokenizer_file


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return tokenizer_file(BYTE_BPE)


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return tokenizer_file(WORD_BPE)


@pytest.fixture(scope="session")
def sample(data_dir) -> list[dict]:
    """Load the sample documents, sorted by ``doc_id``."""
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
