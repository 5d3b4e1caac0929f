"""Fixtures for the corpus tests. `TOKENIZER_DIR` points to the folder of vocabulary files."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from earshot.llm.queries import WORD_VOCABULARY
from earshot.llm.tokenizing import vocabulary_path


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return vocabulary_path(WORD_VOCABULARY)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that gets token IDs from the library, bypassing encoder optimizations."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus(medium_data) -> list[dict]:
    return pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
