"""Shared DataFrame and tokenizer fixtures for the corpus operator tests."""

from collections.abc import Callable

import pytest

from assayframe.llm.queries import BYTE_TOKENIZER
from assayframe.llm.tokenizer import Tokenizer
from tests.llm.corpus import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def documents(table) -> Callable:
    """Return a factory that builds a documents DataFrame from texts, using list indices as IDs."""
    return lambda texts: table(DOCUMENTS_SCHEMA, *enumerate(texts))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load(BYTE_TOKENIZER)
