import pytest

from rillworks.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from rillworks.llm.tokenizer import read_tokenizer_json


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return read_tokenizer_json(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return read_tokenizer_json(WORD_TOKENIZER)
