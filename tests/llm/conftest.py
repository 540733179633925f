"""Fixtures for the corpus operators. Set TOKENIZER_DIR to the folder of vocabulary files."""

import pytest
from tokenizers import Tokenizer

from rxsieve.llm.queries import BYTE_TOKENIZER
from rxsieve.llm.tokenizer import tokenizer_path
from rxsieve.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" not in request.fixturenames:
        yield
        return
    with session_settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that tokenizes a whole text with the tokenizers library."""
    tokenizer_cache = {}

    def encode(path: str, text: str | None) -> list[int]:
        if path not in tokenizer_cache:
            tokenizer_cache[path] = Tokenizer.from_file(path)
        return tokenizer_cache[path].encode(text or "", add_special_tokens=False).ids

    return encode
