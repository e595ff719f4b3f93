import os

import pytest

from gatewatch.llm import recipe
from gatewatch.operators import joins


def _tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return str(recipe.resolve_tokenizer_path(name))


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return _tokenizer_path(recipe.COUNTING_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return _tokenizer_path(recipe.PACKING_TOKENIZER)


@pytest.fixture
def nothing_broadcast(monkeypatch, many_tasks):
    """Disable broadcasting so lookups use a join with salted hot keys, as they do at scale."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
