import pytest
from tokenizers import Tokenizer

from arenamart.llm.bpe import get_tokenizer_path


@pytest.fixture(scope="session")
def small_dir(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())
