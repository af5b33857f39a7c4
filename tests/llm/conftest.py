import os

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that passes the full text directly to the tokenizers library."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")
