from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tickerlake.llm.pretokens import default_tokenizer_file


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    """Return a function that encodes a full text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
