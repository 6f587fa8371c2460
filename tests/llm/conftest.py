from __future__ import annotations

import pytest
import tokenizers

from framematch.llm.tokens import Tokenizer, tokenizer_file


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"), end_id=2)


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a function that encodes a full text to token IDs directly with the tokenizers library."""
    reference_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
