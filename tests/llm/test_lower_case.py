"""Letters whose lower case lies beyond the characters that are split in Python."""

import pytest
from tokenizers import Tokenizer

from feedmart.llm import bpe


@pytest.mark.parametrize("text", ["İstanbul", "ƏLİ", *(f"a{chr(c)}b" for c in range(0xC0, bpe.SHARED_CHARACTERS) if ord(chr(c).lower()[-1]) >= bpe.SHARED_CHARACTERS)])
def test_no_letter_is_lost(text):
    definition = bpe.tokenizer_text()
    found = bpe.TextEncoder(definition).encode([text])[0]
    assert found == bpe.TextEncoder.pack(*Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)
