"""Test that word-by-word encoding matches full-text encoding by the `tokenizers` library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

from scorebox.llm.queries import PACKING_TOKENIZER_FILE
from scorebox.llm.tokenizing import library_encoder, get_tokenizer_path

FRAGMENTS = (
    "the",
    "Élan",
    "straße",
    "ɏ",
    "×",
    "'s",
    " ",
    "\n",
    ".",
    "7",
    "字",
    "<|endoftext|>",
)


@pytest.fixture(scope="module", params=["as it is", "lower case"])
def encoders(request):
    tokenizer = Tokenizer.from_str(
        Path(get_tokenizer_path(PACKING_TOKENIZER_FILE)).read_text("utf-8")
    )
    if request.param == "lower case":
        tokenizer.normalizer = Lowercase()
    return tokenizer, library_encoder(tokenizer.to_str())


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
@example("".join(f" a{chr(codepoint)}b {chr(codepoint)}" for codepoint in range(0x300)))
def test_token_ids_match_reference_tokenizer(encoders, text):
    tokenizer, encoder = encoders

    (ids,) = encoder(pa.array([text])).to_pylist()

    assert (
        list(memoryview(ids).cast("I"))
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
