"""Word-wise encoding against the tokenizer itself."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardscreen.llm.tokens import WordwiseEncoder, default_tokenizer


@pytest.fixture(scope="module")
def encoder():
    return WordwiseEncoder(default_tokenizer(), max_words=50)


def direct(encoder, text):
    return encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_known_texts(encoder):
    # Made-up texts with white space and marks in odd places.
    texts = ["", " ", "a", "a b", "a  b", "a   b ", "\na \n b\t c", "it's  'll x", "x　 y  z", "<|endoftext|> a", "é ü\n\nñ  ", "a \n", "123 456,7 ###"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == direct(encoder, text), repr(text)
    assert encoder.encode([None]) == [b""]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="ab é'\n\t .,1  \x1c世🙂", max_size=30), min_size=1, max_size=5))
def test_any_text(encoder, texts):
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == direct(encoder, text)
