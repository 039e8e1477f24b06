"""Tests that chunking long texts bounds memory without changing results. All texts are synthetic."""

import random
import tracemalloc
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barvault.llm import pieces, tokens
from barvault.llm.decontamination import _tokenize
from barvault.llm.simhash import _fingerprint
from tests.llm.corpora import generate_text
from tests.llm.test_simhash import reference_fingerprint

TEXTS = st.text("abAΣ日. \n\x0b\xa0", max_size=40)
CHUNK_SIZES = st.integers(1, 12)


@given(TEXTS, CHUNK_SIZES)
def test_shingles_span_chunk_boundaries(text, chunk_size):
    with patch.object(tokens, "_STRETCH", chunk_size):
        assert _fingerprint(text.encode(), 3) == reference_fingerprint(text)


def test_max_token_density_does_not_overflow_bit_counters():
    assert _fingerprint(b"a " * 200_000, 3) == reference_fingerprint("a a a")


@pytest.mark.parametrize("split", [bytes.split, _tokenize])
@given(st.lists(TEXTS.map(str.encode) | st.none()), CHUNK_SIZES)
def test_tokens_are_independent_of_chunk_size(split, texts, chunk_size):
    unchunked = tokens.Tokens.of(texts, split)
    with patch.object(tokens, "_STRETCH", chunk_size):
        chunked = tokens.Tokens.of(texts, split)
    assert (chunked.hashes.tolist(), chunked.bounds.tolist()) == (
        unchunked.hashes.tolist(),
        unchunked.bounds.tolist(),
    )


@settings(deadline=None)
@given(st.lists(TEXTS.map(str.encode), max_size=4), CHUNK_SIZES)
def test_piece_ids_are_independent_of_chunk_size(piece_model, texts, chunk_size):
    with patch.object(pieces, "_STRETCH", chunk_size):
        ids = piece_model.token_ids(texts).to_pylist()
    assert ids == [piece_model.best_path(b" " + text) if text else [] for text in texts]


def test_fingerprint_peak_memory_is_below_text_size():
    text = f"{generate_text(random.Random(1), 1000)} ".encode() * 700
    tracemalloc.start()
    try:
        _fingerprint(text, 3)
        assert tracemalloc.get_traced_memory()[1] < len(text)
    finally:
        tracemalloc.stop()
