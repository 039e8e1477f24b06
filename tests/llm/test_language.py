"""Tests for language identification with hyperdimensional profiles."""

import hashlib
import random

import numpy as np
import pytest

from barvault.llm import language
from barvault.llm.language import (
    ProfileSpace,
    identify_languages,
    train_language_profiles,
)
from tests.llm.corpora import SYLLABLES, generate_text, table, with_extra_columns

EXAMPLES_SCHEMA = "text string, lang string"


def reference_profile(text, space):
    """Compute a reference profile by summing the products of rotated letter vectors, one n-gram at a time."""
    code_points = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in f" {text or ''} "
    ]
    profile = np.zeros(space.dimensions, np.int64)
    for ngram in zip(*(code_points[offset:] for offset in range(space.ngram))):
        if (0, 0) not in zip(ngram, ngram[1:]):
            hashes = [
                hashlib.shake_128(f"{space.seed}:{code_point}".encode())
                for code_point in ngram
            ]
            bits = [
                np.unpackbits(
                    np.frombuffer(letter_hash.digest(space.dimensions // 8), np.uint8)
                )
                for letter_hash in hashes
            ]
            rotated_vectors = [
                np.roll(1 - 2 * row.astype(int), 8 * offset)
                for offset, row in enumerate(reversed(bits))
            ]
            profile += np.prod(rotated_vectors, axis=0)
    return profile


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 80, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    edge_cases = [(None, "aa"), ("", "bb"), ("12 34", "digits"), ("unlabelled", None)]
    return train_language_profiles(
        with_extra_columns(
            table(spark, rows + edge_cases, EXAMPLES_SCHEMA), "profile weight dimension"
        )
    )


@pytest.mark.parametrize("ngram", [2, 3, 5])
def test_bundle_matches_reference_regardless_of_chunking(monkeypatch, ngram):
    monkeypatch.setattr(language, "_STRETCH", 37)
    monkeypatch.setattr(language, "_SLAB", 8)
    space = ProfileSpace(dimensions=256, ngram=ngram, seed=3)
    texts = [
        generate_text(random.Random(2), 40, "bb"),
        None,
        "",
        "a",
        "İstanbul, ÉTÉ... 日本語 😀 x\x00y",
        "1 2 3",
    ]
    expected = np.array([reference_profile(text, space) for text in texts])
    np.testing.assert_array_equal(space.bundle(texts, np.arange(len(texts))), expected)
    np.testing.assert_array_equal(
        space.bundle(texts, np.zeros(len(texts), int))[0], expected.sum(axis=0)
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(3)
    rows = [
        (generate_text(rng, word_count, lang), lang)
        for lang in SYLLABLES
        for word_count in (3, 10, 200)
    ]
    assert model.languages == ("aa", "bb", "cc")
    for row in identify_languages(table(spark, rows, EXAMPLES_SCHEMA), model).collect():
        assert row.lang_pred == row.lang and 0.1 < row.score <= 1


def test_classifies_long_text_without_truncation(spark, model):
    rng = random.Random(4)
    text = f"{generate_text(rng, 100_000, 'aa')} {generate_text(rng, 300_000, 'bb')}"
    assert (
        identify_languages(table(spark, [(1, text)]), model).first().lang_pred == "bb"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, " 12, 3! "), (None, "kakimu"), (None, "kakimu")]
    actual = identify_languages(
        with_extra_columns(table(spark, rows), "score lang_pred col"), model
    )
    assert actual.columns == ["doc_id", "text", "col", "a.b", "lang_pred", "score"]
    predictions = [(row.lang_pred, row.score) for row in actual.collect()]
    assert predictions[:3] == [("und", 0.0)] * 3
    assert predictions[3] == predictions[4] and predictions[3][0] == "aa"
    assert identify_languages(table(spark, []), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_model = train_language_profiles(
        table(spark, [("kakimu", "zz"), ("kakimu", "yy")], EXAMPLES_SCHEMA)
    )
    docs = table(spark, [(1, "kakimu")])
    assert identify_languages(docs, tied_model).first()[2:] == ("yy", pytest.approx(1))
    assert identify_languages(
        docs, train_language_profiles(table(spark, [], EXAMPLES_SCHEMA))
    ).first()[2:] == ("und", 0.0)
