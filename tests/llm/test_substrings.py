"""Tests for substring deduplication against a reference implementation that stores every sliding window."""

import random
from itertools import groupby

import pytest

from barvault.llm import substrings
from barvault.llm.substrings import remove_duplicate_substrings
from tests.llm.corpora import to_multiset, generate_text, table, with_extra_columns


def reference_deduplicate_substrings(rows, window):
    seen = set()
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    ):
        words = (text or "").encode().split()
        removal_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removal_mask[start : start + window] = [True] * window
            seen.add(ngram)
        removed_spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_words = [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ]
        yield doc_id, retained_words, len(words), sum(removal_mask), [
            (span[0], span[-1] + 1) for span in removed_spans
        ]


def assert_matches_reference(docs, rows, window, **options):
    result_rows = remove_duplicate_substrings(docs, window, **options).collect()
    tokenized_rows = [
        (row.doc_id, (row.text or "").encode().split(), *row[2:]) for row in result_rows
    ]
    assert to_multiset(tokenized_rows) == to_multiset(
        reference_deduplicate_substrings(rows, window)
    )


@pytest.mark.parametrize("window", [1, 4, 7])
def test_frequent_duplicates_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 60))))
        for doc_id in rng.sample(range(-99, 99), 70)
    ]
    assert_matches_reference(table(spark, rows), rows, window)


def test_passages_near_window_length_at_every_alignment(spark):
    rng = random.Random(1)
    texts = []
    for length in (19, 20, 21, 55):
        for prefix_length in range(11):
            passage = generate_text(rng, length)
            # Blocks first occur in a partial match: a copy of the passage with one word replaced.
            partial_match = " ".join(
                word if position != 15 else "x"
                for position, word in enumerate(passage.split())
            )
            texts += [
                f"{generate_text(rng, prefix_length)} {variant} {generate_text(rng, prefix_length % 3)}"
                for variant in (partial_match, passage)
            ]
            texts.append(f"{generate_text(rng, rng.randint(0, 12))}\n{passage}")
    rows = list(enumerate(texts))
    assert_matches_reference(table(spark, rows), rows, 20, part_bytes=500)


def test_handles_edge_case_rows_shared_passage_and_long_text(spark):
    rng = random.Random(2)
    shared_passage = generate_text(rng, 30)
    other_text = generate_text(rng, 25, "cc")
    long_text = generate_text(rng, 150_000)
    rows = [
        (doc_id, f"{generate_text(rng, doc_id % 13)} {shared_passage}")
        for doc_id in range(100, 600)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "la " * 500),
        (5, f"{long_text} {long_text[:9000]}"),
        (-(2**63), shared_passage),
    ]
    rows += [
        (6, other_text),
        (6, other_text),
        (6, "a b\x1cc"),
        (None, other_text),
        (None, None),
        (2**62, other_text.upper()),
    ]
    assert_matches_reference(
        with_extra_columns(table(spark, rows), "part bucket spans n_words"), rows, 20
    )


def test_skewed_doc_id_is_distributed_across_partitions(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcé", k=rng.randint(0, 30))) for _ in range(120)]
    rows = [((7, None, i)[i % 3], text) for i, text in enumerate(texts)]
    rows += [(8, "a b c x y z")] * 60 + [(7, None), (None, None)] * 2
    original_search = substrings._search
    searched_ids = []

    def search_spy(docs, *options):
        searched_ids.extend(row.doc_id for row in docs.collect())
        return original_search(docs, *options)

    monkeypatch.setattr(substrings, "_search", search_spy)
    monkeypatch.setattr(substrings, "_COPIES_PER_SHARE", 7)
    assert_matches_reference(table(spark, rows), rows, 4, part_bytes=1000)
    assert len(searched_ids) == len(set(searched_ids)) < 130


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc\r\ny  z\n"), (3, None)]
    assert {
        row.doc_id: row.text
        for row in remove_duplicate_substrings(table(spark, rows), 3).collect()
    } == {
        1: "a b c",
        2: " x\ty  z\n",
        3: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark, corpus_dir):
    cleaned_df = remove_duplicate_substrings(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    cleaned_df.collect()
    final_plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
