"""Tests for the corpus pipeline on a synthetic corpus with a test case for each stage."""

import random

import pytest

from corpus_pipeline import (
    STAGES,
    drop_near_duplicates,
    filter_known_languages,
    run,
    strip_boilerplate,
    tokenize,
)
from tests.llm.corpora import to_multiset, generate_text, table, with_extra_columns

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write the input tables and return their directory and the expected output text by document ID."""
    rng = random.Random(1)
    expected_texts = {
        n: generate_text(rng, 60_000 if n == 7 else 60, "aa" if n % 2 else "bb")
        for n in range(24)
    }
    benchmark_text = generate_text(rng, 20)
    rows = [
        (n, f"{text}\nkaki footer", "aa" if n % 2 else "bb", f"site{n % 12}")
        for n, text in expected_texts.items()
    ]
    expected_texts |= {24: generate_text(rng, 40), None: generate_text(rng, 40)}
    rows += [
        (24, expected_texts[24], None, None),
        (None, expected_texts[None], "aa", "site0"),
        rows[3],
    ]
    rows += [
        (n, text, "aa", "site0")
        for n, text in [(30, None), (31, ""), (32, "12 + 34"), (40, "kaki footer\n")]
    ]
    rows += [
        (33, generate_text(rng, 60, "cc"), None, "site0"),
        (50, expected_texts[1].upper(), "aa", "site5"),
    ]
    rows += [(60, f"{generate_text(rng, 50)} {benchmark_text}", "aa", "site1")]
    input_dir = tmp_path_factory.mktemp("corpus")
    docs = table(
        spark, [(*row, row[1] and len(row[1]) or None) for row in rows], DOCS_SCHEMA
    )
    with_extra_columns(
        docs, "doc score n_removed stays item_id token_ids"
    ).write.parquet(f"{input_dir}/documents.parquet")
    table(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir), expected_texts


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, planted, folder):
    docs = spark.read.parquet(f"{planted[0]}/documents.parquet")
    for (name, stage), dropped_ids in zip(
        STAGES, [[30, 31, 32, 33], [40], [3, 50], [60]]
    ):
        output_df = (folder / name).write_table(stage(spark, docs, planted[0]))
        assert output_df.schema == docs.schema
        assert to_multiset(docs.select("doc_id")) == to_multiset(
            output_df.select("doc_id")
        ) + to_multiset(zip(dropped_ids))
        docs = output_df
    assert {row[5:] for row in docs.collect()} == {("extra",) * 7}


def test_end_to_end_run_tokenizes_cleaned_texts(spark, planted, piece_model):
    rows = run(spark, planted[0]).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        planted[1].items()
    )
    for row in rows:
        assert row.n_chars == len(row.text) and row.lang is not None
        assert (
            b"".join(piece_model.surfaces[id_] for id_ in row.token_ids).decode()
            == f" {row.text}"
        )


def create_docs_with_distinct_sources(spark, texts):
    return table(
        spark,
        [(n, text, "aa", f"site{n}", len(text)) for n, text in enumerate(texts)],
        DOCS_SCHEMA,
    )


def test_cross_source_dedup_keeps_one_copy_without_footer(spark):
    rng = random.Random(2)
    duplicated_texts = [
        "\n".join(generate_text(rng, 30) for _ in range(5)),
        generate_text(rng, 200),
        generate_text(rng, 2),
    ]
    originals = duplicated_texts + [generate_text(rng, 40) for _ in range(7)]
    docs = create_docs_with_distinct_sources(
        spark, [f"{text}\nkaki footer" for text in originals + duplicated_texts * 11]
    )
    deduplicated_df = drop_near_duplicates(
        spark, strip_boilerplate(spark, docs, ""), ""
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        enumerate(originals)
    )


def test_boilerplate_removal_preserves_near_duplicate_and_quoted_lines(
    spark, join_strategy
):
    rng = random.Random(3)
    body = [generate_text(rng, 40) for _ in range(8)]
    texts = [
        "\n".join(body),
        f"{generate_text(rng, 300)}\n{body[0]}",
        *(generate_text(rng, 40) for _ in range(10)),
    ]
    for edit_count in [1] * 12 + [5] * 40:
        edited_indices = rng.sample(range(len(body)), edit_count)
        texts.append(
            "\n".join(
                f"{line} {generate_text(rng, 1)}" if n in edited_indices else line
                for n, line in enumerate(body)
            )
        )
    docs = create_docs_with_distinct_sources(
        spark, [f"{text}\nkaki footer" for text in texts] + ["kaki footer"] * 12
    )
    assert to_multiset(
        strip_boilerplate(spark, docs, "").select("doc_id", "text")
    ) == to_multiset(enumerate(texts))


def test_tokenize_stage_verifies_round_trip(spark):
    texts = ["kaki mato", " schö  жила\n▁ 🙂", "", None]
    encoded_df = tokenize(spark, table(spark, enumerate(texts)), "")
    assert to_multiset(encoded_df.select("text", "round_trip")) == to_multiset(
        (text, True) for text in texts
    )


@pytest.mark.parametrize("stage", dict(STAGES).values())
def test_empty_input_returns_no_rows(spark, planted, stage):
    assert stage(spark, table(spark, [], DOCS_SCHEMA), planted[0]).collect() == []


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs = table(
        spark, [(1, "kaki", None, None, 4), (2, "1234", None, None, 4)], DOCS_SCHEMA
    )
    assert [
        row.doc_id for row in filter_known_languages(spark, docs, "").collect()
    ] == [1]
