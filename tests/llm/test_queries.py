"""Tests for the predefined corpus queries on the sample tables."""

import base64
import hashlib
import zlib

import duckdb
import pytest

from barvault.llm import queries
from tests.comparison import assert_same_rows, read_pandas_table
from tests.llm.test_simhash import reference_fingerprint


def join_with_input(result_df, corpus_dir, table_name, join_key):
    """Join a result to its input table and assert that every input row matches exactly once."""
    rows = read_pandas_table(corpus_dir, table_name).merge(
        result_df.toArrow().to_pandas(), on=join_key, validate="one_to_one"
    )
    assert len(rows) == len(read_pandas_table(corpus_dir, table_name))
    return rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL, id="substring_dedup"
        ),
        pytest.param(queries.exact_top_k, queries.EXACT_TOP_K_SQL, id="exact_top_k"),
        pytest.param(queries.line_dedup, queries.LINE_DEDUP_SQL, id="line_dedup"),
    ],
)
def test_results_match_reference_sql(spark, corpus_dir, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_rows(
            query(spark, corpus_dir), connection.sql(statement).to_arrow_table()
        )


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir):
    rows = join_with_input(
        queries.language_id(spark, corpus_dir), corpus_dir, "documents", "doc_id"
    )
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in rows.doc_id
    ]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.97


def test_flags_all_documents_containing_benchmark_items(spark, corpus_dir):
    rows = join_with_input(
        queries.benchmark_overlap(spark, corpus_dir), corpus_dir, "documents", "doc_id"
    )
    items = list(read_pandas_table(corpus_dir, "benchmark").text)
    contains_item = rows.text.map(lambda text: any(item in text for item in items))
    assert (
        contains_item.any()
        and rows.contaminated[contains_item].all()
        and rows.contaminated.mean() < 0.1
    )


def test_sharding_preserves_texts(spark, corpus_dir):
    rows = join_with_input(
        queries.shuffled_shards(spark, corpus_dir), corpus_dir, "documents", "doc_id"
    )
    expected = [
        (len(text) + 8, zlib.crc32(text)) for text in rows.text.str.encode("utf-8")
    ]
    assert list(zip(rows["size"], rows.text_crc32)) == expected
    assert set(rows.shard) == set(range(24))


def test_tokenization_round_trips_all_documents(spark, corpus_dir):
    assert join_with_input(
        queries.piece_round_trip(spark, corpus_dir), corpus_dir, "documents", "doc_id"
    ).round_trip.all()


def test_exact_duplicates_share_simhash_group(spark, corpus_dir):
    rows = join_with_input(
        queries.simhash_groups(spark, corpus_dir), corpus_dir, "documents", "doc_id"
    )
    assert list(rows.fingerprint) == [
        f"{reference_fingerprint(text) % 2**64:016x}" for text in rows.text
    ]
    assert (rows.groupby("text").component_id.nunique() == 1).all()


def test_chat_formatting_renders_every_turn(spark, corpus_dir):
    rendered = "".join(
        row.text for row in queries.chat_formatting(spark, corpus_dir).collect()
    )
    turns = read_pandas_table(corpus_dir, "conversations")
    assert all(
        f"<|im_start|>{role}\n{text}<|im_end|>" in rendered
        for role, text in zip(turns.role, turns.text)
    )


def test_warc_payload_digests_match_source_pages(spark, corpus_dir):
    rows = join_with_input(
        queries.warc_round_trip(spark, corpus_dir), corpus_dir, "pages", "page_id"
    )
    digests = [
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        for html in rows.html
    ]
    assert list(rows.payload_digest) == digests
