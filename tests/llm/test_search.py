"""Tests for top-k search against a brute-force reference that sorts all scores."""

import math
import random

import pytest
from pyspark.sql.functions import col

from barvault.llm.search import quantize, top_k
from tests.llm.corpora import to_multiset, table, with_extra_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        dot_products = [
            (sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        ]
        scores = [
            (min(max(dot_product, -(2**63)), 2**63 - 1), id_)
            for dot_product, id_ in dot_products
        ]
        for rank, (score, id_) in enumerate(
            sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k], 1
        ):
            yield query_id, rank, id_, score


@pytest.mark.parametrize("reach", [1, 300])
def test_top_k_handles_ties_and_duplicate_vectors_across_blocks(spark, reach):
    rng = random.Random(reach)
    rows = [
        (id_, [rng.randint(-reach, reach) if id_ % 3 else reach for _ in range(5)])
        for id_ in range(-20, 280)
    ]
    vectors = with_extra_columns(
        table(spark, rows, VECTORS_SCHEMA), "score rank query_id low wanted query_block"
    )
    result_df = top_k(vectors.filter("vec_id % 4 = 0"), vectors, k=7, block_rows=50)
    assert to_multiset(result_df) == to_multiset(reference_top_k(rows[::4], rows, 7))


def test_top_k_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [2**29 + 1, 3]),
        (2, [2**29 + 3, 1]),
        (3, [2**62, 2**62]),
        (4, [-(2**63), 1]),
    ]
    valid_rows += [(5, []), (6, [1, 2, 3])]
    vectors = table(
        spark,
        [
            *valid_rows,
            (6, [1, 2, 3]),
            (6, [0]),
            (7, None),
            (8, [1, None]),
            (None, [9, 9]),
        ],
        VECTORS_SCHEMA,
    )
    assert to_multiset(top_k(vectors, vectors, k=9, block_rows=2)) == to_multiset(
        reference_top_k(valid_rows, valid_rows, 9)
    )


def test_top_k_returns_no_rows_for_self_match_or_empty_input(spark):
    single_row_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert [
        top_k(left, right, 5).collect()
        for left, right in [
            (single_row_df, single_row_df),
            (single_row_df, empty_df),
            (empty_df, single_row_df),
        ]
    ] == [[]] * 3


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [[0.5, -0.001, 0.0], [math.nan], [1.0, -math.inf], [None], None, []]
    result_rows = (
        table(spark, zip(rows), "v array<float>").select(quantize(col("v"))).collect()
    )
    assert [row[0] for row in result_rows] == [[128, -1, 0], None, None, None, None, []]
