"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each task scores a tile: one query block against one
candidate block. The score matrix is never shuffled. Each pass builds a score histogram per query, sums the histograms
across tiles, and narrows the query's score range to the bin containing its k-th highest score. Once the bin width is
1, a final pass selects all candidates above that score and only as many ties as needed.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sqrt,
    transform,
    when,
    xxhash64,
)

from barvault.llm.batches import flatten_list_array
from barvault.operators.joins import task_count
from barvault.scratch import materialize

# Number of bits of each query's k-th highest score resolved per pass.
_BITS_PER_PASS = 9

# Approximate number of scores a task holds in memory at once.
_STRIP_SCORES = 1 << 19

_LONG = np.iinfo(np.int64)

# Maps a strip's (score matrix, eligibility mask, queries, candidate ids) to three output columns.
_StripReducer = Callable[
    [np.ndarray, np.ndarray, pa.Table, np.ndarray], tuple[np.ndarray, ...]
]


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own id.
    Ties are broken by the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns all of them.

    Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping the maximum vector.
    Shorter vectors are zero-padded. Scores are clamped to the int64 range. If either input is empty, the result
    is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _prepare_vectors(queries).withColumnRenamed(
        "vec_id", "query_id"
    ), _prepare_vectors(candidates)
    (query_count, query_norm), (candidate_count, candidate_norm) = _get_vector_stats(
        queries
    ), _get_vector_stats(candidates)
    block_counts = {
        "query_block": query_count // block_rows + 1,
        "candidate_block": candidate_count // block_rows + 1,
    }

    def score_tiles(
        searches: DataFrame, reducer: _StripReducer, *columns: str
    ) -> DataFrame:
        query_tiles = _assign_tiles(searches, "query_id", "query_block", block_counts)
        candidate_tiles = _assign_tiles(
            candidates, "vec_id", "candidate_block", block_counts
        )
        tiles = query_tiles.groupBy(*block_counts).cogroup(
            candidate_tiles.groupBy(*block_counts)
        )
        schema = ", ".join(f"{name} long" for name in columns)
        return tiles.applyInArrow(
            lambda left, right: _score_tile(left, right, reducer, columns), schema
        )

    # By Cauchy-Schwarz, |score| is at most the product of the maximum norms. The extra factor covers rounding error.
    score_bits = min(
        math.ceil(query_norm * candidate_norm * 1.000001).bit_length() + 1, 64
    )
    initial_state = {
        "low": -(1 << score_bits - 1),
        "high": (1 << score_bits - 1) - 1,
        "wanted": k,
    }
    searches = queries.withColumns(
        {name: lit(value).cast("long") for name, value in initial_state.items()}
    )
    for shift in reversed(range(0, score_bits, _BITS_PER_PASS)):
        histograms = score_tiles(
            searches, _make_histogram_reducer(shift), "query_id", "bin", "scores"
        )
        searches = materialize(
            queries.join(_narrow_score_ranges(histograms, searches, shift), "query_id")
        )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        score_tiles(searches, _select_top_candidates, "query_id", "vec_id", "score")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return materialize(valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _get_vector_stats(vectors: DataFrame) -> tuple[int, float]:
    """Return the vector count and the maximum L2 norm."""
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    count, max_norm = vectors.agg(F.count("*"), F.max(sqrt(squared_norm))).first()
    return count, max_norm or 0.0


def _assign_tiles(
    vectors: DataFrame, id_column: str, block_column: str, block_counts: dict[str, int]
) -> DataFrame:
    """Hash-partition vectors by id into ``block_column`` and replicate them for each block of the other side."""
    (other_block_column,) = block_counts.keys() - {block_column}
    return (
        vectors.withColumn(
            block_column,
            pmod(xxhash64(id_column), block_counts[block_column]).cast("int"),
        )
        .withColumn(
            other_block_column,
            explode(sequence(lit(0), lit(block_counts[other_block_column] - 1))),
        )
        .repartition(task_count(vectors.sparkSession), *block_counts)
    )


def _narrow_score_ranges(
    histograms: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Return the bin (``low`` to ``high``) of each query's k-th highest score and the count ``wanted`` from it."""
    higher_bins = (
        Window.partitionBy("query_id")
        .orderBy(desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    low = shiftleft(F.min("bin"), shift)
    return (
        histograms.groupBy("query_id", "bin")
        .agg(F.sum("scores").alias("scores"))
        .join(searches.select("query_id", "wanted"), "query_id")
        .withColumn(
            "wanted",
            col("wanted") - coalesce(F.sum("scores").over(higher_bins), lit(0)),
        )
        .filter(col("wanted") > 0)
        .groupBy("query_id")
        .agg(
            low.alias("low"),
            (low + ((1 << shift) - 1)).alias("high"),
            F.min("wanted").alias("wanted"),
        )
    )


def _make_histogram_reducer(shift: int) -> _StripReducer:
    """Build a reducer that counts each query's in-range scores in bins of width ``2 ** shift``."""

    def count_bins(
        scores: np.ndarray, live: np.ndarray, searches: pa.Table, _: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        first_bin = searches["low"].to_numpy() >> shift
        flat_bins = (scores >> shift) + (
            (np.arange(len(scores)) << _BITS_PER_PASS) - first_bin
        )[:, None]
        in_range = live & (scores <= searches["high"].to_numpy()[:, None])
        counts = np.bincount(
            flat_bins[in_range], minlength=len(scores) << _BITS_PER_PASS
        ).reshape(len(scores), -1)
        # Prune before the shuffle: a bin with enough higher scores in this tile alone cannot hold the k-th highest.
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bins = np.nonzero(
            (counts > 0) & (counts_above < searches["wanted"].to_numpy()[:, None])
        )
        return (
            searches["query_id"].to_numpy()[rows],
            first_bin[rows] + bins,
            counts[rows, bins],
        )

    return count_bins


def _select_top_candidates(
    scores: np.ndarray, live: np.ndarray, searches: pa.Table, ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select all candidates above the k-th highest score, plus at most ``wanted`` ties with the smallest ids."""
    is_tied = live & (scores == searches["low"].to_numpy()[:, None])
    is_excess_tie = is_tied & (
        is_tied.cumsum(axis=1, dtype=np.int32) > searches["wanted"].to_numpy()[:, None]
    )
    rows, columns = np.nonzero(live & ~is_excess_tie)
    return searches["query_id"].to_numpy()[rows], ids[columns], scores[rows, columns]


def _score_tile(
    searches: pa.Table,
    candidates: pa.Table,
    reducer: _StripReducer,
    columns: tuple[str, ...],
) -> pa.Table:
    """Score a tile in strips (small batches of queries), apply ``reducer`` to each, and concatenate the results."""
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    left, right = _to_exact_operands(
        _to_matrix(searches["vector"]), _to_matrix(candidates["vector"])
    )
    strip_rows = _STRIP_SCORES // max(len(ids), 1 << _BITS_PER_PASS) + 1
    results = [[np.empty(0, np.int64)] * len(columns)]
    for start in range(0, len(searches), strip_rows):
        strip = searches.slice(start, strip_rows)
        products = left[start : start + strip_rows] @ right.T
        scores = (
            products.clip(_LONG.min, _LONG.max)
            if products.dtype == object
            else products
        ).astype(np.int64)
        is_eligible = (scores >= strip["low"].to_numpy()[:, None]) & (
            ids != strip["query_id"].to_numpy()[:, None]
        )
        results.append(reducer(scores, is_eligible, strip, ids))
    return pa.table([np.concatenate(column) for column in zip(*results)], names=columns)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = flatten_list_array(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _to_exact_operands(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate both matrices to a common width and cast them to the fastest dtype that keeps their product exact."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    score_bound = np.linalg.norm(left, axis=1).max(initial=0) * np.linalg.norm(
        right, axis=1
    ).max(initial=0)
    dtype = (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
    return left.astype(dtype), right.astype(dtype)
