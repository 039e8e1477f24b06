"""Cluster duplicate and near-duplicate texts using MinHash locality-sensitive hashing (LSH).

Texts in an LSH bucket are compared only with the bucket's representative, so the number of comparisons is linear in
the number of duplicates rather than quadratic. Connected components recover transitive matches that this misses.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    xxhash64,
    zip_with,
)

from barvault.llm.batches import text_slices, to_list_array
from barvault.llm.components import connected_components
from barvault.llm.joins import skew_safe_join
from barvault.llm.tokens import Tokens
from barvault.scratch import materialize

_SHINGLE_WORDS = 3

_BANDS, _BAND_WIDTH = 32, 2

# Multiplying by an odd number permutes the 32-bit hashes.
_PERMUTATIONS = (
    np.random.default_rng(42).integers(
        1 << 32, size=_BANDS * _BAND_WIDTH, dtype=np.uint32
    )
    | 1
)

# Jaccard similarity of two equal-length texts that share half their shingles.
_MIN_SIMILARITY = 1 / 3


def minhash(text: Column) -> Column:
    """Compute a MinHash signature over all three-word shingles, after ASCII lowercasing. Blank text yields zeros."""

    @arrow_udf("array<int>")
    def signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, max_bytes=1 << 18):
                yield _compute_signatures(texts[row_slice].to_pylist())

    return signatures(text.cast("binary"))


def _compute_signatures(texts: list[bytes | None]) -> pa.ListArray:
    tokens = Tokens.of(texts, lambda chunk: chunk.lower().split())
    # Use single-token hashes at the end of each text so that shingles do not cross text boundaries.
    shingles = np.where(
        tokens.remaining() >= _SHINGLE_WORDS,
        tokens.rolling(range(_SHINGLE_WORDS)),
        tokens.hashes,
    )
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    nonempty_rows = np.flatnonzero(np.diff(tokens.bounds))
    min_hashes = np.zeros((len(texts), len(_PERMUTATIONS)), np.uint32)
    for i, multiplier in enumerate(_PERMUTATIONS):
        min_hashes[nonempty_rows, i] = np.minimum.reduceat(
            hashes * multiplier, tokens.bounds[nonempty_rows]
        )
    return to_list_array(
        min_hashes.ravel().view(np.int32),
        np.arange(len(texts) + 1) * len(_PERMUTATIONS),
    )


def cluster_similar_texts(texts: DataFrame) -> DataFrame:
    """Return ``text_hash`` and cluster ID ``family`` for texts that overlap another by about half or more.

    ``texts`` must be checkpointed and have one row per ``text_hash``, with its ``minhash`` in ``signature``.
    """
    band_keys = [
        xxhash64(lit(i), F.slice("signature", i * _BAND_WIDTH + 1, _BAND_WIDTH))
        for i in range(_BANDS)
    ]
    bands = texts.select(
        col("text_hash").alias("high"), explode(array(*band_keys)).alias("band")
    )
    bucket_reps = materialize(
        bands.groupBy("band")
        .agg(F.min("high").alias("low"), count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    pairs = (
        skew_safe_join(bands, bucket_reps, ["band"], "high", "inner")
        .filter("high > low")
        .select("high", "low")
        .distinct()
    )
    candidates = materialize(
        pairs.join(texts.withColumnRenamed("text_hash", "high").hint("merge"), "high")
    )
    signatures = texts.select(
        col("text_hash").alias("low"), col("signature").alias("other")
    )
    rep_signatures = materialize(
        signatures.join(
            bucket_reps.select("low").distinct().hint("merge"), "low", "semi"
        )
    )
    num_matches = array_size(
        array_remove(zip_with("signature", "other", lambda a, b: a == b), False)
    )
    edges = skew_safe_join(candidates, rep_signatures, ["low"], "high", "inner").filter(
        num_matches >= _MIN_SIMILARITY * len(_PERMUTATIONS)
    )
    components = connected_components(edges.select("high", "low"))
    return materialize(
        components.select(col("node").alias("text_hash"), col("root").alias("family"))
    )
