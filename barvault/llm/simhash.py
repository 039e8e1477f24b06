"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

A covering family (Pagh, "Locality-sensitive Hashing without False Negatives", 2016) has ``2 ** (radius + 1) - 1`` bit
masks, constructed so that for any ``radius`` differing bits, at least one mask excludes them all. Every pair within the
Hamming radius therefore shares a bucket in some hash table, and there are no false negatives.

Fingerprints are deduplicated before the search. Oversized buckets are never truncated. They are split using a covering
family of the bits their mask excludes, which preserves the guarantee, until all buckets are within the size limit.
"""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    size,
    struct,
    transform,
)

from barvault.llm.components import connected_components
from barvault.llm.joins import skew_safe_join, row_key, join_doc_results
from barvault.llm.tokens import split_into_chunks
from barvault.scratch import materialize

MAX_RADIUS = 6

_SEED = 42


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text. A bit is set if it is set in more than half of the shingle hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. Shingles are hashed with XXH64, and every occurrence
    counts. A text shorter than a shingle is treated as one shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    trailing_words = []
    for chunk in split_into_chunks(text):
        words = trailing_words + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count = shingle_count + len(bits)
        trailing_words = words[len(bits) :]
    if trailing_words and not shingle_count:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(trailing_words), _SEED), "big", signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks that contain ``base_mask``, with any ``radius`` other bits excluded by at least one.

    Each free bit is assigned a non-zero label of ``radius + 1`` bits, and the mask for table ``v`` includes the bits
    where ``label & v`` has odd parity. For any ``radius`` labels, some ``v`` is orthogonal to all of them.
    """
    table_ids = range(1, 2 ** (radius + 1))
    labels = sorted(table_ids, key=int.bit_count)
    free_bits = [
        bit for bit in [*(1 << i for i in range(63)), -(1 << 63)] if not base_mask & bit
    ]
    bit_labels = [(bit, labels[i % len(labels)]) for i, bit in enumerate(free_bits)]
    return sorted(
        {
            base_mask
            + sum(bit for bit, label in bit_labels if (label & v).bit_count() % 2)
            for v in table_ids
        }
    )


def find_near_pairs(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = 128
) -> DataFrame:
    """Find all pairs ``high > low`` of the distinct ``fingerprint`` values within Hamming distance ``radius``.

    A pair is emitted once per hash table that finds it. Buckets over ``max_bucket_size`` are split with no recall loss.
    """
    if not 0 <= radius <= MAX_RADIUS or max_bucket_size < 2**radius:
        raise ValueError(
            f"the radius must be from 0 to {MAX_RADIUS}, and a bucket must hold 2 ** radius fingerprints"
        )
    initial_masks = lit(covering_masks(radius)).cast("array<long>")
    entries = fingerprints.select("fingerprint", explode(initial_masks).alias("mask"))
    pair_dfs = []
    while True:
        entries = entries.withColumn(
            "bucket", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized = materialize(
            entries.groupBy("mask", "bucket")
            .count()
            .filter(col("count") > max_bucket_size)
        )
        entries = skew_safe_join(entries, oversized, ["mask", "bucket"], "fingerprint")
        pair_dfs.append(
            _verify_bucket_pairs(entries.filter(col("count").isNull()), radius)
        )
        masks_to_refine = [
            row.mask for row in oversized.select("mask").distinct().collect()
        ]
        if not masks_to_refine:
            return reduce(DataFrame.unionByName, pair_dfs)
        entries = _refine_hash_tables(
            entries.dropna(subset=["count"]), masks_to_refine, radius
        )


def _refine_hash_tables(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Reindex each fingerprint using a covering family of the bits excluded by its current mask (one of ``masks``)."""
    # Safe to broadcast: there is one row per mask, and the set of possible masks depends only on the radius.
    families = pa.table(
        {"mask": masks, "family": [covering_masks(radius, mask) for mask in masks]}
    )
    joined = entries.join(
        broadcast(entries.sparkSession.createDataFrame(families)), "mask"
    )
    # Two families can share a mask, so deduplicate to prevent a single fingerprint from overflowing a bucket.
    return materialize(
        joined.select("fingerprint", explode("family").alias("mask")).distinct()
    )


def _verify_bucket_pairs(entries: DataFrame, radius: int) -> DataFrame:
    """Compare fingerprints within each small bucket's array, emitting rows only for pairs within ``radius``."""

    def find_pairs(high: Column) -> Column:
        neighbors = F.filter(
            "members",
            lambda low: (low < high) & (bit_count(low.bitwiseXOR(high)) <= radius),
        )
        return transform(
            neighbors, lambda low: struct(high.alias("high"), low.alias("low"))
        )

    buckets = entries.groupBy("mask", "bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    return buckets.filter(size("members") > 1).select(
        inline(flatten(transform("members", find_pairs)))
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``radius``. ``component_id`` is the
    smallest ``doc_id`` in the connected component, including the document's own.

    Null and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved and share a
    component. Rows with a null id are matched too, but never supply a ``component_id``. Other columns are ignored, and
    an empty input returns an empty result.
    """
    hashed = materialize(
        docs.select("doc_id", simhash(col("text"), shingle_words).alias("fingerprint"))
    )
    nodes = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("size")
        )
    )
    roots = connected_components(find_near_pairs(nodes, radius)).withColumnRenamed(
        "node", "fingerprint"
    )
    matched = materialize(
        nodes.join(roots, "fingerprint", "left")
        .filter(col("root").isNotNull() | (col("size") > 1))
        .select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    labels = materialize(
        matched.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    lookup = materialize(
        skew_safe_join(matched, labels, ["root"], "fingerprint").select(
            "fingerprint", "component_id"
        )
    )
    return skew_safe_join(hashed, lookup, ["fingerprint"], "doc_id").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Null ids sort first here, and exact duplicate rows are reduced to one copy.
    """
    groups = find_near_duplicate_groups(
        docs.select(row_key().alias("doc_id"), "text"), shingle_words, radius
    )
    dedup_flags = materialize(
        groups.groupBy(
            col("doc_id").alias("row_key"),
            (col("doc_id") == col("component_id")).alias("stays"),
        )
        .count()
        .filter(~col("stays") | (col("count") > 1))
        .drop("count")
    )
    flagged_df = join_doc_results(docs, dedup_flags)
    deduped_df = flagged_df.filter(col("stays").isNull())
    if not dedup_flags.filter("stays").isEmpty():
        deduped_df = deduped_df.unionByName(
            flagged_df.filter("stays").dropDuplicates(["row_key"])
        )
    return deduped_df.select("doc.*")
