"""Tests for the two-pass shuffle that distributes records across shards."""

import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit, sort_array, when

from barvault.llm.sharding import fisher_yates, write_shards
from tests.llm.corpora import to_multiset, generate_text, table, with_extra_columns


def reference_shuffle(count, seed):
    permutation = list(range(count))
    for i in range(count):
        digest = xxhash.xxh64_digest(
            struct.pack("<q", i), xxhash.xxh64_intdigest(struct.pack("<q", seed), 42)
        )
        swap_index = int.from_bytes(digest, signed=True) % (i + 1)
        permutation[i], permutation[swap_index] = (
            permutation[swap_index],
            permutation[i],
        )
    return permutation


def test_fisher_yates_matches_in_place_reference(spark):
    sizes_df = table(spark, zip([*range(1, 130), 1 << 16]), "size long")
    for count, index_pairs in sizes_df.select(
        "size", fisher_yates(col("size"), col("size") + 9)
    ).collect():
        assert to_multiset(index_pairs) == to_multiset(
            zip(reference_shuffle(count, count + 9), range(count))
        )


def test_permutations_are_uniformly_distributed(spark):
    permutation_counts = to_multiset(
        spark.range(24_000).select(sort_array(fisher_yates(lit(4), col("id"))).place)
    )
    assert len(permutation_counts) == 24 and all(
        850 < count < 1150 for count in permutation_counts.values()
    )


def test_shards_are_balanced_contiguous_and_complete(spark, folder):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 8) if doc_id % 3 else "a copy")
        for doc_id in range(1000)
    ]
    rows += [
        (None, None),
        (None, ""),
        (2000, None),
        (2001, "long " * 100_000),
        *[rows[1]] * 300,
    ]
    docs = with_extra_columns(
        table(spark, rows),
        "bucket record ticket offset count arrival position shard slot",
    )
    sharded_df = write_shards(
        docs, folder / "out", shards=7, bucket_rows=20, bucket_bytes=50_000
    )
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        (*row, *["extra"] * 8) for row in rows
    )
    shard_sizes = Counter(row.shard for row in sharded_df.select("shard").collect())
    assert (
        sorted(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    )
    assert to_multiset(sharded_df.select("shard", "slot")) == to_multiset(
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    )
    for path in Path(folder.path).glob("out/shard=*/*.parquet"):
        assert set(np.diff(pq.ParquetFile(path).read(["slot"])["slot"])) <= {1}


def test_heavily_duplicated_row_is_distributed_evenly_across_shards(spark, folder):
    docs = spark.range(30_000).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id"), lit("").alias("text")
    )
    duplicate_counts = (
        write_shards(docs, folder / "out", shards=10)
        .filter("doc_id IS NULL")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert len(duplicate_counts) == 10 and all(
        850 < row["count"] < 1150 for row in duplicate_counts
    )


def test_duplicates_of_large_row_are_split_across_buckets(spark, folder):
    write_shards(
        table(spark, [(1, "long " * 1000)] * 200),
        folder / "out",
        shards=1,
        bucket_bytes=50_000,
    )
    row_counts = [
        pq.ParquetFile(path).metadata.num_rows
        for path in Path(folder.path).glob("out/shard=0/*.parquet")
    ]
    assert sum(row_counts) == 200 and max(row_counts) < 30


def test_order_depends_on_seed_not_partitioning(spark, folder):
    docs = spark.range(600).select(col("id").alias("doc_id"), lit("same").alias("text"))

    def get_shuffled_ids(df, name, seed):
        return [
            row.doc_id
            for row in write_shards(df, folder / name, 3, seed)
            .orderBy("shard", "slot")
            .collect()
        ]

    seed_1_ids = get_shuffled_ids(docs, "a", 1)
    seed_2_ids = get_shuffled_ids(docs, "b", 2)
    assert seed_1_ids == get_shuffled_ids(docs.repartition(5), "c", 1)
    assert np.abs(np.corrcoef([seed_1_ids, seed_2_ids, range(600)])[0, 1:]).max() < 0.15


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_records_than_shards(spark, folder, count):
    written_rows = write_shards(
        table(spark, [(n, "x") for n in range(count)]), folder / "out", shards=24
    ).collect()
    assert [row.slot for row in written_rows] == [0] * count and len(
        {row.shard for row in written_rows}
    ) == count
