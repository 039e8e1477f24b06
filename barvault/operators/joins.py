"""Join strategies for inputs of unknown size and for skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Lookup rows hold a symbol and a few numbers, so this many rows take tens of megabytes.
BROADCAST_ROWS = 500_000

# Salt only the hottest keys to bound the broadcast size. Any other key holds less than
# 1 / _MAX_SALTED_KEYS of all rows and is joined unsalted.
_MAX_SALTED_KEYS = 50_000


def task_count(spark: SparkSession) -> int:
    """Return a partition count for stages that are far more expensive than their input size suggests.

    Adaptive query execution (AQE) coalesces partitions by size alone; an explicit count prevents that.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, to parallelise expensive processing."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow table for broadcast if its row count allows. It should be cheap to count or checkpointed.

    The optimizer overestimates aggregates of large tables and would shuffle the other side before learning
    the actual size. Tables above ``max_rows`` fall back to a sort-merge join, where AQE handles skew.
    """
    return broadcast(lookup) if lookup.count() <= max_rows else lookup.hint("merge")


def prefilter(
    df: DataFrame, keys: DataFrame, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Semi-join ``df`` with ``keys`` if they are small enough to broadcast; otherwise return ``df`` unchanged.

    This is only an optimization: the caller must still join ``keys`` later, so it should be checkpointed.
    """
    return (
        df.join(broadcast(keys), keys.columns, "left_semi")
        if keys.count() <= max_rows
        else df
    )


def salted_join(
    probes: DataFrame,
    targets: DataFrame,
    on: Sequence[str],
    probe_id: str,
    probes_per_salt: int = 2_000,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join with key salting, for when each probe matches a bounded number of targets but many probes share a key.

    This skew appears only in the join output, where AQE cannot detect it. The probes of a hot key are hashed
    across a number of salts proportional to their count, and the key's targets are replicated to each salt.
    ``probes`` is read more than once and should be cheap to compute or checkpointed.
    """
    hot_keys = (
        probes.groupBy(*on)
        .agg(ceil(count("*") / probes_per_salt).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), *on)
        .limit(_MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    join_keys = [*on, "_salt"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(broadcast(hot_keys), list(on), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        return salted.repartition(task_count(df.sparkSession), *join_keys)

    salted_probes = salt_and_repartition(probes, pmod(xxhash64(probe_id), num_salts))
    replicated_targets = salt_and_repartition(
        targets, explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return (
        salted_probes.hint("merge")
        .join(replicated_targets, join_keys, how)
        .drop("_salt")
    )
