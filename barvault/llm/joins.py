"""Helpers for joining results back to a corpus whose join keys may be heavily skewed."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from barvault.operators.joins import salted_join

# Maximum size of a broadcast table, measured as JSON, which approximates its size in memory.
BROADCAST_BYTES = 16 << 20

# When the table is too large to broadcast, hot keys are split into salt buckets of this many rows.
ROWS_PER_SALT = 50_000


def row_key() -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or not unique. Only duplicates share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results`` on ``row_key``, with each document nested in a ``doc`` struct.

    Nesting prevents name collisions between ``docs`` and intermediate columns. ``results`` should be checkpointed.
    """
    hinted_results = (
        broadcast(results) if _is_broadcastable(results) else results.hint("merge")
    )
    return docs.select(row_key(), struct("*").alias("doc")).join(
        hinted_results, "row_key", "left"
    )


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: Literal["inner", "left"] = "left",
) -> DataFrame:
    """Join ``rows`` to a checkpointed ``table`` with few rows per key, without sending a hot key to a single task.

    The table is measured and broadcast if it is small enough. Otherwise hot keys are salted by the ``salt_by`` column.
    """
    if _is_broadcastable(table):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, salt_by, ROWS_PER_SALT, how)


def _is_broadcastable(table: DataFrame) -> bool:
    (size_bytes,) = table.agg(
        coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))
    ).first()
    return size_bytes <= BROADCAST_BYTES
