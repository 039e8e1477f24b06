"""Track run progress in real time by joining the request stream with the delivery stream."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from barvault.functions.bars import sum_or_zero
from barvault.functions.times import MINUTE_MS
from barvault.location import Location
from barvault.operators.joins import broadcast_if_small
from barvault.operators.presence import SLOTS_PER_CELL, cell_of, has_slot, slot_bit
from barvault.schema import INTEGER, TEXT, record
from barvault.scratch import checkpoint
from barvault.sources.partitions import PartitionedTable
from barvault.streaming.job import StreamJob

_REQUEST_SCHEMA = record(
    batch_id=INTEGER, run_id=INTEGER, reason=TEXT, start_ms=INTEGER, end_ms=INTEGER
)

# Deliveries for consecutive minutes are encoded in one row: a bitmask of positions and the implied time of position 0.
_BITMASK_SCHEMA = record(cell=INTEGER, mask=INTEGER, origin=INTEGER)

_COUNTER_SCHEMA = record(
    requests=INTEGER,
    empty_requests=INTEGER,
    rows_received=INTEGER,
    rows_out_of_range=INTEGER,
)

_BATCHES_PER_PARTITION = 16_384


class RunProgress(StreamJob):
    """Counts requests and delivered rows per run and reason. Start it with both streams, requests first.

    Either side can arrive first with unbounded delay, so a stream-stream join could never evict its state.
    Instead, rows are stored in a bitmask-encoded table partitioned by ``shelf``. Each partition holds up to about
    ``batches_per_shelf`` batches first seen at around the same time. A micro-batch compacts and re-aggregates only
    the affected partitions. The encoding also deduplicates rows before any join and makes retries idempotent.
    """

    def __init__(
        self, root: Location, batches_per_shelf: int = _BATCHES_PER_PARTITION
    ) -> None:
        super().__init__(root)
        self._batches_per_shelf = batches_per_shelf
        self.arrivals = PartitionedTable(
            root / "arrivals",
            record(_REQUEST_SCHEMA, _BITMASK_SCHEMA, shelf=INTEGER),
            ["shelf"],
        )
        counts_schema = record(
            _COUNTER_SCHEMA, run_id=INTEGER, reason=TEXT, shelf=INTEGER
        )
        self._counts = PartitionedTable(root / "counts", counts_schema, ["shelf"])

    def prepare(self, *streams: DataFrame) -> DataFrame:
        requests, deliveries = streams
        positions = deliveries.select("batch_id", "pos", "open_time")
        return requests.select(*_REQUEST_SCHEMA.names).unionByName(
            positions, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        encoded = checkpoint(_merge_bitmasks(_encode_bitmasks(batch_df)))
        self.arrivals.recover()
        assignments = checkpoint(self._shelve(encoded.select("batch_id").distinct()))
        lookup = broadcast_if_small(assignments.withColumnRenamed("batch_id", "placed"))
        incoming = encoded.join(lookup, col("batch_id").eqNullSafe(col("placed"))).drop(
            "placed"
        )
        compacted = checkpoint(
            _merge_bitmasks(
                self.arrivals.matching(assignments).unionByName(incoming), "shelf"
            )
        )
        self.arrivals.replace(compacted.hint("rebalance", "shelf"))
        self._counts.replace(_aggregate_counters(compacted).hint("rebalance", "shelf"))

    def totals(self) -> DataFrame:
        """Return the current counters for each run and reason."""
        sums = [sum_or_zero(name).alias(name) for name in _COUNTER_SCHEMA.names]
        return self._counts.read().groupBy("run_id", "reason").agg(*sums)

    def _shelve(self, batches: DataFrame) -> DataFrame:
        """Assign each distinct ``batch_id`` to its existing ``shelf`` partition, or to one with spare capacity.

        Ids can be arbitrarily sparse, so fixed id ranges could leave one batch per partition. Assignments never
        change, so late rows and retries go to the same partition. The id range filter enables Parquet file skipping.
        """
        batch_id = col("batch_id")
        batch_count, min_id, max_id = batches.agg(
            count("*"), F.min(batch_id), F.max(batch_id)
        ).first()
        stored = self.arrivals.read().select("batch_id", "shelf")
        candidates = stored.filter(batch_id.between(min_id, max_id) | batch_id.isNull())
        incoming_ids = broadcast_if_small(
            batches.withColumnRenamed("batch_id", "wanted")
        )
        existing = checkpoint(
            candidates.join(
                incoming_ids, batch_id.eqNullSafe(col("wanted")), "left_semi"
            ).distinct()
        )
        partition_id = coalesce(
            F.max("shelf"),
            self._shelf_with_room(stored, batch_count - existing.count()),
        )
        return (
            existing.unionByName(batches, allowMissingColumns=True)
            .groupBy(batch_id)
            .agg(partition_id.alias("shelf"))
        )

    def _shelf_with_room(self, stored: DataFrame, new_batch_count: int) -> Column:
        """Assign new batches to the last partition if they all fit, otherwise hash them across enough new ones."""
        last_partition = stored.agg(F.max("shelf")).first()[0] or 0
        stored_batch_count = (
            stored.filter(col("shelf") == last_partition).distinct().count()
        )
        if (
            stored_batch_count + new_batch_count <= self._batches_per_shelf
            or not new_batch_count
        ):
            return lit(last_partition)
        # Salt the hash to avoid partition skew when the stream itself was split by a hash of the id.
        salted_hash = xxhash64(lit(last_partition), "batch_id")
        return (
            last_partition
            + 1
            + pmod(
                salted_hash, lit(math.ceil(new_batch_count / self._batches_per_shelf))
            )
        )


def _encode_bitmasks(batch_df: DataFrame) -> DataFrame:
    return batch_df.withColumns(
        {
            "cell": cell_of("pos", 1),
            "origin": col("open_time") - col("pos") * MINUTE_MS,
            "mask": slot_bit("pos", 1),
        }
    )


def _merge_bitmasks(arrivals: DataFrame, *extra_keys: str) -> DataFrame:
    return arrivals.groupBy(*_REQUEST_SCHEMA.names, *extra_keys, "cell", "origin").agg(
        bit_or("mask").alias("mask")
    )


def _decode_bitmasks(encoded: DataFrame) -> DataFrame:
    return (
        encoded.withColumn(
            "pos", explode(sequence("cell", col("cell") + (SLOTS_PER_CELL - 1)))
        )
        .filter(has_slot("mask", "pos", 1))
        .withColumn("open_time", col("origin") + col("pos") * MINUTE_MS)
    )


def _aggregate_counters(arrivals: DataFrame) -> DataFrame:
    """Aggregate counters by partition, run and reason. Deliveries are counted only after their request arrives."""
    is_request = col("mask").isNull()
    open_time = col("open_time")
    request_keys = ["batch_id", "shelf", "run_id", "reason"]
    requests = arrivals.filter(is_request).select(*_REQUEST_SCHEMA.names, "shelf")
    encoded_deliveries = arrivals.filter(~is_request).select(
        "batch_id", *_BITMASK_SCHEMA.names
    )

    def count_distinct_positions(condition: Column) -> Column:
        return coalesce(bit_count(bit_or(when(condition, slot_bit("pos", 1)))), lit(0))

    is_out_of_range = (open_time < col("start_ms")) | (open_time > col("end_ms"))
    return (
        _decode_bitmasks(encoded_deliveries.join(requests, "batch_id"))
        .groupBy(*request_keys, "cell")
        .agg(
            count_distinct_positions(lit(True)).alias("rows"),
            count_distinct_positions(is_out_of_range).alias("strays"),
        )
        .unionByName(requests.select(*request_keys), allowMissingColumns=True)
        .groupBy(*request_keys)
        .agg(sum_or_zero("rows").alias("rows"), sum_or_zero("strays").alias("strays"))
        .groupBy("shelf", "run_id", "reason")
        .agg(
            count("*").alias("requests"),
            count_if(col("rows") == 0).alias("empty_requests"),
            F.sum("rows").alias("rows_received"),
            F.sum("strays").alias("rows_out_of_range"),
        )
    )
