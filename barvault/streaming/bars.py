"""Streaming jobs that consume typed deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from barvault.functions.intervals import bucket_start
from barvault.functions.times import MINUTE_MS
from barvault.location import Location
from barvault.operators.deliveries import get_latest_deliveries
from barvault.operators.filters import filter_base_interval
from barvault.operators.joins import broadcast_if_small, task_count
from barvault.operators.presence import (
    find_gaps_between_runs,
    merge_runs,
    build_presence_masks,
    masks_to_spans,
)
from barvault.operators.rollup import aggregate_buckets, drop_incomplete
from barvault.schema import (
    BAR_SCHEMA,
    DELIVERY_ORDER,
    DELIVERY_SCHEMA,
    INTEGER,
    SERIES_KEY,
    SYMBOL_SCHEMA,
    record,
)
from barvault.scratch import checkpoint, materialize
from barvault.sources.partitions import PartitionedTable
from barvault.streaming.job import StreamJob


class LatestBars(StreamJob):
    """Maintains the latest bar of each series. The state store holds one row per series."""

    output_mode = "complete"

    def __init__(self, home: Location) -> None:
        super().__init__(home)
        self._latest = PartitionedTable(home / "latest", DELIVERY_SCHEMA, ["interval"])

    def prepare(self, *streams: DataFrame) -> DataFrame:
        latest_bar = max_by(
            struct(*DELIVERY_SCHEMA.names), struct("open_time", *DELIVERY_ORDER)
        )
        return (
            super()
            .prepare(*streams)
            .groupBy(*SERIES_KEY)
            .agg(latest_bar.alias("bar"))
            .select("bar.*")
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        self._latest.replace(batch_df)

    def bars(self) -> DataFrame:
        """Return the latest bar received for each series."""
        return self._latest.read()


class DailyBars(StreamJob):
    """Maintains daily bars incrementally, including corrections.

    A correction can lower a high, which a running aggregate cannot retract. The latest delivery of each minute is
    therefore stored, partitioned by symbol and month, and used to recompute the days a micro-batch affects. Partition
    size is bounded, so the data read per micro-batch does not grow with the number of earlier batches.
    """

    def __init__(self, home: Location) -> None:
        super().__init__(home)
        self.minutes = PartitionedTable(
            home / "minutes",
            record(DELIVERY_SCHEMA, month=INTEGER),
            ["symbol", "month"],
        )
        self._days = PartitionedTable(
            home / "days", record(BAR_SCHEMA, month=INTEGER), ["month"]
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        month = bucket_start("open_time", "1mo")
        day = bucket_start("open_time", "1d")
        incoming = filter_base_interval(batch_df).withColumn("month", month)
        affected_days = checkpoint(
            incoming.select(day.alias("day"), "symbol", "month").distinct()
        )
        self.minutes.recover()
        merged = materialize(
            get_latest_deliveries(
                self.minutes.matching(affected_days).unionByName(incoming)
            )
        )
        self.minutes.replace(
            merged.repartition(task_count(batch_df.sparkSession), "symbol", "month")
        )

        self._days.recover()
        day_keys = broadcast_if_small(affected_days)
        minute_bars = merged.withColumn("day", day).join(
            day_keys, ["day", "symbol"], "left_semi"
        )
        unchanged = (
            self._days.matching(affected_days)
            .withColumn("day", day)
            .join(day_keys, ["day", "symbol"], "left_anti")
        )
        # Days without a price keep a row that is filtered out on read, so partitions never need to be deleted.
        recomputed = aggregate_buckets(minute_bars, ["1d"]).withColumn("month", month)
        self._days.replace(
            recomputed.unionByName(unchanged.drop("day")).hint("rebalance", "month")
        )

    def bars(self) -> DataFrame:
        """Return the current daily bars."""
        return drop_incomplete(self._days.read().drop("month"))


class GapMonitor(StreamJob):
    """Tracks unfilled gaps in each symbol's base series.

    Each row stores a run of consecutive timestamps and the start of the next run, so every row except a symbol's
    last defines a gap. Individual timestamps are not stored, so the table grows with gaps rather than bars.
    """

    def __init__(self, home: Location) -> None:
        super().__init__(home)
        schema = record(SYMBOL_SCHEMA, first=INTEGER, last=INTEGER, next_first=INTEGER)
        self._runs = PartitionedTable(home / "holes", schema, ["symbol"])

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.add(batch_df)

    def add(self, bars: DataFrame) -> None:
        """Merge the timestamps of ``bars`` into the stored runs, rewriting only the affected symbols."""
        self._runs.recover()
        bars = filter_base_interval(bars)
        new_runs = masks_to_spans(
            build_presence_masks(bars, ["symbol"], MINUTE_MS), ["symbol"], MINUTE_MS
        )
        stored_runs = self._runs.matching(bars).drop("next_first")
        self._runs.replace(
            merge_runs(stored_runs.unionByName(new_runs), ["symbol"], MINUTE_MS).hint(
                "rebalance", "symbol"
            )
        )

    def holes(self) -> DataFrame:
        """Return the unfilled gaps as ``(symbol, gap_start, gap_end, missing_bars)``."""
        return find_gaps_between_runs(self._runs.read(), ["symbol"], MINUTE_MS)
