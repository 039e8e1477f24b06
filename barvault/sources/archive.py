"""Bar archive stored as Parquet, partitioned by symbol, interval and UTC year. Each file is sorted by time.

Keys are unique, so partition size is bounded (525,600 minute bars a year) regardless of a symbol's trading activity.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, when
from pyspark.sql.types import IntegerType

from barvault.functions.bars import sum_or_zero
from barvault.functions.intervals import DERIVED_INTERVALS
from barvault.functions.times import floor_to
from barvault.location import Location
from barvault.operators.deliveries import get_latest_deliveries
from barvault.operators.filters import with_year
from barvault.operators.joins import task_count
from barvault.schema import (
    BAR_COLUMNS,
    BAR_KEY,
    DELIVERY_ORDER,
    DELIVERY_SCHEMA,
    PARTITION_KEY,
    SERIES_KEY,
    record,
)
from barvault.scratch import checkpoint
from barvault.sources.partitions import PartitionedTable

# A year of minute bars can only exceed this with duplicates. Such input is deduplicated first, in a separate shuffle.
MAX_INCOMING_PER_PARTITION = 1_000_000

# Derived partitions are small and each task creates its own copy of the parent folders, so batch consecutive years.
_DERIVED_YEARS_PER_TASK = 16


@dataclass(frozen=True)
class BarArchive:
    """A partitioned table of bars. A missing folder is treated as an empty archive.

    Every writer stores each bar's delivery order when it is known. With ``keeps_delivery_order``, an upsert
    never overwrites a bar with an earlier delivery, so pages may arrive out of order.
    """

    location: Location
    keeps_delivery_order: bool = False

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.location, record(DELIVERY_SCHEMA, year=IntegerType()), PARTITION_KEY
        )

    def recover(self) -> None:
        """Restore files left missing by an interrupted upsert. Jobs must call this before relying on stored bars."""
        self._table.recover()

    def scan(
        self, partitions: DataFrame | None = None, *, later_years: bool = False
    ) -> DataFrame:
        """Return bars with their ``year``, optionally limited to the partitions matching a row of ``partitions``.

        With ``later_years``, each row's ``year`` is an inclusive lower bound. Files are listed eagerly, so scan
        again after a write.
        """
        lower_bound_col = "year" if later_years else None
        df = (
            self._table.read()
            if partitions is None
            else self._table.matching(partitions, onward=lower_bound_col)
        )
        return df.filter(~_is_placeholder()).drop(*DELIVERY_ORDER)

    def read(
        self,
        symbols: DataFrame | None = None,
        intervals: Iterable[str] | None = None,
        years: Iterable[int] | None = None,
    ) -> DataFrame:
        """Return bars filtered by symbol, interval and year. ``None`` disables a filter."""
        df = self.scan(symbols)
        for name, values in (("interval", intervals), ("year", years)):
            if values is not None:
                df = df.filter(col(name).isin(list(values)))
        return df.select(*BAR_COLUMNS)

    def create(self, bars: DataFrame) -> None:
        """Create an archive from bars with unique keys, failing if it exists. Empty input writes no files."""
        self._table.create(
            _sort_for_write(_repartition_for_write(with_year(bars.to(DELIVERY_SCHEMA))))
        )

    def upsert(self, bars: DataFrame, withdrawn: DataFrame | None = None) -> int:
        """Insert or fully replace bars, and return the input row count, including duplicates.

        If ``bars`` has ``batch_id`` and ``pos``, the latest delivery per key is kept; otherwise keys must be
        unique. Stored bars whose keys appear in ``withdrawn`` are deleted. Only affected partitions are read
        and rewritten, and empty input writes nothing. ``bars`` is evaluated twice.
        """
        if withdrawn is not None:
            bars = bars.unionByName(
                withdrawn.select(*BAR_KEY), allowMissingColumns=True
            )
        counts = checkpoint(
            with_year(bars)
            .groupBy(*PARTITION_KEY, _is_placeholder().alias("is_withdrawn"))
            .count()
        )
        rows_received, has_withdrawals, max_partition_rows = counts.agg(
            sum_or_zero(when(~col("is_withdrawn"), col("count"))),
            F.max("is_withdrawn"),
            F.max("count"),
        ).first()
        if max_partition_rows is None:
            return 0
        if max_partition_rows > MAX_INCOMING_PER_PARTITION:
            bars = get_latest_deliveries(bars.to(DELIVERY_SCHEMA))
        self.recover()
        self.write_merged(
            self._table.matching(counts).filter(~_is_placeholder()),
            bars,
            has_withdrawals=has_withdrawals,
        )
        return rows_received

    def write_merged(
        self, stored: DataFrame, incoming: DataFrame, *, has_withdrawals: bool = False
    ) -> None:
        """Merge ``incoming`` into ``stored`` (complete partitions, with ``year``) and overwrite those partitions."""
        incoming = with_year(incoming.to(DELIVERY_SCHEMA)).withColumn(
            "is_incoming", lit(True)
        )
        # Nulls sort last, so any incoming row takes precedence over a stored row with no delivery order.
        precedence = (
            [*DELIVERY_ORDER, "is_incoming"]
            if self.keeps_delivery_order
            else ["is_incoming", *DELIVERY_ORDER]
        )
        # The window matches the partitioning and sort order of the output files, so both share one shuffle and sort.
        dedup_window = Window.partitionBy(*PARTITION_KEY, "open_time", "span").orderBy(
            *map(desc, precedence)
        )
        merged = (
            _repartition_for_write(
                stored.unionByName(incoming, allowMissingColumns=True)
            )
            .withColumn("rank", row_number().over(dedup_window))
            .filter(col("rank") == 1)
        )
        if has_withdrawals:
            merged = _drop_tombstones(merged)
        self._table.replace(_sort_for_write(merged))


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition by series and ``span`` of years, so that each table partition is written by a single task."""
    years_per_task = when(
        col("interval").isin(*DERIVED_INTERVALS), _DERIVED_YEARS_PER_TASK
    ).otherwise(1)
    return df.withColumn("span", floor_to("year", years_per_task)).repartition(
        task_count(df.sparkSession), *SERIES_KEY, "span"
    )


def _sort_for_write(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(*PARTITION_KEY, "open_time")


def _is_placeholder() -> Column:
    return col("close_time").isNull()


def _drop_tombstones(merged: DataFrame) -> DataFrame:
    """Drop tombstones, the key-only rows that mark withdrawn bars.

    Spark only overwrites partitions it writes to, so a partition with no bars left keeps them as placeholders.
    """
    bars_left = count("close_time").over(Window.partitionBy(*PARTITION_KEY, "span"))
    should_keep = ~_is_placeholder() | (col("bars_left") == 0)
    return (
        merged.withColumn("bars_left", bars_left).filter(should_keep).drop("bars_left")
    )
