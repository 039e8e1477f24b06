"""Skew-resistant window functions that avoid processing an entire series in one task.

A window partitioned only by symbol would make the largest symbol a straggler task. Instead, each series is split
into blocks that are processed independently, and state from earlier blocks comes from a summary with one row
per block. Bounded frames need no summary: ``with_overlapping_blocks`` replicates the rows near block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

from barvault.functions.times import DAY_MS, column, floor_to
from barvault.operators.joins import broadcast_if_small
from barvault.scratch import checkpoint

BLOCK = "_block"
BLOCK_MS = DAY_MS

_CARRY = "_carry"
_INSTANT = "_instant"


@dataclass(frozen=True)
class Ordering:
    """The sort order of rows within each group defined by ``keys``.

    ``block`` must be non-decreasing along ``order``. Use ``None`` for groups small enough not to need splitting.
    With blocks, each method reads its input twice: once for the rows and once for the summary.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None

    def number(self, df: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        return self._two_levels(
            df,
            name,
            within=lambda window: F.row_number().over(window).cast("long"),
            across=_preceding_row_count,
            merge=lambda local, carry: local + carry,
        )

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of ``value``, including the current row and its ties; 0 if there are no values."""
        return self._two_levels(
            df,
            name,
            within=F.sum(value).over,
            across=lambda blocks: F.sum(F.sum(value)).over(_preceding_frame(blocks)),
            merge=lambda local, carry: coalesce(local, lit(0))
            + coalesce(carry, lit(0)),
        )

    def running_max(
        self, df: DataFrame, name: str, value: Column, *, before: bool = False
    ) -> DataFrame:
        """Add the running max of ``value`` through the current row and its ties, or over preceding rows if ``before``."""
        return self._two_levels(
            df,
            name,
            within=lambda window: F.max(value).over(
                _preceding_frame(window) if before else window
            ),
            across=lambda blocks: F.max(F.max(value)).over(_preceding_frame(blocks)),
            merge=greatest,
        )

    def lag(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the previous row. ``value`` must not be null."""
        return self._two_levels(
            df,
            name,
            within=F.lag(value).over,
            across=F.lag(max_by(value, struct(*self.order))).over,
            merge=coalesce,
        )

    def lead(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the next row. ``value`` must not be null."""
        return self._two_levels(
            df,
            name,
            within=F.lead(value).over,
            across=F.lead(min_by(value, struct(*self.order))).over,
            merge=coalesce,
        )

    def head(self, df: DataFrame, count: int) -> DataFrame:
        """Return the first ``count`` rows of each group. Later blocks are never shuffled or sorted."""
        with_block = self._blocked(df)
        leading_blocks = checkpoint(
            self._summary(with_block, _preceding_row_count).filter(col(_CARRY) < count)
        )
        row_number = col(_CARRY) + F.row_number().over(self._block_window)
        numbered = with_block.join(
            broadcast_if_small(leading_blocks), [BLOCK, *self.keys]
        ).withColumn("_place", row_number)
        return numbered.filter(col("_place") <= count).select(*df.columns)

    @property
    def _block_window(self) -> WindowSpec:
        return Window.partitionBy(BLOCK, *self.keys).orderBy(*self.order)

    def _blocked(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BLOCK, lit(0) if self.block is None else self.block)

    def _summary(
        self, with_block: DataFrame, across: Callable[[WindowSpec], Column]
    ) -> DataFrame:
        blocks = Window.partitionBy(*self.keys).orderBy(BLOCK)
        return with_block.groupBy(BLOCK, *self.keys).agg(across(blocks).alias(_CARRY))

    def _two_levels(
        self,
        df: DataFrame,
        name: str,
        within: Callable[[WindowSpec], Column],
        across: Callable[[WindowSpec], Column],
        merge: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if self.block is None:
            return df.withColumn(
                name, within(Window.partitionBy(*self.keys).orderBy(*self.order))
            )
        with_block = self._blocked(df)
        # The window and the join need the same partitioning, so the rows are shuffled once.
        windowed = with_block.withColumn("_local", within(self._block_window))
        joined = windowed.join(self._summary(with_block, across), [BLOCK, *self.keys])
        return joined.select(*df.columns, merge(col("_local"), col(_CARRY)).alias(name))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _preceding_row_count(blocks: WindowSpec) -> Column:
    return coalesce(F.sum(F.count("*")).over(_preceding_frame(blocks)), lit(0))


def order_by_time(keys: Sequence[str], time_col: str = "open_time") -> Ordering:
    """Order by a time column, in blocks of one day."""
    return Ordering(keys, [time_col], floor_to(time_col, BLOCK_MS))


def as_of_join(
    probes: DataFrame,
    as_of_times: dict[str, Column],
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    accumulate: Callable[
        [Ordering, DataFrame, str, Column], DataFrame
    ] = Ordering.running_max,
) -> DataFrame:
    """Add a column to ``probes`` per entry in ``as_of_times``, with ``value`` accumulated over events at or before it.

    The distinct lookup times are unioned with the events, so the cost is linear in both inputs, the
    lookback is unbounded, and a timestamp shared by many probes is looked up only once.
    """
    lookup_times = probes.select(
        *keys, explode(array(*as_of_times.values())).alias(_INSTANT)
    ).distinct()
    event_values = events.select(
        *keys, col(time_col).alias(_INSTANT), value.alias("_value")
    )
    timeline = event_values.unionByName(
        lookup_times.withColumn("_asked", lit(True)), allowMissingColumns=True
    )
    as_of_values = accumulate(
        order_by_time(keys, _INSTANT), timeline, "_answer", col("_value")
    ).filter("_asked")
    if len(as_of_times) > 1:
        as_of_values = checkpoint(as_of_values)
    for name, as_of_time in as_of_times.items():
        lookup = as_of_values.select(*keys, _INSTANT, col("_answer").alias(name))
        joined = probes.withColumn(_INSTANT, as_of_time).join(
            lookup, [_INSTANT, *keys], "left"
        )
        probes = joined.select(*probes.columns, name)
    return probes


def with_overlapping_blocks(
    bars: DataFrame, before_ms: int, after_ms: int = 0, block_ms: int = BLOCK_MS
) -> DataFrame:
    """Assign bars to time blocks, replicating each bar into any other block whose window frames include it.

    Frames over ``context_window()`` may then look ``before_ms`` back and ``after_ms`` ahead. Drop the copies
    afterwards with ``where(is_original(block_ms))``.
    """
    time = col("open_time")
    first_block = floor_to(time - after_ms, block_ms)
    last_block = floor_to(time + before_ms, block_ms)
    return bars.withColumn(
        BLOCK, explode(sequence(first_block, last_block, column(block_ms)))
    )


def context_window() -> WindowSpec:
    """Return a time-ordered window partitioned by block and symbol, for use after ``with_overlapping_blocks``."""
    return Window.partitionBy(BLOCK, "symbol").orderBy("open_time")


def is_original(block_ms: int = BLOCK_MS) -> Column:
    """Return true for a bar in its own block and false for the copies added by ``with_overlapping_blocks``."""
    return col(BLOCK) == floor_to("open_time", block_ms)
