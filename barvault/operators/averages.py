"""Rolling and exponential moving averages over each symbol's base bars, with no lookahead."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    map_from_entries,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from barvault.functions.bars import all_of
from barvault.functions.times import DAY_MS, HOUR_MS, floor_div, floor_to
from barvault.operators.filters import filter_base_interval
from barvault.operators.ordered import BLOCK, context_window, with_overlapping_blocks

_PERIODS_PER_BLOCK = 24

_CHUNK_KEY = (BLOCK, "symbol", "chunk")
_CHUNKED_BLOCK_MS = 32 * DAY_MS

# Limit exponential weights within a chunk to this many orders of magnitude, well below double overflow.
_CHUNK_DECADES = 100

# A weight this many orders of magnitude below 1 underflows to zero as a double.
_UNDERFLOW_DECADES = 324


def compute_rolling_stats(bars: DataFrame, length_ms: int = HOUR_MS) -> DataFrame:
    """Compute the bar count, mean close, high, low and volume over the trailing ``length_ms`` at each base bar.

    Spark recomputes a sliding window frame for every row. Splitting time into periods of the frame's length
    turns each frame into a prefix of the current period plus a suffix of the previous one, both running
    aggregates. The cost per bar is therefore independent of the frame size, and no subtraction is needed.
    """
    is_own_period = col("is_own")
    running_window = Window.partitionBy("period", BLOCK, "symbol").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = running_window.orderBy("offset", is_own_period)
    desc_window = running_window.orderBy(desc("offset"), is_own_period.desc())

    def aggregate_parts(
        agg_func: Callable[[Column], Column], name: str
    ) -> tuple[Column, Column]:
        value = col(name)
        return agg_func(when(is_own_period, value)).over(asc_window), agg_func(
            when(~is_own_period, value)
        ).over(desc_window)

    def sum_parts(agg_func: Callable[[Column], Column], name: str) -> Column:
        prefix, suffix = aggregate_parts(agg_func, name)
        return coalesce(prefix, lit(0)) + coalesce(suffix, lit(0))

    stats = {
        "bars": sum_parts(count, "open_time"),
        "mean_close": try_divide(sum_parts(F.sum, "close"), sum_parts(count, "close")),
        "max_high": greatest(*aggregate_parts(F.max, "high")),
        "min_low": least(*aggregate_parts(F.min, "low")),
        "volume": sum_parts(F.sum, "volume"),
    }
    replicated = _replicate_to_next_period(filter_base_interval(bars), length_ms)
    return (
        replicated.withColumns(stats)
        .filter(is_own_period)
        .select("symbol", "open_time", *stats)
    )


def _replicate_to_next_period(bars: DataFrame, length_ms: int) -> DataFrame:
    """Emit each bar in its own ``period`` and the next, at the same ``offset``. Rows are exploded after the shuffle."""
    block_ms = _PERIODS_PER_BLOCK * length_ms
    period = col("period")
    own_period = floor_to("open_time", length_ms)
    return (
        with_overlapping_blocks(bars, before_ms=length_ms, block_ms=block_ms)
        .repartition(BLOCK, "symbol")
        .withColumn("period", explode(array(own_period, own_period + length_ms)))
        .filter(floor_to(period, block_ms) == col(BLOCK))
        .withColumns(
            {"offset": col("open_time") - own_period, "is_own": period == own_period}
        )
    )


def compute_emas(bars: DataFrame, spans: Sequence[int] = (12, 26)) -> DataFrame:
    """Compute the EMAs ``ema_<span>`` of the close over each symbol's full history, one step per bar.

    With ``decay = 1 - 2 / (span + 1)``, the EMA ``step`` bars into a chunk is ``decay ** step`` times the
    sum of the chunk's initial EMA and a running sum of ``(1 - decay) * close / decay ** step``. Chunks are
    therefore summed in parallel, and their initial EMAs are derived from one summary row per chunk.
    """
    if not spans or min(spans) < 2:
        raise ValueError("spans must be at least 2")
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    chunk_size = int(_CHUNK_DECADES / -math.log10(min(decays.values())))
    terms = {
        name: (1 - decay) * col("close") / F.pow(decay, "step")
        for name, decay in decays.items()
    }
    chunked = _split_into_chunks(filter_base_interval(bars), chunk_size).withColumns(
        terms
    )

    running_window = (
        Window.partitionBy(*_CHUNK_KEY)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    initial_emas = col("before_chunk")[col("chunk")]
    return (
        chunked.withColumns({name: F.sum(name).over(running_window) for name in decays})
        .join(_compute_initial_emas(chunked, decays, chunk_size), [BLOCK, "symbol"])
        .withColumns(
            {
                name: (initial_emas[name] + col(name)) * F.pow(decay, "step")
                for name, decay in decays.items()
            }
        )
        .select("symbol", "open_time", *decays)
    )


def _split_into_chunks(bars: DataFrame, chunk_size: int) -> DataFrame:
    """Split the closes in each time block into numbered chunks. ``step`` is the 1-based position in the chunk."""
    row_index = col("place")
    return (
        bars.select(
            "symbol",
            "open_time",
            "close",
            floor_to("open_time", _CHUNKED_BLOCK_MS).alias(BLOCK),
        )
        # Filter null join keys here so both sides reuse one shuffle. The later join would filter only one side.
        .filter(all_of(col(name).isNotNull() for name in ("close", "symbol", BLOCK)))
        .withColumn("place", row_number().over(context_window()).cast("long") - 1)
        .withColumns(
            {
                "chunk": floor_div(row_index, chunk_size),
                "step": row_index - floor_to(row_index, chunk_size) + 1,
            }
        )
    )


def _compute_initial_emas(
    chunked: DataFrame, decays: dict[str, float], chunk_size: int
) -> DataFrame:
    """Build ``before_chunk`` for each block and symbol: a map from chunk number to the chunk's initial EMAs."""
    history_window = Window.partitionBy("symbol").orderBy(BLOCK, "chunk")
    chunk_summaries = (
        chunked.groupBy(*_CHUNK_KEY)
        .agg(
            F.max("step").alias("steps"),
            min_by("close", "step").alias("first_close"),
            *[
                (F.sum(name) * F.pow(decay, F.max("step"))).alias(name)
                for name, decay in decays.items()
            ],
        )
        .withColumns(
            {
                "steps_through": F.sum("steps").over(history_window),
                "seed": first("first_close").over(history_window),
            }
        )
    )
    # The weights of older chunks underflow to zero, so excluding them does not change the result.
    lookback_steps = (
        math.ceil(_UNDERFLOW_DECADES / -math.log10(max(decays.values()))) + chunk_size
    )
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy("steps_through")
        .rangeBetween(-lookback_steps, -1)
    )
    steps_before = col("steps_through") - col("steps")

    def compute_initial_ema(name: str) -> Column:
        def add_chunk(acc: Column, chunk: Column) -> Column:
            return acc + chunk[name] * F.pow(
                decays[name], steps_before - chunk["steps_through"]
            )

        return aggregate(
            "earlier", col("seed") * F.pow(decays[name], steps_before), add_chunk
        ).alias(name)

    return (
        chunk_summaries.withColumn(
            "earlier",
            collect_list(struct("steps_through", *decays)).over(lookback_window),
        )
        .withColumn("averages", struct(*map(compute_initial_ema, decays)))
        .groupBy(BLOCK, "symbol")
        .agg(
            map_from_entries(collect_list(struct("chunk", "averages"))).alias(
                "before_chunk"
            )
        )
    )
