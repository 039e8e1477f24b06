"""Data quality checks for invalid or suspicious bars and buckets."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from barvault.functions.bars import all_of, any_of
from barvault.functions.intervals import (
    DERIVED_INTERVALS,
    bucket_length_ms,
    bucket_start,
    validate_derived_intervals,
    explode_buckets,
)
from barvault.functions.times import HOUR_MS, MINUTE_MS, floor_div, floor_to
from barvault.operators.deliveries import SORT_KEY
from barvault.operators.filters import filter_base_interval
from barvault.operators.joins import broadcast_if_small, prefilter
from barvault.operators.ordered import (
    BLOCK,
    context_window,
    is_original,
    with_overlapping_blocks,
)
from barvault.operators.presence import slot_bit
from barvault.operators.rollup import roll_up
from barvault.schema import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    MEASURES,
    PRICE_COLUMNS,
    SERIES_KEY,
    VOLUME_COLUMNS,
)
from barvault.scratch import checkpoint

# Relative tolerance for comparing volumes, since floating-point sums depend on summation order.
VOLUME_TOLERANCE = 1e-6


def _rule_violations() -> dict[str, Column]:
    """Map each rule name to its violation condition. A comparison with null does not count as a violation."""
    open_, high, low, close = map(col, PRICE_COLUMNS)
    open_time = col("open_time")
    volume = col("volume")
    return {
        "missing_measure": any_of(col(name).isNull() for name in MEASURES),
        "nonpositive_price": least(*PRICE_COLUMNS) <= 0,
        "price_order": (high < greatest(open_, close, low))
        | (low > least(open_, close)),
        "negative_volume": least(*VOLUME_COLUMNS) < 0,
        "taker_exceeds_total": (col("taker_buy_base_asset_volume") > volume)
        | (col("taker_buy_quote_asset_volume") > col("quote_asset_volume")),
        "volume_without_trades": (volume > 0) & (col("number_of_trades") <= 0),
        "off_grid": open_time != floor_to(open_time, MINUTE_MS),
        "bad_close_time": col("close_time") != open_time + (MINUTE_MS - 1),
    }


def find_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return the base bars that fail validation, with the names of the violated rules in ``rules``."""
    violations = _rule_violations()
    violated_rules = array_compact(
        array(*[when(is_violated, name) for name, is_violated in violations.items()])
    )
    return (
        filter_base_interval(bars)
        .filter(any_of(violations.values()))
        .withColumn("rules", violated_rules)
    )


def audit_derived(
    bars: DataFrame, intervals: Iterable[str] = DERIVED_INTERVALS
) -> DataFrame:
    """Reconcile derived bars against the base bars, returning those with status ``missing``, ``stale`` or ``orphan``."""
    intervals = validate_derived_intervals(intervals)
    stored_bars = bars.filter(col("interval").isin(list(intervals))).select(
        *SORT_KEY, struct(*BAR_VALUE_COLUMNS).alias("stored")
    )
    expected_bars = roll_up(bars, intervals).select(
        *SORT_KEY, struct(*BAR_VALUE_COLUMNS).alias("expected")
    )
    stored = col("stored")
    expected = col("expected")

    def values_match(name: str) -> Column:
        stored_value = stored[name]
        expected_value = expected[name]
        if name in VOLUME_COLUMNS:
            return F.abs(stored_value - expected_value) <= VOLUME_TOLERANCE * greatest(
                F.abs(stored_value), F.abs(expected_value)
            )
        return stored_value == expected_value

    status = (
        when(stored.isNull(), "missing")
        .when(expected.isNull(), "orphan")
        .when(
            ~coalesce(all_of(map(values_match, BAR_VALUE_COLUMNS)), lit(False)), "stale"
        )
    )
    findings = expected_bars.join(stored_bars, SORT_KEY, "full").select(
        *BAR_KEY,
        status.alias("status"),
        stored["number_of_trades"].alias("stored_trades"),
        expected["number_of_trades"].alias("expected_trades"),
    )
    return findings.filter(col("status").isNotNull())


def find_incomplete_buckets(
    bars: DataFrame, intervals: Iterable[str] = DERIVED_INTERVALS
) -> DataFrame:
    """Return the derived buckets that have missing minutes or are ``dropped`` because a price column is all null."""
    grain_start = bucket_start("open_time", DERIVED_INTERVALS[0])
    partial_counts = (
        filter_base_interval(bars)
        .groupBy(grain_start.alias("start"), "symbol")
        .agg(
            bit_count(bit_or(slot_bit("open_time", MINUTE_MS))).alias("minutes"),
            *[count(name).alias(name) for name in PRICE_COLUMNS],
        )
    )
    buckets = (
        partial_counts.select(
            "*", explode_buckets("start", validate_derived_intervals(intervals))
        )
        .groupBy(col("bucket").alias("open_time"), *SERIES_KEY)
        .agg(
            F.sum("minutes").alias("minutes_present"),
            any_of(F.sum(name) == 0 for name in PRICE_COLUMNS).alias("dropped"),
        )
        .withColumn("minutes_expected", floor_div(bucket_length_ms(), MINUTE_MS))
    )
    incomplete = buckets.filter(
        col("dropped") | (col("minutes_present") < col("minutes_expected"))
    )
    return incomplete.select(*BAR_KEY, "minutes_expected", "minutes_present", "dropped")


def find_idle_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Return runs of at least ``min_bars`` consecutive base bars with no trades. A gap ends a run.

    Runs are detected within daily blocks. Only segments that cross midnight, at most two per block, are
    regrouped by symbol and merged. Bars with trades are shuffled only where they could interrupt a run.
    """
    time = col("open_time")
    window = context_window()
    idle_bars = (
        with_overlapping_blocks(
            _select_idle_run_candidates(filter_base_interval(bars)),
            MINUTE_MS,
            MINUTE_MS,
        )
        .withColumns(
            {
                "continues": coalesce(
                    time - lag("idle_time").over(window) <= MINUTE_MS, lit(False)
                ),
                "goes_on": coalesce(
                    lead("idle_time").over(window) - time <= MINUTE_MS, lit(False)
                ),
            }
        )
        .filter(is_original() & col("idle_time").isNotNull())
    )
    # run_start is still null for a segment whose run began in an earlier block.
    segments = (
        idle_bars.withColumn(
            "run_start", F.max(when(~col("continues"), time)).over(window)
        )
        .groupBy(BLOCK, "symbol", "run_start")
        .agg(
            F.max(time).alias("run_end"),
            count("*").alias("bars"),
            bool_and("goes_on").alias("goes_on"),
        )
    )
    is_complete_run = col("run_start").isNotNull() & ~col("goes_on")
    segment_window = Window.partitionBy(BLOCK, "symbol").orderBy("run_end")
    return (
        segments.withColumn(BLOCK, when(is_complete_run, col(BLOCK)))
        .withColumn("run_start", F.max("run_start").over(segment_window))
        .groupBy(BLOCK, "symbol", "run_start")
        .agg(F.max("run_end").alias("run_end"), F.sum("bars").alias("bars"))
        .filter(col("bars") >= min_bars)
        .drop(BLOCK)
    )


def _select_idle_run_candidates(bars: DataFrame) -> DataFrame:
    """Select idle bars, marked by ``idle_time``, and any bar that may fall between two idle bars at most a minute apart.

    Such a bar is either off the minute grid or shares its minute with an off-grid idle bar.
    """
    time = col("open_time")
    is_idle = col("idle_time").isNotNull()
    minute = floor_to(time, MINUTE_MS)
    bars = bars.select(
        "symbol", time, when(col("number_of_trades") == 0, time).alias("idle_time")
    )
    off_grid_idle_minutes = checkpoint(
        bars.filter(is_idle & (time != minute)).select(
            "symbol", minute.alias("open_time")
        )
    )
    is_idle_or_off_grid = is_idle | (time != minute)
    return bars.filter(is_idle_or_off_grid).unionByName(
        prefilter(bars.filter(~is_idle_or_off_grid), off_grid_idle_minutes)
    )


def neighbour_closes(radius_ms: int) -> Column:
    """Collect the sorted closes of the other bars within ``radius_ms``, over blocks from ``with_overlapping_blocks``."""
    window = context_window()
    preceding = window.rangeBetween(-radius_ms, -1)
    following = window.rangeBetween(1, radius_ms)
    return sort_array(
        concat(
            collect_list("close").over(preceding), collect_list("close").over(following)
        )
    )


def median_of(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def find_close_spikes(
    bars: DataFrame,
    radius_ms: int = 5 * MINUTE_MS,
    tolerance: float = 0.05,
    min_neighbours: int = 4,
) -> DataFrame:
    """Return base bars whose close deviates from their neighbours' median close by more than the relative ``tolerance``.

    Most hours have too narrow a price range to contain a spike, so they are pruned by min and max close before sorting.
    """
    close = col("close")

    def exceeds_tolerance(price: Column, reference: Column) -> Column:
        return (price > (1 + tolerance) * reference) | (
            price < (1 - tolerance) * reference
        )

    prices = (
        filter_base_interval(bars)
        .filter(close > 0)
        .select("symbol", "open_time", close)
    )
    hourly_blocks = with_overlapping_blocks(prices, radius_ms, radius_ms, HOUR_MS)
    highest, lowest = F.max(close), F.min(close)
    is_volatile = exceeds_tolerance(highest, lowest) | exceeds_tolerance(
        lowest, highest
    )
    volatile_hours = (
        hourly_blocks.groupBy(BLOCK, "symbol")
        .agg(is_volatile.alias("is_restless"))
        .filter("is_restless")
    )
    return (
        hourly_blocks.join(
            broadcast_if_small(checkpoint(volatile_hours)),
            [BLOCK, "symbol"],
            "left_semi",
        )
        .withColumn("closes", neighbour_closes(radius_ms))
        .filter(is_original(HOUR_MS))
        .select(
            *prices.columns,
            median_of(col("closes")).alias("median_close"),
            F.size("closes").cast("long").alias("neighbours"),
        )
        .filter(
            (col("neighbours") >= min_neighbours)
            & exceeds_tolerance(close, col("median_close"))
        )
    )
