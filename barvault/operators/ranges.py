"""Batch operators for time-range requests.

Ranges may span years and overlap, so no operator joins a range to every bar it contains. Both bounds are
inclusive, a null ``end_ms`` means the range is open-ended, and an inverted range is empty.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    stack,
    struct,
    when,
)

from barvault.functions.times import (
    DAY_MS,
    FAR_FUTURE_MS,
    clamp_time_bound,
    column,
    floor_div,
    floor_to,
)
from barvault.operators.filters import filter_base_interval
from barvault.operators.joins import broadcast_if_small, prefilter, salted_join
from barvault.operators.ordered import BLOCK_MS, Ordering, as_of_join, order_by_time
from barvault.operators.presence import explode_span_sections
from barvault.operators.rollup import ohlcv_aggregates
from barvault.schema import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS, REPAIR, SERIES_KEY
from barvault.scratch import checkpoint
from barvault.settings import PAGE_SIZE

_MAX_LONG = 2**63 - 1

# Number of consecutive bars per shelf, the position bucket used as the join key between requests and bars.
_SHELF_SIZE = 128

# Broadcast up to this many shelf requests to avoid a shuffle. They fit in one task even if all hit the same shelf.
_FEW_REQUESTS = 20_000

# (node width, parent width) for each level of the summary tree, in milliseconds: single bars, then
# about 35 minutes, 19 hours, 25 days and 2 years, under a root that is wider than any range.
_TREE_LEVELS = tuple(pairwise((1, 2**21, 2**26, 2**31, 2**36, 2 * FAR_FUTURE_MS)))
_SUMMARY_COLUMNS = ("bars", *PRICE_COLUMNS, "volume", "number_of_trades")


def number_bars(bars: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add each bar's ``position`` in its series and its ``page`` number, both 1-based."""
    numbered = order_by_time(SERIES_KEY).number(bars, "position")
    return numbered.withColumn("page", floor_div(col("position") - 1, page_size) + 1)


def get_first_pages(
    ranges: DataFrame, bars: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the earliest ``page_size`` bars of each range, with their 0-based offset ``pos``.

    Only days that can contribute to a page are shuffled. The running bar count at each bound converts a range
    into a short span of positions, which can be matched to bars with an equi-join.
    """
    days = broadcast_if_small(checkpoint(_find_candidate_days(ranges, bars, page_size)))
    bars = (
        bars.withColumn("day", floor_to("open_time", DAY_MS))
        .join(days, ["day", *SERIES_KEY], "left_semi")
        .drop("day")
    )
    range_counts = as_of_join(
        ranges,
        {
            "bars_before": clamp_time_bound("start_ms") - 1,
            "bars_through": clamp_time_bound("end_ms"),
        },
        bars.select(*BAR_KEY),
        SERIES_KEY,
        "open_time",
        value=lit(1),
        accumulate=Ordering.running_sum,
    )
    bars_before = col("bars_before")
    spans = range_counts.filter(bars_before < col("bars_through")).select(
        "range_id",
        *SERIES_KEY,
        (bars_before + 1).alias("first"),
        least("bars_through", bars_before + page_size).alias("last"),
    )
    requests = explode_span_sections(checkpoint(spans), _SHELF_SIZE, "shelf")
    position = col("position")
    bucketed = (
        order_by_time(SERIES_KEY)
        .number(bars, "position")
        .withColumn("shelf", floor_to(position, _SHELF_SIZE))
    )
    if requests.count() <= _FEW_REQUESTS:
        joined = bucketed.join(broadcast(requests), ["shelf", *SERIES_KEY])
    else:
        joined = salted_join(requests, bucketed, ["shelf", *SERIES_KEY], "range_id")
    page_bars = joined.filter(position.between(col("first"), col("last")))
    return page_bars.select(
        "range_id", (position - col("first")).alias("pos"), *BAR_COLUMNS
    )


def _find_candidate_days(
    ranges: DataFrame, bars: DataFrame, page_size: int
) -> DataFrame:
    """Find the days that may contain bars of any range's first page, using one row per series and day.

    A page extends at most ``page_size`` bars past the day on which its range starts.
    """
    start = clamp_time_bound("start_ms")
    end = clamp_time_bound("end_ms")
    range_bounds = ranges.filter(start <= end).select(
        *SERIES_KEY, start.alias("open_time"), end.alias("end")
    )
    days = (
        bars.select(*BAR_KEY)
        .unionByName(range_bounds, allowMissingColumns=True)
        .groupBy(floor_to("open_time", DAY_MS).alias("day"), *SERIES_KEY)
        .agg(count_if(col("end").isNull()).alias("bars"), F.max("end").alias("end"))
    )
    window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    running_count = col("through")
    within_limit = F.max(when(col("end").isNotNull(), running_count)).over(
        window
    ) + page_size > running_count - col("bars")
    return (
        days.withColumn("through", F.sum("bars").over(window))
        .withColumn(
            "is_reached", within_limit & (F.max("end").over(window) >= col("day"))
        )
        .filter(col("is_reached") & (col("bars") > 0))
        .select("day", *SERIES_KEY)
    )


def summarise_ranges(ranges: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate each range into one bar with a ``bars`` count. Empty ranges get zero totals and null prices.

    Bars are pre-aggregated into a segment tree over time. A range is the union of the nodes it contains whose
    parents it does not contain. On each level these are children of the two parents at the range's bounds, so
    any range needs at most a few hundred nodes. Individual bars are shuffled only if they have such a parent.
    """
    start, end = col("start_ms"), col("end_ms")

    def is_within_range(start_col: str, width_col: str) -> Column:
        return (col(start_col) >= start) & (
            col(start_col) + (col(width_col) - 1) <= end
        )

    boundary_parents = array_distinct(
        array(floor_to(start, "parent_width"), floor_to(end, "parent_width"))
    )
    probes = checkpoint(
        ranges.withColumns(
            {"start_ms": clamp_time_bound(start), "end_ms": clamp_time_bound(end)}
        )
        .filter(start <= end)
        .select("range_id", *SERIES_KEY, start, end, _explode_levels(_TREE_LEVELS))
        .withColumn("parent", explode(boundary_parents))
        .filter(~is_within_range("parent", "parent_width"))
        .drop("parent_width")
    )
    summaries = (
        salted_join(
            probes,
            _build_summary_tree(bars, probes),
            ["parent", "width", *SERIES_KEY],
            "range_id",
        )
        .filter(is_within_range("open_time", "width"))
        .groupBy("range_id")
        .agg(*ohlcv_aggregates(_SUMMARY_COLUMNS))
    )
    all_summaries = ranges.select("range_id").join(summaries, "range_id", "left")
    return all_summaries.fillna(
        0, [name for name in _SUMMARY_COLUMNS if name not in PRICE_COLUMNS]
    )


def _build_summary_tree(bars: DataFrame, probes: DataFrame) -> DataFrame:
    """Build all internal nodes and the leaves that ``probes`` may match, each with its ``width`` and ``parent``."""

    def aggregate_levels(
        nodes: DataFrame, levels: Sequence[tuple[int, int]]
    ) -> DataFrame:
        exploded = nodes.select(*BAR_KEY, *_SUMMARY_COLUMNS, _explode_levels(levels))
        grouped = exploded.groupBy(
            floor_to("open_time", "width").alias("node"),
            *SERIES_KEY,
            "width",
            "parent_width",
        )
        return grouped.agg(*ohlcv_aggregates(_SUMMARY_COLUMNS)).withColumnRenamed(
            "node", "open_time"
        )

    leaves = bars.withColumn("bars", column(1)).select(
        *BAR_KEY, *_SUMMARY_COLUMNS, _explode_levels(_TREE_LEVELS[:1])
    )
    internal_nodes = aggregate_levels(
        aggregate_levels(leaves, _TREE_LEVELS[1:2]), _TREE_LEVELS[1:]
    )
    parent = floor_to("open_time", "parent_width")
    boundary_parents = checkpoint(
        probes.filter(col("width") == 1).select("parent", *SERIES_KEY).distinct()
    )
    return prefilter(leaves.withColumn("parent", parent), boundary_parents).unionByName(
        internal_nodes.withColumn("parent", parent)
    )


def _explode_levels(levels: Sequence[tuple[int, int]]) -> Column:
    widths = [column(width) for level in levels for width in level]
    return stack(lit(len(levels)), *widths).alias("width", "parent_width")


def with_last_close(
    requests: DataFrame, bars: DataFrame, instant: str = "start_ms"
) -> DataFrame:
    """Add ``open_time``, ``close`` and ``age_ms`` of the symbol's last base bar that closed before ``instant``.

    Bars with a null close are ignored. All three columns are null if no bar matches.
    """
    priced_bars = filter_base_interval(bars).filter(col("close").isNotNull())
    bar = struct("close_time", "open_time", "close")
    joined = as_of_join(
        requests,
        {"bar": clamp_time_bound(instant) - 1},
        priced_bars,
        ["symbol"],
        "close_time",
        bar,
    )
    age_ms = col(instant) - col("bar.close_time")
    return joined.select(
        *requests.columns, "bar.open_time", "bar.close", age_ms.alias("age_ms")
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each series so that nothing is fetched twice."""
    start = col("start_ms")
    end = col("end_ms")
    prev_max_end = col("reach")
    # Ranges with the same start always merge; pre-aggregating them avoids skew from a common start such as 0.
    by_start = (
        ranges.filter(end.isNull() | (end >= start))
        .groupBy(start, *SERIES_KEY)
        .agg(
            F.max(coalesce(end, column(_MAX_LONG))).alias("end_ms"),
            bool_or(end.isNull()).alias("is_endless"),
            count("*").alias("ranges"),
            bool_or(col("reason") == REPAIR).alias("has_repair"),
        )
    )
    ordering = Ordering(
        SERIES_KEY, ["start_ms"], block=floor_to(clamp_time_bound(start), BLOCK_MS)
    )
    with_max_end = checkpoint(ordering.running_max(by_start, "reach", end, before=True))
    group_start = when(prev_max_end.isNull(), start).when(
        start - 1 > prev_max_end, start
    )
    return (
        ordering.running_max(with_max_end, "group_start", group_start)
        .groupBy(*SERIES_KEY, col("group_start").alias("start_ms"))
        .agg(
            when(~bool_or("is_endless"), F.max(end)).alias("end_ms"),
            F.sum("ranges").alias("ranges"),
            bool_or("has_repair").alias("has_repair"),
        )
    )
