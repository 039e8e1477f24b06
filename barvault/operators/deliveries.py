"""Operators for the log of delivered bars, which may contain multiple versions of a key.

Deliveries are ordered by ``batch_id``, then ``pos``; stored bars sort before all deliveries. The latest version
of a key replaces the entire row, including nulls. Versions are partially aggregated before each shuffle, so
frequently redelivered keys do not cause skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    when,
)

from barvault.functions.bars import bar_values
from barvault.functions.times import (
    MINUTE_MS,
    clamp_time_bound,
    ceil_to,
    column,
    floor_div,
    floor_to,
)
from barvault.operators.filters import filter_base_interval, with_year
from barvault.operators.joins import BROADCAST_ROWS, salted_join
from barvault.operators.presence import (
    cell_of,
    build_presence_masks,
    slot_bit,
    masks_to_spans,
)
from barvault.schema import (
    BAR_COLUMNS,
    BAR_KEY,
    DELIVERY_ORDER,
    PARTITION_KEY,
    REPAIR,
    SERIES_KEY,
)

# The bar key with its most selective column first, so that sorts resolve on the prefix comparison.
SORT_KEY = ["open_time", *SERIES_KEY]

_BATCH = [*SERIES_KEY, "batch_id"]


def _deduplicate_by_key(
    df: DataFrame, agg_func: Callable[[Column, Column], Column], *extra_aggs: Column
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in BAR_KEY])
    deduplicated = df.groupBy(*SORT_KEY).agg(
        agg_func(payload, struct(*DELIVERY_ORDER)).alias("_row"), *extra_aggs
    )
    return deduplicated.select("*", "_row.*").select(
        *df.columns, *deduplicated.columns[len(SORT_KEY) + 1 :]
    )


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest version of each key."""
    return _deduplicate_by_key(feed, max_by)


def get_first_deliveries(feed: DataFrame) -> DataFrame:
    """Return the first version of each key."""
    return _deduplicate_by_key(feed, min_by)


def compact_log(feed: DataFrame) -> DataFrame:
    """Return the latest version of each key with its ``deliveries`` count. Duplicate rows count once."""
    deduplicated = feed.dropDuplicates([*SORT_KEY, *DELIVERY_ORDER])
    return _deduplicate_by_key(deduplicated, max_by, count("*").alias("deliveries"))


def union_versions(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Union stored bars with deliveries. Stored bars get a null ``batch_id``, which sorts first."""
    return feed.unionByName(stored, allowMissingColumns=True)


def get_bars_as_of(
    stored: DataFrame,
    feed: DataFrame,
    requests: DataFrame,
    as_of_ms: int,
    max_broadcast: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return a point-in-time snapshot of the base bars, applying only the batches fetched by ``as_of_ms``.

    ``source_batch_id`` identifies the batch each bar came from and is null for stored bars.
    """
    fetched_batches = requests.filter(col("fetched_at_ms") <= as_of_ms).select(
        "batch_id"
    )
    if fetched_batches.count() <= max_broadcast:
        feed_as_of = filter_base_interval(feed).join(
            broadcast(fetched_batches), "batch_id", "left_semi"
        )
    else:
        # Deduplicate deliveries and salt the join to avoid skew from duplicate rows or very large batches.
        feed_as_of = salted_join(
            filter_base_interval(feed).dropDuplicates(list(DELIVERY_ORDER)),
            fetched_batches,
            ["batch_id"],
            "pos",
        )
    delivered = get_latest_deliveries(feed_as_of).select(
        *BAR_COLUMNS, col("batch_id").alias("source_batch_id")
    )
    stored_only = filter_base_interval(stored).join(
        feed_as_of.select(*SORT_KEY).distinct(), SORT_KEY, "left_anti"
    )
    return delivered.unionByName(stored_only, allowMissingColumns=True)


def still_open(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Return bars whose latest version was fetched before they closed and is therefore provisional."""
    latest = get_latest_deliveries(feed.select(*BAR_KEY, *DELIVERY_ORDER, "close_time"))
    remaining_ms = col("close_time") - col("fetched_at_ms") + 1
    return (
        latest.join(requests.select("batch_id", "fetched_at_ms"), "batch_id")
        .filter(col("fetched_at_ms") <= col("close_time"))
        .select(
            *BAR_KEY,
            "batch_id",
            "close_time",
            "fetched_at_ms",
            remaining_ms.alias("remaining_ms")
        )
    )


def compute_batch_sizes(feed: DataFrame) -> DataFrame:
    """Compute the minimum and maximum open time and the row count of each batch. Duplicate rows count once.

    Positions are counted with bitmasks, which combine map-side before the shuffle, unlike a distinct count.
    """
    return (
        feed.groupBy(*_BATCH, cell_of("pos", 1))
        .agg(
            F.min("open_time").alias("oldest"),
            F.max("open_time").alias("newest"),
            bit_count(bit_or(slot_bit("pos", 1))).alias("rows"),
        )
        .groupBy(*_BATCH)
        .agg(
            F.min("oldest").alias("oldest_open_time"),
            F.max("newest").alias("newest_open_time"),
            F.sum("rows").alias("row_count"),
        )
    )


def compute_batch_extents(feed: DataFrame) -> DataFrame:
    """Return the result of ``compute_batch_sizes`` with a ``distinct_times`` count for each batch."""
    masks_by_batch = build_presence_masks(feed, _BATCH, MINUTE_MS).groupBy(*_BATCH)
    return compute_batch_sizes(feed).join(
        masks_by_batch.agg(F.sum(bit_count("mask")).alias("distinct_times")), _BATCH
    )


def compute_partition_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the changes that upserting ``incoming`` (one row per key) would make to each affected partition."""
    old, new = col("old"), col("new")
    joined = stored.select(*SORT_KEY, bar_values().alias("old")).join(
        incoming.select(*SORT_KEY, bar_values().alias("new")), SORT_KEY, "full"
    )
    inserted = count_if(old.isNull())
    updated = count_if(old != new)
    unchanged = count_if(old == new)
    changes = (
        with_year(joined)
        .groupBy(*PARTITION_KEY)
        .agg(
            inserted.alias("inserted"),
            updated.alias("updated"),
            unchanged.alias("unchanged"),
            (inserted + updated > 0).alias("changed"),
            count("*").alias("bars_after"),
        )
    )
    return changes.filter(col("changed") | (col("unchanged") > 0))


def find_incomplete_repairs(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Find base-interval repair requests with at least one undelivered minute in their window.

    Minutes are counted rather than enumerated, so the cost is independent of the window length.
    """
    first_slot = col("first_slot")
    last_slot = col("last_slot")
    repairs = filter_base_interval(requests).filter(col("reason") == REPAIR)
    windows = repairs.select(
        "batch_id",
        "symbol",
        ceil_to(clamp_time_bound("start_ms"), MINUTE_MS).alias("first_slot"),
        floor_to(clamp_time_bound(least("end_ms", "fetched_at_ms")), MINUTE_MS).alias(
            "last_slot"
        ),
    )
    slot_count = floor_div(last_slot - first_slot, MINUTE_MS) + 1
    first_missing = when(
        col("first_delivered") == first_slot, col("first_break")
    ).otherwise(first_slot)
    summary = windows.join(
        _summarise_delivered_slots(windows, feed), "batch_id", "left"
    ).select(
        "batch_id",
        "symbol",
        slot_count.alias("slots"),
        coalesce("delivered", lit(0)).alias("delivered"),
        first_missing.alias("first_missing_ms"),
        coalesce(
            floor_div(last_slot - col("last_delivered"), MINUTE_MS), slot_count
        ).alias("missing_tail"),
    )
    return summary.filter(col("delivered") < col("slots"))


def _summarise_delivered_slots(windows: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the count, bounds and first gap of the minutes that each batch delivered within its window."""
    first = col("first")
    last = col("last")
    minutes = col("minutes")
    aligned_masks = build_presence_masks(feed, ["batch_id"], MINUTE_MS).filter(
        col("phase") == 0
    )
    clipped_spans = (
        masks_to_spans(aligned_masks, ["batch_id"], MINUTE_MS)
        .join(windows, "batch_id")
        .withColumns(
            {"first": greatest(first, "first_slot"), "last": least(last, "last_slot")}
        )
        .filter(first <= last)
    )
    # The minute after a span starts a gap unless another span begins there.
    boundaries = stack(
        lit(2),
        first,
        floor_div(last - first, MINUTE_MS) + 1,
        last + MINUTE_MS,
        column(0),
    )
    return (
        clipped_spans.select("batch_id", boundaries.alias("edge", "minutes"))
        .groupBy("batch_id", "edge")
        .agg(F.sum(minutes).alias("minutes"))
        .groupBy("batch_id")
        .agg(
            F.sum(minutes).alias("delivered"),
            F.min("edge").alias("first_delivered"),
            (F.max("edge") - MINUTE_MS).alias("last_delivered"),
            F.min(when(minutes == 0, col("edge"))).alias("first_break"),
        )
    )
