"""Persisted state for each series: its time extent, backfill cursor and repair watermark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from barvault.functions.intervals import BASE_INTERVAL
from barvault.functions.times import column
from barvault.operators.deliveries import compute_batch_sizes
from barvault.operators.filters import filter_base_interval
from barvault.operators.gaps import find_first_gaps_in_masks, build_series_masks
from barvault.schema import BACKFILL, REPAIR, SERIES_KEY, STATE_SCHEMA


def base_series(symbols: DataFrame) -> DataFrame:
    """Return the base series key for each distinct symbol."""
    return (
        symbols.select("symbol").distinct().withColumn("interval", lit(BASE_INTERVAL))
    )


def upsert_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the non-null values of ``updates``, which must have one row per series, into the state.

    All other fields keep their values, and new series are inserted.
    """
    fields = [name for name in updates.columns if name not in SERIES_KEY]
    joined = state.join(
        updates.select(*SERIES_KEY, struct(*fields).alias("new")),
        list(SERIES_KEY),
        "full",
    )
    return joined.withColumns(
        {name: coalesce(f"new.{name}", name) for name in fields}
    ).drop("new")


def merge_coverage(state: DataFrame, feed: DataFrame, now_ms: int) -> DataFrame:
    """Extend each series' extent to cover its deliveries, and record its latest batch size and update time.

    Series without deliveries are left unchanged. The merge is idempotent.
    """
    delivery_stats = (
        compute_batch_sizes(feed)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("oldest_open_time").alias("oldest"),
            F.max("newest_open_time").alias("newest"),
            max_by("row_count", "batch_id").alias("last_rows"),
        )
    )
    updates = {
        "first_open_time_ms": least("first_open_time_ms", "oldest"),
        "latest_open_time_ms": greatest(
            coalesce("latest_open_time_ms", column(0)), "newest"
        ),
        "last_rows_written": col("last_rows"),
        "updated_at_ms": column(now_ms),
    }
    has_deliveries = col("newest").isNotNull()
    return (
        state.join(delivery_stats, list(SERIES_KEY), "full")
        .withColumns(
            {
                name: when(has_deliveries, value).otherwise(col(name))
                for name, value in updates.items()
            }
        )
        .select(*STATE_SCHEMA.names)
    )


def compute_backfill_cursors(backfilled: DataFrame) -> DataFrame:
    """Compute each series' ``backfill_cursor_ms`` as 1 ms past the open time of its latest backfilled bar."""
    return backfilled.groupBy(*SERIES_KEY).agg(
        (F.max("open_time") + 1).alias("backfill_cursor_ms")
    )


def infer_watermarks(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Infer each series' backfill cursor and repair watermark from the request log, or null if unknown.

    The cursor comes from the latest non-empty backfill, even if that moves it backwards. The repair watermark
    comes from the latest repair, even an empty one.
    """
    batch_max_times = feed.groupBy("batch_id").agg(F.max("open_time").alias("newest"))
    reason = col("reason")
    batch_id = col("batch_id")
    backfill_batch_id = when((reason == BACKFILL) & col("newest").isNotNull(), batch_id)
    return (
        requests.join(batch_max_times, "batch_id", "left")
        .groupBy(*SERIES_KEY)
        .agg(
            max_by(col("newest") + 1, backfill_batch_id).alias("backfill_cursor_ms"),
            max_by("fetched_at_ms", when(reason == REPAIR, batch_id)).alias(
                "last_repaired_through_ms"
            ),
        )
    )


def find_resume_points(
    symbols: DataFrame, state: DataFrame, bars: DataFrame, now_ms: int
) -> DataFrame:
    """Find each symbol's backfill resume point: the earlier of its cursor and its first gap.

    A symbol without a cursor starts from 0, even if repairs have already stored bars for it.
    """
    return find_resume_points_in_masks(
        symbols, state, build_series_masks(filter_base_interval(bars)), now_ms
    )


def find_resume_points_in_masks(
    symbols: DataFrame, state: DataFrame, masks: DataFrame, now_ms: int
) -> DataFrame:
    """Like ``find_resume_points``, but take precomputed masks from ``build_series_masks``."""
    search_ranges = get_gap_search_starts(symbols, state).withColumn(
        "end_ms", column(now_ms)
    )
    gap_start = when(col("cursor_ms") != 0, col("gap_start"))
    return find_first_gaps_in_masks(search_ranges, masks, now_ms).select(
        "symbol",
        "cursor_ms",
        gap_start.alias("gap_ms"),
        least("cursor_ms", gap_start).alias("resume_ms"),
    )


def get_gap_search_starts(symbols: DataFrame, state: DataFrame) -> DataFrame:
    """Return each base series' ``cursor_ms`` (0 if unset) and ``start_ms``, the lower bound of its gap search."""
    cursor = coalesce("backfill_cursor_ms", column(0))
    base_state = base_series(symbols).join(state, list(SERIES_KEY), "left")
    return base_state.select(
        *SERIES_KEY,
        cursor.alias("cursor_ms"),
        coalesce("first_open_time_ms", cursor).alias("start_ms"),
    )


def audit_coverage(state: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare saved and actual extents, marking each base series ``ok``, ``drifted``, ``no_state`` or ``no_bars``."""
    saved = filter_base_interval(state).select(
        "symbol",
        col("first_open_time_ms").alias("saved_first"),
        col("latest_open_time_ms").alias("saved_latest"),
        lit(True).alias("has_state"),
    )
    actual = (
        filter_base_interval(bars)
        .groupBy("symbol")
        .agg(
            F.min("open_time").alias("actual_first"),
            F.max("open_time").alias("actual_latest"),
            count("*").alias("bars"),
        )
    )
    extents_match = (col("saved_first") == col("actual_first")) & (
        col("saved_latest") == col("actual_latest")
    )
    status = (
        when(col("has_state").isNull(), "no_state")
        .when(col("bars").isNull(), "no_bars")
        .when(extents_match, "ok")
        .otherwise("drifted")
    )
    audit = saved.join(actual, "symbol", "full")
    return audit.withColumns(
        {"status": status, "bars": coalesce("bars", column(0))}
    ).drop("has_state")


def restore_extents(state: DataFrame, audit: DataFrame) -> DataFrame:
    """Overwrite saved extents with the actual ones from ``audit_coverage``, or null for a base series without bars."""
    actual = audit.select(
        "symbol", lit(BASE_INTERVAL).alias("interval"), "actual_first", "actual_latest"
    )
    is_base = col("interval") == BASE_INTERVAL
    sources = {
        "first_open_time_ms": "actual_first",
        "latest_open_time_ms": "actual_latest",
    }
    return (
        state.join(actual, list(SERIES_KEY), "full")
        .withColumns(
            {
                name: when(is_base, col(source)).otherwise(col(name))
                for name, source in sources.items()
            }
        )
        .select(*STATE_SCHEMA.names)
    )
