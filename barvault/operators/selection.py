"""Select the delivered bars that a run applies: all recent bars, plus a capped backfill of missing history.

Selection operates on presence bitmasks, and only the selected cells are exploded into timestamps. Full delivery
rows are then shuffled only for the selected keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    least,
    lit,
    when,
)
from pyspark.sql.types import BooleanType

from barvault.functions.times import column, utc_year
from barvault.operators.coverage import (
    get_gap_search_starts,
    find_resume_points_in_masks,
)
from barvault.operators.deliveries import SORT_KEY, get_latest_deliveries
from barvault.operators.filters import (
    filter_base_interval,
    filter_time_range,
    filter_tracked_symbols,
)
from barvault.operators.gaps import with_step
from barvault.operators.joins import broadcast_if_small, prefilter
from barvault.operators.presence import compare_masks, slots_from, explode_mask_times
from barvault.schema import BACKFILL, DELIVERY_SCHEMA, REPAIR, SERIES_KEY, TEXT, record
from barvault.scratch import checkpoint
from barvault.settings import Settings

# A selected delivery, the reason it was selected, and whether it replaces a stored bar (null if not checked).
SELECTION_SCHEMA = record(DELIVERY_SCHEMA, reason=TEXT, was_stored=BooleanType())


def select_bars_to_apply(
    feed: DataFrame,
    stored: DataFrame,
    state: DataFrame,
    symbols: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the latest deliveries to apply in one run, in ``SELECTION_SCHEMA``.

    Repair selects every bar in its window, stored or not, because the source revises recent bars. Backfill
    then selects each symbol's oldest missing bars, starting at its resume point. Stored bars do not count
    toward the backfill allowance, so a gap that the source cannot fill never stalls the backfill.
    """
    feed = filter_tracked_symbols(feed, symbols)
    stored = filter_base_interval(stored)
    start_ms, end_ms = settings.repair_window or (0, -1)
    if not settings.backfill_allowance:
        feed = filter_time_range(feed, start_ms, end_ms)
        stored = filter_time_range(stored, start_ms, end_ms)
    repair_mask = slots_from(start_ms).bitwiseXOR(slots_from(end_ms + 1))
    masks = compare_masks(feed, stored).withColumn(
        "repaired", col("offered").bitwiseAND(repair_mask)
    )
    selected = explode_mask_times(masks, "repaired").withColumn("reason", lit(REPAIR))

    if settings.backfill_allowance:
        post_repair_mask = col("stored").bitwiseOR(col("repaired"))
        present = with_step(
            masks.select(
                "cell", "phase", *SERIES_KEY, post_repair_mask.alias("mask")
            ).filter("mask <> 0")
        )
        resume_points = checkpoint(
            find_resume_points_in_masks(symbols, state, present, settings.now_ms)
        )
        backfill_mask = (
            col("offered")
            .bitwiseAND(bitwise_not(post_repair_mask))
            .bitwiseAND(slots_from("resume_ms"))
        )
        missing = (
            masks.join(broadcast_if_small(resume_points), "symbol")
            .withColumn("mask", backfill_mask)
            .filter("mask <> 0")
        )
        selected = selected.unionByName(
            _select_oldest_times(missing, settings.backfill_allowance).withColumn(
                "reason", lit(BACKFILL)
            )
        )
    return get_selected_deliveries(selected, feed)


def get_earliest_required_years(
    symbols: DataFrame, state: DataFrame, settings: Settings
) -> DataFrame:
    """Return each tracked base series with the earliest stored ``year`` that ``select_bars_to_apply`` needs."""
    cursor = col("cursor_ms")
    earliest_ms = column(
        settings.repair_window[0] if settings.repair_window else settings.now_ms
    )
    if settings.backfill_allowance:
        earliest_ms = least(earliest_ms, cursor, when(cursor != 0, col("start_ms")))
    return get_gap_search_starts(symbols, state).select(
        *SERIES_KEY, utc_year(earliest_ms).alias("year")
    )


def _select_oldest_times(masks: DataFrame, limit: int) -> DataFrame:
    """Select each symbol's oldest ``limit`` timestamps. Windows process one row per hour, then about ``limit`` rows."""
    preceding_cells = (
        Window.partitionBy("symbol")
        .orderBy("cell")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = coalesce(F.sum(bit_count("mask")).over(preceding_cells), lit(0))
    times = explode_mask_times(
        masks.withColumn("before", preceding_count).filter(col("before") < limit),
        "mask",
    )
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy("open_time"))
    return (
        times.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .drop("place")
    )


def get_selected_deliveries(selected: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each selected key's latest delivery, with its ``reason`` and ``was_stored``, in ``SELECTION_SCHEMA``."""
    keys = checkpoint(selected.select(*SORT_KEY, "reason", "was_stored"))
    latest = get_latest_deliveries(prefilter(feed, keys.select(*SORT_KEY)))
    return latest.join(keys, SORT_KEY).select(*SELECTION_SCHEMA.names)
