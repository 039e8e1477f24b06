"""Compact representations of the timestamps present in a series.

Gaps are derived from bars in three steps:

* A **mask** has one bit for each of the 60 slots of a cell (for minute bars, the minutes of an hour). Masks
  are aggregated map-side, which reduces the shuffle by up to 60x and deduplicates rows. Unaligned timestamps
  stay exact: each offset from the grid, or phase, has its own mask.
* A **span** ``[first, last]`` is a sequence of consecutive set bits in one mask.
* A **run** is a maximal sequence of timestamps that are at most one step apart. Gaps lie between runs.

``step`` is a number, or the name of one of the ``keys`` when the interval width varies by series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    when,
)

from barvault.functions.times import (
    MINUTE_MS,
    Operand,
    clamp_time_bound,
    ceil_div,
    column,
    floor_div,
    floor_to,
)
from barvault.schema import BAR_KEY, SERIES_KEY
from barvault.scratch import checkpoint

SLOTS_PER_CELL = 60
_SLOTS_PER_BLOCK = 24 * SLOTS_PER_CELL


def cell_of(time: Operand, step: Operand) -> Column:
    """Return the start of the cell containing ``time``."""
    return floor_to(time, column(step) * SLOTS_PER_CELL)


def slot_bit(time: Operand, step: Operand) -> Column:
    """Return the bit that represents ``time`` in its cell's mask."""
    slot = pmod(floor_div(time, step), lit(SLOTS_PER_CELL))
    return call_function("shiftleft", column(1), slot.cast("int"))


def has_slot(mask: Operand, time: Operand, step: Operand) -> Column:
    """Return true if the bit for ``time`` is set in its cell's ``mask``."""
    return column(mask).bitwiseAND(slot_bit(time, step)) != 0


def build_presence_masks(
    df: DataFrame, keys: Sequence[str], step: Operand, time: Operand = "open_time"
) -> DataFrame:
    """Encode the distinct timestamps of each series as ``(keys, cell, phase, mask)``."""
    cell = cell_of(time, step)
    phase = pmod(column(time), column(step))
    grouped = df.groupBy(cell.alias("cell"), phase.alias("phase"), *keys)
    return grouped.agg(bit_or(slot_bit(time, step)).alias("mask"))


def build_minute_masks(bars: DataFrame) -> DataFrame:
    """Encode the clock minutes that contain a bar as one mask per symbol and hour."""
    return build_presence_masks(
        bars, ["symbol"], MINUTE_MS, floor_to("open_time", MINUTE_MS)
    )


def compare_masks(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Build the minute masks of both tables as columns ``offered`` and ``stored``, and checkpoint the result."""
    time = col("open_time")
    bit = slot_bit("open_time", MINUTE_MS)
    combined = feed.select(
        *BAR_KEY, bit.alias("offered"), column(0).alias("stored")
    ).union(stored.select(*BAR_KEY, column(0), bit))
    cell = cell_of(time, MINUTE_MS).alias("cell")
    phase = pmod(time, column(MINUTE_MS)).alias("phase")
    masks = [bit_or(name).alias(name) for name in ("offered", "stored")]
    return checkpoint(combined.groupBy(cell, phase, *SERIES_KEY).agg(*masks))


def slots_from(time_ms: Operand) -> Column:
    """Return a bitmask selecting the slots of a row's minute mask at or after ``time_ms``."""
    slots_before = ceil_div(
        clamp_time_bound(time_ms) - col("cell") - col("phase"), MINUTE_MS
    )
    shift = least(greatest(slots_before, column(0)), column(SLOTS_PER_CELL))
    return call_function("shiftleft", column(-1), shift.cast("int"))


def explode_mask_times(masks: DataFrame, mask: Operand) -> DataFrame:
    """Explode the output of ``compare_masks`` into one row per set bit of ``mask``, with its bar key and ``was_stored``."""
    slot = col("slot")
    time = col("cell") + col("phase") + slot * MINUTE_MS
    return (
        masks.withColumn("mask", column(mask))
        .filter(col("mask") != 0)
        .withColumn("slot", explode(_all_slots()))
        .filter(bit_get("mask", slot) == 1)
        .select(
            *SERIES_KEY,
            time.alias("open_time"),
            (bit_get("stored", slot) == 1).alias("was_stored"),
        )
    )


def _all_slots() -> Column:
    return sequence(lit(0), lit(SLOTS_PER_CELL - 1))


def masks_to_spans(masks: DataFrame, keys: Sequence[str], step: Operand) -> DataFrame:
    """Decode masks into ``(keys, first, last)``, one row per sequence of consecutive set bits."""
    mask, slot = col("mask"), col("slot")
    start_bits = mask.bitwiseAND(bitwise_not(shiftleft(mask, 1)))
    # Most cells contain a single span, whose start slot can be computed without scanning every slot.
    candidate_slots = when(
        bit_count(start_bits) == 1, array(bit_count(start_bits - 1))
    ).otherwise(_all_slots())
    shifted_mask = call_function("shiftright", mask, slot)
    length = bit_count(shifted_mask.bitwiseXOR(shifted_mask + 1)) - 1
    first = col("cell") + col("phase") + slot * column(step)
    return (
        masks.withColumn("slot", explode(candidate_slots))
        .filter(bit_get(start_bits, slot) == 1)
        .select(
            *keys,
            first.alias("first"),
            (first + (length - 1) * column(step)).alias("last"),
        )
    )


def explode_span_sections(
    spans: DataFrame, width: Operand, section_col: str
) -> DataFrame:
    """Explode each ``[first, last]`` span into one row per aligned section of ``width`` that it overlaps."""
    sections = sequence(
        floor_to("first", width), floor_to("last", width), column(width)
    )
    return spans.withColumn(section_col, explode(sections))


def split_spans(spans: DataFrame, width: Operand, section_col: str) -> DataFrame:
    """Split each ``[first, last]`` span at multiples of ``width``, adding the section start as ``section_col``."""
    return explode_span_sections(spans, width, section_col).withColumns(
        {
            "first": greatest("first", section_col),
            "last": least("last", col(section_col) + column(width) - 1),
        }
    )


def merge_runs(spans: DataFrame, keys: Sequence[str], step: Operand) -> DataFrame:
    """Merge spans or existing runs into ``(keys, first, last, next_first)``.

    ``next_first`` is the start of the next run, or null for the last run. Spans are merged within blocks
    first. Only a block's first and last segments can extend into another block, so only those two
    are regrouped by series; all other segments stay grouped by block.
    """
    segments = split_spans(
        spans.select(*keys, "first", "last"), column(step) * _SLOTS_PER_BLOCK, "block"
    )
    segments = _merge_adjacent(
        segments.withColumn("next_first", lit(None).cast("long")),
        ["block", *keys],
        step,
    )
    is_interior = ~col("is_first") & col("next_first").isNotNull()
    regrouped = segments.withColumn("block", when(is_interior, col("block")))
    return _merge_adjacent(regrouped, ["block", *keys], step).select(
        *keys, "first", "last", "next_first"
    )


def _merge_adjacent(
    spans: DataFrame, group_keys: Sequence[str], step: Operand
) -> DataFrame:
    window = Window.partitionBy(*group_keys).orderBy("first")
    first = col("first")
    windowed = spans.withColumns(
        {
            "reach": F.max("last").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next_first": coalesce("next_first", lead(first).over(window)),
            "place": row_number().over(window),
        }
    )
    is_run_start = col("reach").isNull() | (first - col("reach") > column(step))
    return (
        windowed.withColumn("first", F.max(when(is_run_start, first)).over(window))
        .groupBy(*group_keys, "first")
        .agg(
            F.max("last").alias("last"),
            max_by("next_first", "place").alias("next_first"),
            (F.min("place") == 1).alias("is_first"),
        )
    )


def masks_to_runs(masks: DataFrame, keys: Sequence[str], step: Operand) -> DataFrame:
    """Decode masks into runs; see ``merge_runs``."""
    return merge_runs(masks_to_spans(masks, keys, step), keys, step)


def find_gaps_between_runs(
    runs: DataFrame, keys: Sequence[str], step: Operand
) -> DataFrame:
    """Return ``(keys, gap_start, gap_end, missing_bars)`` for each gap between consecutive runs."""
    gap_start = col("last") + column(step)
    return runs.filter(col("next_first").isNotNull()).select(
        *keys,
        gap_start.alias("gap_start"),
        col("next_first").alias("gap_end"),
        ceil_div(col("next_first") - gap_start, step).alias("missing_bars"),
    )
