"""Gap detection for the archive. A bar counts as present even if its prices and volumes are null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from barvault.functions.bars import sum_or_zero
from barvault.functions.intervals import (
    FIXED_INTERVALS,
    bucket_start,
    interval_width_ms,
)
from barvault.functions.times import (
    MINUTE_MS,
    clamp_time_bound,
    column,
    date_start_ms,
    floor_div,
    floor_to,
    utc_date,
)
from barvault.operators.filters import filter_base_interval
from barvault.operators.joins import broadcast_if_small
from barvault.operators.ordered import (
    context_window,
    is_original,
    with_overlapping_blocks,
)
from barvault.operators.presence import (
    SLOTS_PER_CELL,
    cell_of,
    has_slot,
    find_gaps_between_runs,
    build_minute_masks,
    build_presence_masks,
    masks_to_runs,
    slot_bit,
    explode_span_sections,
    masks_to_spans,
)
from barvault.schema import BAR_KEY, PRICE_COLUMNS, SERIES_KEY
from barvault.scratch import checkpoint

_STEPPED_SERIES = (*SERIES_KEY, "step")


def with_step(df: DataFrame) -> DataFrame:
    """Keep rows with a fixed-width interval and add that width in milliseconds as ``step``."""
    return df.filter(col("interval").isin(*FIXED_INTERVALS)).withColumn(
        "step", interval_width_ms("interval")
    )


def filter_without_step(df: DataFrame) -> DataFrame:
    """The rows that cannot be searched for holes, because their interval has no fixed width."""
    return df.filter(~col("interval").isin(*FIXED_INTERVALS))


def union_bar_keys(*tables: DataFrame) -> DataFrame:
    """Union the keys of the given bar tables without deduplicating."""
    keys, *others = [table.select(*BAR_KEY) for table in tables]
    for other in others:
        keys = keys.unionByName(other)
    return keys


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find every gap ``[gap_start, gap_end)`` between two bars of a fixed-width series."""
    masks = build_presence_masks(with_step(bars), _STEPPED_SERIES, "step")
    return find_gaps_between_runs(
        masks_to_runs(masks, _STEPPED_SERIES, "step"), SERIES_KEY, "step"
    )


def find_first_gaps(ranges: DataFrame, bars: DataFrame, now_ms: int) -> DataFrame:
    """Add ``gap_start``, the earliest missing timestamp in each range's series within ``[start_ms, end_ms]``.

    This is ``start_ms`` if no bar opens exactly then. Otherwise it is one step past the end of that bar's
    run, or past the last bar in the range if the run extends beyond it. A null ``end_ms`` defaults to ``now_ms``.
    Rows in ``ranges`` must be unique; those without a fixed-width interval are dropped.

    Only the cells at the two ends of a range are probed, so the cost is independent of the range length.
    """
    return find_first_gaps_in_masks(ranges, build_series_masks(bars), now_ms)


def build_series_masks(bars: DataFrame) -> DataFrame:
    """Build and checkpoint the presence masks of every fixed-width series, including its ``step``."""
    return checkpoint(build_presence_masks(with_step(bars), _STEPPED_SERIES, "step"))


def find_first_gaps_in_masks(
    ranges: DataFrame, masks: DataFrame, now_ms: int
) -> DataFrame:
    """Like ``find_first_gaps``, but take precomputed masks from ``build_series_masks``."""
    start = col("_start")
    end = col("_end")
    step = col("step")
    join_keys = ["cell", *_STEPPED_SERIES]
    runs = explode_span_sections(
        masks_to_runs(masks, _STEPPED_SERIES, "step"), step * SLOTS_PER_CELL, "cell"
    )
    cells = masks.unionByName(runs.drop("next_first"), allowMissingColumns=True)

    # If the run extends past the end of the range, its last bar within the range is in one of the last two slots.
    slots = array_distinct(
        array(floor_to(start, step), floor_to(end - step, step), floor_to(end, step))
    )
    probes = (
        with_step(ranges)
        .withColumns(
            {
                "_start": clamp_time_bound("start_ms"),
                "_end": clamp_time_bound(coalesce("end_ms", column(now_ms))),
            }
        )
        .withColumn("slot", explode(slots))
        .withColumn("cell", cell_of("slot", step))
    )
    probe_time = col("slot") + col("phase")
    matched_time = when(
        has_slot("mask", "slot", step) & probe_time.between(start, end), probe_time
    )
    probe_results = (
        probes.join(cells, join_keys, "left")
        .groupBy(*ranges.columns, start, end, step)
        .agg(
            F.min(matched_time).alias("first_seen"),
            F.max(matched_time).alias("last_seen"),
            F.max(when(start.between(col("first"), col("last")), col("last"))).alias(
                "run_last"
            ),
        )
    )
    last_present = when(col("run_last") <= end, col("run_last")).otherwise(
        col("last_seen")
    )
    gap_start = when(col("first_seen") == start, last_present + step).otherwise(
        col("start_ms")
    )
    return probe_results.select(*ranges.columns, gap_start.alias("gap_start"))


def find_confirmed_gaps(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Find base-interval gaps in the source itself, confirmed by a single batch containing the bars on both sides."""
    masks = build_presence_masks(
        filter_base_interval(union_bar_keys(stored, feed)), ["symbol"], MINUTE_MS
    )
    gaps = find_gaps_between_runs(
        masks_to_runs(masks, ["symbol"], MINUTE_MS), ["symbol"], MINUTE_MS
    )
    gap_key = ["symbol", "gap_start", "gap_end"]
    boundaries = gaps.select(
        *gap_key,
        explode(array(col("gap_start") - MINUTE_MS, "gap_end")).alias("open_time"),
    )
    return (
        filter_base_interval(feed)
        .join(broadcast_if_small(checkpoint(boundaries)), ["open_time", "symbol"])
        .groupBy(*gap_key, "batch_id")
        .agg((F.min("open_time") < F.max("open_time")).alias("has_both_sides"))
        .filter("has_both_sides")
        .groupBy(*gap_key)
        .agg(count("*").alias("batches"), F.max("batch_id").alias("last_batch_id"))
    )


def find_outages(bars: DataFrame) -> DataFrame:
    """Find periods in which no symbol has a base bar, and count the symbols that traded just before and after."""
    masks = checkpoint(build_minute_masks(filter_base_interval(bars)))
    market_masks = masks.groupBy("cell", "phase").agg(bit_or("mask").alias("mask"))
    outages = find_gaps_between_runs(
        masks_to_runs(market_masks, [], MINUTE_MS), [], MINUTE_MS
    ).toDF("outage_start", "outage_end", "minutes")
    boundaries = outages.withColumn(
        "minute", explode(array(col("outage_start") - MINUTE_MS, "outage_end"))
    )
    is_after = col("minute") == col("outage_end")
    return (
        boundaries.withColumn("cell", cell_of("minute", MINUTE_MS))
        .join(masks, "cell")
        .filter(has_slot("mask", "minute", MINUTE_MS))
        .groupBy(*outages.columns)
        .agg(
            count_if(~is_after).alias("symbols_before"),
            count_if(is_after).alias("symbols_after"),
        )
    )


def compute_monthly_completeness(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Count expected, stored and fillable minutes per month between each symbol's first and last stored minute."""
    cell = col("cell")
    first = col("first")
    last = col("last")
    stored_masks = checkpoint(build_minute_masks(filter_base_interval(stored)))
    spans_by_symbol = masks_to_spans(stored_masks, ["symbol"], MINUTE_MS).groupBy(
        "symbol"
    )
    extents = checkpoint(
        spans_by_symbol.agg(F.min(first).alias("first"), F.max(last).alias("last"))
    )

    hourly_masks = (
        stored_masks.unionByName(
            build_minute_masks(filter_base_interval(feed)).withColumnRenamed(
                "mask", "fed"
            ),
            allowMissingColumns=True,
        )
        .groupBy("cell", "symbol")
        .agg(sum_or_zero("mask").alias("kept"), sum_or_zero("fed").alias("fed"))
        .join(broadcast_if_small(extents), "symbol")
        .filter(cell.between(cell_of(first, MINUTE_MS), last))
    )
    # In two's complement, negating a single-bit mask sets that bit and all higher bits; -1 sets every bit.
    start_mask = when(
        cell == cell_of(first, MINUTE_MS), -slot_bit(first, MINUTE_MS)
    ).otherwise(-1)
    end_mask = when(
        cell == cell_of(last, MINUTE_MS), 2 * slot_bit(last, MINUTE_MS) - 1
    ).otherwise(-1)
    fillable_mask = (
        col("fed")
        .bitwiseAND(bitwise_not("kept"))
        .bitwiseAND(start_mask)
        .bitwiseAND(end_mask)
    )
    monthly_counts = hourly_masks.groupBy(
        "symbol", bucket_start(cell, "1mo").alias("month_start")
    ).agg(
        F.sum(bit_count("kept")).alias("minutes_stored"),
        F.sum(bit_count(fillable_mask)).alias("minutes_fillable"),
    )

    months = sequence(
        trunc(utc_date(first), "month"), utc_date(last), expr("INTERVAL 1 MONTH")
    )
    month_start = date_start_ms("month")
    month_end = date_start_ms(add_months("month", 1))
    expected_minutes = floor_div(
        least(month_end, last + MINUTE_MS) - greatest(month_start, first), MINUTE_MS
    )
    return (
        extents.withColumn("month", explode(months))
        .select(
            "symbol",
            month_start.alias("month_start"),
            expected_minutes.alias("minutes_expected"),
        )
        .unionByName(monthly_counts, allowMissingColumns=True)
        .groupBy("symbol", "month_start")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("minutes_expected", "minutes_stored", "minutes_fillable")
            ]
        )
        .withColumn("completeness", col("minutes_stored") / col("minutes_expected"))
    )


def fill_short_gaps(bars: DataFrame, max_missing_minutes: int = 60) -> DataFrame:
    """Forward-fill gaps of up to ``max_missing_minutes`` with flat minute bars at the last close, marked ``filled``.

    Bars that are not minute-aligned or have a null close count as missing. Longer gaps are left unfilled.
    """
    open_time = col("open_time")
    valid_bars = filter_base_interval(bars).filter(
        (open_time == floor_to(open_time, MINUTE_MS)) & col("close").isNotNull()
    )
    lookahead_ms = (max_missing_minutes + 1) * MINUTE_MS
    bars_before_gaps = (
        with_overlapping_blocks(
            valid_bars.select("symbol", open_time, "close"),
            before_ms=0,
            after_ms=lookahead_ms,
        )
        .withColumn("next_time", lead(open_time).over(context_window()))
        .filter(
            is_original()
            & (col("next_time") - open_time).between(2 * MINUTE_MS, lookahead_ms)
        )
    )
    missing_times = sequence(
        open_time + MINUTE_MS, col("next_time") - MINUTE_MS, column(MINUTE_MS)
    )
    filled_bars = bars_before_gaps.select(
        "symbol",
        explode(missing_times).alias("open_time"),
        *[col("close").alias(name) for name in PRICE_COLUMNS],
        lit(0.0).alias("volume"),
        lit(True).alias("filled"),
    )
    return valid_bars.select(
        "symbol", open_time, *PRICE_COLUMNS, "volume", lit(False).alias("filled")
    ).unionByName(filled_bars)
