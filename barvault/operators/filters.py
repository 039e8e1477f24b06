"""Common row filters applied at the start of most jobs. All support Parquet predicate pushdown or partition pruning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence, timestamp_millis

from barvault.functions.intervals import BASE_INTERVAL
from barvault.functions.times import utc_year
from barvault.operators.joins import broadcast_if_small
from barvault.schema import REPAIR
from barvault.scratch import checkpoint

# Epoch milliseconds for years 0001 to 9999. Bounds outside this range are not used to prune year partitions.
_TIMESTAMP_RANGE_MS = range(-62_135_596_800_000, 253_402_300_800_000)


def filter_base_interval(df: DataFrame) -> DataFrame:
    """Keep only base-interval rows."""
    return df.filter(col("interval") == BASE_INTERVAL)


def filter_tracked_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep base-interval rows for the given symbols. Matching is exact, and duplicate symbols have no effect."""
    return (
        filter_base_interval(df)
        .join(broadcast_if_small(symbols), "symbol", "left_semi")
        .select(*df.columns)
    )


def with_year(bars: DataFrame) -> DataFrame:
    """Add the ``year`` partition column, the UTC year of ``open_time``."""
    return bars.withColumn("year", utc_year("open_time"))


def with_timestamps(bars: DataFrame) -> DataFrame:
    """Add ``open_ts`` and ``close_ts``, the bar's open and close times as timestamps."""
    return bars.withColumns(
        {
            "open_ts": timestamp_millis("open_time"),
            "close_ts": timestamp_millis("close_time"),
        }
    )


def filter_time_range(bars: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Keep bars whose ``open_time`` is in ``[start_ms, end_ms]``.

    The optimizer cannot infer that ``year`` is derived from ``open_time``, so if that column exists the
    bounds are also applied to it to enable partition pruning.
    """
    if "year" in bars.columns and start_ms in _TIMESTAMP_RANGE_MS:
        bars = bars.filter(col("year") >= utc_year(start_ms))
    if "year" in bars.columns and end_ms in _TIMESTAMP_RANGE_MS:
        bars = bars.filter(col("year") <= utc_year(end_ms))
    return bars.filter(col("open_time").between(start_ms, end_ms))


def filter_near_repaired_years(
    bars: DataFrame, feed: DataFrame, requests: DataFrame
) -> DataFrame:
    """Keep each symbol's base bars in years containing a bar from a logged repair, and in the adjacent years."""
    year = col("year")
    target_partitions = (
        with_year(filter_base_interval(feed))
        .select("batch_id", "symbol", year)
        .distinct()
        .join(requests.filter(col("reason") == REPAIR).select("batch_id"), "batch_id")
        .select("symbol", explode(sequence(year - 1, year + 1)).alias("year"))
        .distinct()
    )
    partition_lookup = broadcast_if_small(checkpoint(target_partitions))
    return (
        with_year(filter_base_interval(bars))
        .join(partition_lookup, ["symbol", "year"], "left_semi")
        .select(*bars.columns)
    )
