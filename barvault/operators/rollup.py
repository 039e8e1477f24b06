"""Roll up base bars into coarser intervals.

Within a bucket, open and close are the first and last non-null values, high and close_time are maximums, low
is the minimum, and volumes and trade counts are sums. Partial buckets are allowed, but a bucket missing any
of its four prices produces no bar. Input must have one row per key.

Every interval is derived directly from the base bars, so the volume of a five-minute bucket with no price still
counts toward its hour. The aggregates are associative, so map-side partial aggregation keeps the shuffle close
to the size of the result.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, min_by, when

from barvault.functions.bars import has_all_prices, sum_or_zero
from barvault.functions.intervals import (
    DERIVED_INTERVALS,
    bucket_start,
    validate_derived_intervals,
    explode_buckets,
)
from barvault.functions.times import WEEK_MS, utc_year
from barvault.operators.filters import filter_base_interval
from barvault.operators.joins import broadcast_if_small
from barvault.schema import BAR_COLUMNS, BAR_VALUE_COLUMNS, PARTITION_KEY, SERIES_KEY
from barvault.scratch import checkpoint

_INTRADAY_INTERVALS = DERIVED_INTERVALS[: DERIVED_INTERVALS.index("1d")]


def ohlcv_aggregates(columns: Iterable[str] = BAR_VALUE_COLUMNS) -> list[Column]:
    """Return the aggregate expressions that merge non-overlapping bars into one, ordered by ``open_time``."""

    def build_aggregate(name: str) -> Column:
        if name in ("open", "close"):
            agg_func = min_by if name == "open" else max_by
            return agg_func(name, when(col(name).isNotNull(), col("open_time")))
        if name in ("high", "close_time"):
            return F.max(name)
        return F.min(name) if name == "low" else sum_or_zero(name)

    return [build_aggregate(name).alias(name) for name in columns]


def aggregate_buckets(
    bars: DataFrame, intervals: Iterable[str] = DERIVED_INTERVALS
) -> DataFrame:
    """Aggregate base bars into one row per non-empty bucket in the bar schema, even if prices are missing."""
    return _aggregate_by_bucket(
        filter_base_interval(bars), validate_derived_intervals(intervals)
    ).select(*BAR_COLUMNS)


def drop_incomplete(buckets: DataFrame) -> DataFrame:
    """Drop bars that are missing any of the four prices."""
    return buckets.filter(has_all_prices())


def roll_up(bars: DataFrame, intervals: Iterable[str] = DERIVED_INTERVALS) -> DataFrame:
    """Compute derived bars for all symbols in one scan and shuffle. An unknown interval raises ``ValueError``."""
    return drop_incomplete(aggregate_buckets(bars, intervals))


def _aggregate_by_bucket(
    bars: DataFrame, intervals: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    if not intervals:
        raise ValueError("name at least one interval to derive")
    exploded = bars.drop("interval").select(
        "*", explode_buckets("open_time", intervals)
    )
    return (
        exploded.groupBy("bucket", *SERIES_KEY)
        .agg(*ohlcv_aggregates(), *extra_aggs)
        .withColumnRenamed("bucket", "open_time")
    )


def get_required_partitions(changed_bars: DataFrame) -> DataFrame:
    """Return the base partitions that ``aggregate_affected_buckets`` needs. A week can span two year partitions."""
    weeks = changed_bars.select(
        *SERIES_KEY, bucket_start("open_time", "1w").alias("monday")
    )
    years = array(utc_year("monday"), utc_year(col("monday") + (WEEK_MS - 1)))
    return weeks.withColumn("year", explode(years)).select(*PARTITION_KEY).distinct()


def aggregate_affected_buckets(
    bars: DataFrame,
    changed_bars: DataFrame,
    intervals: Iterable[str] = DERIVED_INTERVALS,
) -> DataFrame:
    """Like ``aggregate_buckets``, but only for buckets that contain a base bar in ``changed_bars``.

    Other buckets are excluded, so ``bars`` can be pruned to ``get_required_partitions(changed_bars)`` without
    truncating buckets at partition boundaries. Unchanged days only affect weekly, monthly and yearly buckets and
    are pre-aggregated to one row each before the shuffle.
    """
    intervals = validate_derived_intervals(intervals)
    # Union the changed keys with the bars as null-valued marker rows that flag every bucket containing them.
    markers = filter_base_interval(changed_bars).select(
        "symbol", "open_time", lit(True).alias("is_touched")
    )
    combined = filter_base_interval(bars).unionByName(markers, allowMissingColumns=True)
    is_affected = F.max("is_touched").alias("is_touched")
    start = day = bucket_start("open_time", "1d")
    if set(intervals) & set(_INTRADAY_INTERVALS):
        changed_days = markers.select(
            day.alias("day"), "symbol", lit(True).alias("needs_detail")
        ).distinct()
        combined = combined.withColumn("day", day).join(
            broadcast_if_small(checkpoint(changed_days)), ["day", "symbol"], "left"
        )
        start = when(
            col("needs_detail"), bucket_start("open_time", intervals[0])
        ).otherwise(day)
    partial_aggs = combined.groupBy(start.alias("start"), "symbol").agg(
        *ohlcv_aggregates(), is_affected
    )
    buckets = _aggregate_by_bucket(
        partial_aggs.withColumnRenamed("start", "open_time"), intervals, is_affected
    )
    return buckets.filter("is_touched").select(*BAR_COLUMNS)
