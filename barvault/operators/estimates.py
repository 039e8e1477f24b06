"""Approximate quantiles and distinct counts using mergeable sketches, whose size is independent of row count."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from barvault.functions.times import utc_date
from barvault.operators.deliveries import SORT_KEY, get_first_deliveries
from barvault.operators.filters import filter_base_interval, with_year
from barvault.schema import DELIVERY_ORDER

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def _aggregate_quantiles(
    grouped: GroupedData, value_column: str, suffix: str = ""
) -> DataFrame:
    estimates = percentile_approx(
        value_column, list(_QUANTILES.values()), _RANK_ACCURACY
    )
    quantile_columns = [
        estimates[index].alias(name + suffix) for index, name in enumerate(_QUANTILES)
    ]
    return grouped.agg(count("*").alias("bars"), *quantile_columns)


def estimate_turnover_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of quote asset volume per minute, by symbol and year."""
    valid_bars = with_year(filter_base_interval(bars)).filter(
        col("quote_asset_volume").isNotNull()
    )
    return _aggregate_quantiles(
        valid_bars.groupBy("symbol", "year"), "quote_asset_volume"
    )


def estimate_arrival_delays(
    feed: DataFrame, requests: DataFrame, stored: DataFrame
) -> DataFrame:
    """Estimate quantiles of the latency from close to first delivery for base bars not already in the archive."""
    first_deliveries = get_first_deliveries(
        filter_base_interval(feed).select(*SORT_KEY, *DELIVERY_ORDER, "close_time")
    )
    delays = (
        first_deliveries.join(
            filter_base_interval(stored).select(*SORT_KEY), SORT_KEY, "left_anti"
        )
        .join(requests.select("batch_id", "reason", "fetched_at_ms"), "batch_id")
        .withColumn("delay", col("fetched_at_ms") - col("close_time"))
    )
    return _aggregate_quantiles(
        delays.groupBy("symbol", "reason"), "delay", suffix="_ms"
    )


def estimate_distinct_bars_fetched(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Count delivered base rows and estimate distinct bars per symbol and ``fetch_day``, with an ``all`` rollup."""
    fetch_days = requests.select("batch_id", utc_date("fetched_at_ms").alias("day"))
    return (
        filter_base_interval(feed)
        .groupBy("batch_id", "symbol")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("open_time", _SKETCH_BITS).alias("sketch"),
        )
        .join(fetch_days, "batch_id")
        .withColumn("fetch_day", explode(array(col("day").cast("string"), lit("all"))))
        .groupBy("symbol", "fetch_day")
        .agg(
            F.sum("rows").alias("feed_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_bars"),
        )
    )
