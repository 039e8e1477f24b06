"""Log returns, daily statistics and drawdowns computed from each symbol's base bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ln, sqrt, struct, when

from barvault.functions.times import DAY_MS, MINUTE_MS, floor_to
from barvault.operators.filters import filter_base_interval
from barvault.operators.joins import broadcast_if_small
from barvault.operators.ordered import (
    BLOCK,
    order_by_time,
    context_window,
    is_original,
    with_overlapping_blocks,
)
from barvault.scratch import checkpoint


def with_returns(bars: DataFrame) -> DataFrame:
    """Return the base bars with ``day_start`` and the ``log_return`` relative to the bar exactly one minute earlier.

    The return is null unless both closes are positive, and is never computed across a gap.
    """
    lagged_close = F.max("close").over(
        context_window().rangeBetween(-MINUTE_MS, -MINUTE_MS)
    )
    close = col("close")
    previous_close = col("previous_close")
    return (
        with_overlapping_blocks(filter_base_interval(bars), before_ms=MINUTE_MS)
        .withColumn("previous_close", lagged_close)
        .filter(is_original())
        .withColumn(
            "log_return",
            when((close > 0) & (previous_close > 0), ln(close / previous_close)),
        )
        .withColumnRenamed(BLOCK, "day_start")
        .drop("previous_close")
    )


def compute_daily_stats(bars: DataFrame) -> DataFrame:
    """Compute VWAP, taker buy share of volume and realised volatility per symbol and UTC day."""
    volume = col("volume")
    log_return = col("log_return")

    def ratio_to_volume(name: str) -> Column:
        is_valid = (volume > 0) & col(name).isNotNull()
        return F.sum(when(is_valid, col(name))) / F.sum(when(is_valid, volume))

    return (
        with_returns(bars)
        .groupBy("symbol", "day_start")
        .agg(
            count("*").alias("bars"),
            ratio_to_volume("quote_asset_volume").alias("vwap"),
            ratio_to_volume("taker_buy_base_asset_volume").alias("taker_share"),
            count(log_return).alias("returns"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
        )
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown of the close price, choosing the earliest on a tie."""
    close, time = col("close"), col("open_time")
    prices = filter_base_interval(bars).filter(close > 0).select("symbol", time, close)
    negated_time = (-time).alias("earliness")
    with_peaks = order_by_time(["symbol"]).running_max(
        _filter_candidate_days(prices), "peak", struct(close, negated_time)
    )
    drawdown = struct(
        (1 - close / col("peak.close")).alias("drawdown"), negated_time, close, "peak"
    )
    return (
        with_peaks.groupBy("symbol")
        .agg(F.max(drawdown).alias("worst"))
        .select(
            "symbol",
            (-col("worst.peak.earliness")).alias("peak_time"),
            col("worst.peak.close").alias("peak_close"),
            (-col("worst.earliness")).alias("trough_time"),
            col("worst.close").alias("trough_close"),
            "worst.drawdown",
        )
    )


def _filter_candidate_days(prices: DataFrame) -> DataFrame:
    """Keep bars from days that set a new peak or, based on their min and max close, may contain the maximum drawdown."""
    with_day = prices.withColumn("day", floor_to("open_time", DAY_MS))
    highest = col("highest")
    lowest = col("lowest")
    peak = col("peak_before")
    symbol_window = Window.partitionBy("symbol")
    prior_days_window = symbol_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidate_days = (
        with_day.groupBy("day", "symbol")
        .agg(F.max("close").alias("highest"), F.min("close").alias("lowest"))
        .withColumn("peak_before", F.max(highest).over(prior_days_window))
        .withColumn("proven_fall", F.max(1 - lowest / peak).over(symbol_window))
        .filter(
            peak.isNull() | (highest > peak) | (1 - lowest / peak == col("proven_fall"))
        )
        .select("day", "symbol")
    )
    return with_day.join(
        broadcast_if_small(checkpoint(candidate_days)), ["day", "symbol"], "left_semi"
    ).drop("day")
