"""Anomaly scoring for bars using per-symbol robust z-scores.

Fixed validation rules catch impossible bars. A shifted decimal point, a stale open or a turnover that does not
match the price are all possible, but rare. Each bar is described by features independent of the price level.
Each feature's centre and spread are estimated per symbol from quantiles, which are robust to corrupt bars,
and a bar's score is its largest absolute z-score.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    greatest,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from barvault.functions.times import MINUTE_MS
from barvault.operators.filters import filter_base_interval
from barvault.operators.joins import broadcast_if_small
from barvault.operators.ordered import is_original, with_overlapping_blocks
from barvault.operators.quality import median_of, neighbour_closes
from barvault.scratch import checkpoint, materialize

_RADIUS_MS = 3 * MINUTE_MS

# The spread is an interquantile range, scaled to equal the standard deviation for a normally distributed feature.
_TAIL_PROBABILITY = 0.05
_STDDEVS_BETWEEN_TAILS = 2 * NormalDist().inv_cdf(1 - _TAIL_PROBABILITY)

# Minimum spread per feature, so that a single tick in a flat market does not produce an infinite score.
_MIN_SPREADS = {
    "close_jump": 1e-4,
    "open_jump": 1e-4,
    "price_range": 1e-4,
    "average_price": 1e-4,
    "taker_price": 1e-4,
    "taker_share": 0.05,
    "trade_count": 0.1,
    "trade_size": 0.1,
}


def compute_bar_features(bars: DataFrame) -> DataFrame:
    """Compute the features of every base-interval bar. A feature is null if its inputs are null."""

    def relative_diff(a: Column, b: Column) -> Column:
        return try_divide(2 * (a - b), F.abs(a) + F.abs(b))

    high, low, volume, trades = map(col, ("high", "low", "volume", "number_of_trades"))
    turnover = col("quote_asset_volume")
    taker_buy_volume = col("taker_buy_base_asset_volume")
    median_close = median_of(col("closes"))
    features = {
        "close_jump": relative_diff(col("close"), median_close),
        "open_jump": relative_diff(col("open"), median_close),
        "price_range": relative_diff(high, low),
        "average_price": relative_diff(try_divide(turnover, volume), (high + low) / 2),
        "taker_price": relative_diff(
            try_divide("taker_buy_quote_asset_volume", taker_buy_volume),
            (high + low) / 2,
        ),
        "taker_share": try_divide(taker_buy_volume, volume),
        "trade_count": when(trades != 0, asinh(trades)),
        "trade_size": asinh(try_divide(turnover, trades)),
    }
    return (
        with_overlapping_blocks(filter_base_interval(bars), _RADIUS_MS, _RADIUS_MS)
        .withColumn("closes", neighbour_closes(_RADIUS_MS))
        .filter(is_original())
        .select(
            "symbol",
            "open_time",
            *[features[name].alias(name) for name in _MIN_SPREADS]
        )
    )


def fit_profiles(features: DataFrame) -> DataFrame:
    """Return one row per symbol with ``usual.<feature>.centre`` and ``usual.<feature>.spread``."""

    def robust_stats(name: str) -> Column:
        quantiles = percentile_approx(
            name, [_TAIL_PROBABILITY, 0.5, 1 - _TAIL_PROBABILITY], 500
        )
        spread = greatest(
            (quantiles[2] - quantiles[0]) / _STDDEVS_BETWEEN_TAILS,
            lit(_MIN_SPREADS[name]),
        )
        return struct(quantiles[1].alias("centre"), spread.alias("spread")).alias(name)

    return features.groupBy("symbol").agg(
        struct(*map(robust_stats, _MIN_SPREADS)).alias("usual")
    )


def score_bars(bars: DataFrame) -> DataFrame:
    """Return each base-interval bar's non-negative anomaly ``score`` and its top-scoring feature as ``cause``.

    If no feature can be scored, ``score`` is 0 and ``cause`` is null.
    """
    features = materialize(compute_bar_features(bars))

    def score_feature(name: str) -> Column:
        stats = col("usual")[name]
        score = F.abs(col(name) - stats["centre"]) / stats["spread"]
        return when(
            col(name).isNotNull(),
            struct(score.alias("score"), lit(name).alias("cause")),
        )

    return (
        features.join(broadcast_if_small(checkpoint(fit_profiles(features))), "symbol")
        .withColumn("worst", greatest(*map(score_feature, _MIN_SPREADS)))
        .select(
            "symbol",
            "open_time",
            coalesce("worst.score", lit(0.0)).alias("score"),
            "worst.cause",
        )
    )
