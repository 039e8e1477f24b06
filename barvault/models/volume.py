"""Forecast each symbol's next-minute volume from its earlier bars.

Log volume is noisy around a drifting level, and an idle market tends to stay idle. The model estimates the level
as the mean over the last hour's active minutes, and regresses the deviation from it on recent deviations and on
idleness. The model is scale-free, so a single fit covers all symbols, including those not seen in training.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, log1p, try_divide, when

from barvault.functions.times import MINUTE_MS
from barvault.models.linear import LinearScore
from barvault.operators.filters import filter_base_interval
from barvault.operators.ordered import (
    context_window,
    is_original,
    with_overlapping_blocks,
)
from barvault.scratch import materialize

log = logging.getLogger(__name__)

_LEVEL_MINUTES = 60
_RECENT_MINUTES = {f"last_{minutes}": minutes for minutes in (1, 4, 15)}
_FEATURES = (*_RECENT_MINUTES, "idle_level", "active_level")


@dataclass(frozen=True)
class VolumeForecast:
    """The fitted model, its test-period forecasts, and the mean squared errors of the model and the baseline."""

    model: LinearScore
    rows: DataFrame
    error: float | None
    baseline_error: float | None


def build_volume_examples(bars: DataFrame) -> DataFrame:
    """Build features, from earlier bars only, for base-interval bars with a predecessor exactly one minute earlier."""
    actual = col("actual")
    previous = col("previous")
    level = col("level")

    def trailing_sum(minutes: int, value: Column) -> Column:
        """Sum the preceding ``minutes`` as a difference of cumulative sums, which is cheaper than a sliding frame."""
        frames = [
            context_window().rangeBetween(Window.unboundedPreceding, -1 - n * MINUTE_MS)
            for n in (0, minutes)
        ]
        sum_before_row, sum_before_window = (
            coalesce(F.sum(value).over(frame), lit(0)) for frame in frames
        )
        return sum_before_row - sum_before_window

    def active_mean(minutes: int) -> Column:
        return try_divide(
            trailing_sum(minutes, actual),
            trailing_sum(minutes, (actual > 0).cast("int")),
        )

    valid_bars = (
        filter_base_interval(bars)
        .filter(col("volume") >= 0)
        .withColumn("actual", log1p("volume"))
    )
    history_cols = {
        "previous": F.max(actual).over(
            context_window().rangeBetween(-MINUTE_MS, -MINUTE_MS)
        ),
        "level": coalesce(active_mean(_LEVEL_MINUTES), lit(0.0)),
        **{name: active_mean(minutes) for name, minutes in _RECENT_MINUTES.items()},
    }
    features = {
        "idle_level": when(previous == 0, level).otherwise(0.0),
        "active_level": when(previous > 0, level).otherwise(0.0),
        **{name: coalesce(col(name) - level, lit(0.0)) for name in _RECENT_MINUTES},
    }
    return (
        with_overlapping_blocks(valid_bars, before_ms=_LEVEL_MINUTES * MINUTE_MS)
        .withColumns(history_cols)
        .filter(is_original() & previous.isNotNull())
        .withColumns(features)
        .select("symbol", "open_time", actual, previous, level, *_FEATURES)
    )


def forecast_volume(bars: DataFrame, split_ms: int) -> VolumeForecast:
    """Train on the bars before ``split_ms`` and forecast ``ln(1 + volume)`` for those at or after it.

    If the training set is empty, the forecast falls back to the level. The baseline repeats the previous minute.
    """
    examples = materialize(build_volume_examples(bars))
    is_train = col("open_time") < split_ms
    actual = col("actual")
    level = col("level")
    train_df = examples.filter(is_train)
    model = LinearScore()
    if not train_df.isEmpty():
        estimator = LinearRegression(solver="normal", regParam=1e-3)
        model = LinearScore.fit(estimator, train_df, _FEATURES, actual - level)

    forecast = (level + model.column()).alias("forecast")
    scored = examples.filter(~is_train).select(
        "symbol", "open_time", actual, "previous", forecast
    )
    mse, baseline_mse = scored.agg(
        *[avg((col(name) - actual) ** 2) for name in ("forecast", "previous")]
    ).first()
    log.info(
        "mean squared error of the volume forecast: %s; of the previous minute: %s",
        mse,
        baseline_mse,
    )
    return VolumeForecast(model, scored, mse, baseline_mse)
