"""Pairwise correlation of minute returns between symbols, using block matrix multiplication.

A self-join on time would produce one row per symbol pair per minute. Instead, each task builds a matrix from
one week of returns for a bounded set of symbols and multiplies it to get six partial sums per pair. Spark
then aggregates the partial sums.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    sqrt,
    when,
)

from barvault.functions.times import MINUTE_MS, WEEK_MS, floor_to
from barvault.operators.filters import filter_base_interval
from barvault.operators.indicators import with_returns

# Pickle this module's UDF by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMS = ("n", "x", "y", "xx", "yy", "xy")


def correlate_returns(
    bars: DataFrame, min_shared: int = 20, symbols_per_panel: int = 256
) -> DataFrame:
    """Compute the Pearson correlation of returns for symbol pairs sharing at least ``min_shared`` timestamps.

    The correlation is null if either return is constant over those timestamps. Symbols are hash-partitioned
    into panels and each task multiplies two panels, so task memory does not grow with the number of symbols.
    """
    num_symbols = (
        filter_base_interval(bars).agg(approx_count_distinct("symbol")).first()[0]
    )
    num_panels = num_symbols // symbols_per_panel + 1
    panel = F.col("panel")
    paired_panel = F.col("partner")
    # Timestamps off the minute grid only match those with the same offset, so each offset gets its own matrix.
    week = floor_to("open_time", WEEK_MS)
    phase = pmod("open_time", lit(MINUTE_MS))
    sums = (
        with_returns(bars)
        .filter(F.col("log_return").isNotNull())
        .select(
            "symbol",
            "open_time",
            "log_return",
            pmod(F.hash("symbol"), lit(num_panels)).alias("panel"),
        )
        .withColumn("partner", explode(sequence(lit(0), lit(num_panels - 1))))
        .groupBy(week, phase, least(panel, paired_panel), greatest(panel, paired_panel))
        .applyInArrow(
            _compute_pairwise_sums,
            ", ".join(["a string", "b string", *[f"{name} double" for name in _SUMS]]),
        )
        .groupBy("a", "b")
        .agg(*[F.sum(name).alias(name) for name in _SUMS])
    )
    n, x, y, xx, yy, xy = map(F.col, _SUMS)

    def compute_centered_norm(total: Column, sum_squares: Column) -> Column:
        """Return the square root of the sum of squared deviations, or null if the sum is within rounding error."""
        squared_deviations = sum_squares - total * total / n
        return when(
            squared_deviations > 4 * sys.float_info.epsilon * n * sum_squares,
            sqrt(squared_deviations),
        )

    correlation = (xy - x * y / n) / (
        compute_centered_norm(x, xx) * compute_centered_norm(y, yy)
    )
    return sums.filter(n >= min_shared).select(
        least("a", "b").alias("symbol_a"),
        greatest("a", "b").alias("symbol_b"),
        n.cast("long").alias("shared"),
        when(F.abs(correlation) > 1, signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )


def _compute_pairwise_sums(key: tuple[pa.Scalar, ...], returns: pa.Table) -> pa.Table:
    """Compute partial sums over shared timestamps for each symbol pair across two panels or within one."""
    *_, left_panel, right_panel = (part.as_py() for part in key)
    encoded = returns["symbol"].combine_chunks().dictionary_encode()
    symbols = encoded.dictionary
    symbol_idx = encoded.indices.to_numpy()
    times, time_idx = np.unique(returns["open_time"].to_numpy(), return_inverse=True)

    values, present = np.zeros((2, len(symbols), len(times)))
    values[symbol_idx, time_idx] = returns["log_return"].to_numpy()
    present[symbol_idx, time_idx] = 1
    panel_ids = np.empty(len(symbols), dtype=np.int64)
    panel_ids[symbol_idx] = returns["panel"].to_numpy()

    left_idx = np.flatnonzero(panel_ids == left_panel)
    right_idx = np.flatnonzero(panel_ids == right_panel)
    x = values[left_idx]
    has_x = present[left_idx]
    y = values[right_idx].T
    has_y = present[right_idx].T
    sums = [
        has_x @ has_y,
        x @ has_y,
        has_x @ y,
        (x * x) @ has_y,
        has_x @ (y * y),
        x @ y,
    ]
    pair_mask = sums[0] > 0
    if left_panel == right_panel:
        labels = symbols.to_numpy(zero_copy_only=False)
        pair_mask &= labels[:, None] < labels
    row, col = np.nonzero(pair_mask)
    pair_columns = {"a": symbols.take(left_idx[row]), "b": symbols.take(right_idx[col])}
    return pa.table(
        pair_columns | {name: matrix[row, col] for name, matrix in zip(_SUMS, sums)}
    )
