"""Cluster the hours of all symbols into market regimes by price range and trading activity."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
)

from barvault.functions.times import HOUR_MS, floor_to
from barvault.operators.filters import filter_base_interval
from barvault.scratch import checkpoint

log = logging.getLogger(__name__)

_FEATURES = ("price_range", "activity")

# K-means can leave a cluster empty or fail to converge, in which case it is retried with the next seed.
_SEEDS = (1, 2, 3)


def compute_hourly_features(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Compute log price range and log mean trade count per symbol-hour with enough valid base-interval bars."""
    high, low = col("high"), col("low")
    return (
        filter_base_interval(bars)
        .filter((high >= low) & (low > 0))
        .groupBy("symbol", floor_to("open_time", HOUR_MS).alias("hour_start"))
        .agg(
            ln(F.max(high) / F.min(low)).alias("price_range"),
            log1p(avg(greatest("number_of_trades", lit(0)))).alias("activity"),
            count("*").alias("bars"),
        )
        .filter(col("bars") >= min_bars)
        .drop("bars")
    )


def assign_regimes(
    bars: DataFrame, num_regimes: int = 4, max_iterations: int = 100
) -> DataFrame:
    """Return ``compute_hourly_features`` output with a ``regime`` from k-means on standardised features.

    Regimes are numbered by increasing activity. If no seed converges with all clusters non-empty, the last fit is
    used and a warning is logged.
    """
    hourly = checkpoint(compute_hourly_features(bars))
    moments = hourly.agg(
        *[struct(avg(name), stddev_pop(name)).alias(name) for name in _FEATURES]
    ).first()
    if not any(stddev for _, stddev in moments):
        log.warning("the hours do not differ, so all are in regime 0")
        return hourly.withColumn("regime", lit(0))

    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, moments)
        if stddev
    ]
    vectors = hourly.withColumn("features", array_to_vector(array(*scaled)))
    for seed in _SEEDS:
        model = KMeans(
            k=num_regimes,
            seed=seed,
            maxIter=max_iterations,
            tol=2e-3,
            predictionCol="cluster",
        ).fit(vectors)
        clustered = model.transform(vectors)
        cluster_stats = (
            clustered.groupBy("cluster")
            .agg(avg("activity").alias("activity"))
            .collect()
        )
        has_converged = model.summary.numIter < max_iterations
        if len(cluster_stats) == num_regimes and has_converged:
            break
    else:
        outcome = (
            "converged"
            if has_converged
            else f"not converged after {max_iterations} iterations"
        )
        log.warning(
            "%d of %d regimes have hours, and the fit has %s",
            len(cluster_stats),
            num_regimes,
            outcome,
        )
    cluster_order = lit(
        [
            row.cluster
            for row in sorted(
                cluster_stats, key=lambda row: (row.activity, row.cluster)
            )
        ]
    )
    regime = array_position(cluster_order, col("cluster")) - 1
    return clustered.select(*hourly.columns, regime.cast("int").alias("regime"))
