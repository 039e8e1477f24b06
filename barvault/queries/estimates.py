"""Queries based on approximate aggregations (sketches) or machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from barvault.models.anomalies import score_bars
from barvault.models.regimes import assign_regimes
from barvault.models.revisions import predict_revisions
from barvault.models.volume import forecast_volume
from barvault.operators import estimates
from barvault.sources.tables import Tables

# 2024-01-01 00:00 UTC. Train/test split: the volume model is trained on earlier bars and evaluated on later ones.
FORECAST_FROM_MS = 1_704_067_200_000


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-minute turnover for each symbol and year."""
    return estimates.estimate_turnover_quantiles(Tables(spark, data_dir).stored_bars)


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bars delivered, to measure redundant fetching."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_distinct_bars_fetched(
        tables.feed_bars, tables.feed_batches
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the first-arrival delay of bars not yet in the archive, for repair and backfill requests."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_arrival_delays(
        tables.feed_bars, tables.feed_batches, tables.stored_bars
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast per-minute log volume from ``FORECAST_FROM_MS`` onwards, using a model trained on earlier bars."""
    return forecast_volume(Tables(spark, data_dir).stored_bars, FORECAST_FROM_MS).rows


def revision_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each newly delivered bar will later be revised."""
    tables = Tables(spark, data_dir)
    return predict_revisions(tables.feed_bars, tables.feed_batches).rows


def trading_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-hours into four regimes by price range and trading activity."""
    return assign_regimes(Tables(spark, data_dir).stored_bars)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each base bar, relative to typical bars in its market."""
    return score_bars(Tables(spark, data_dir).stored_bars)
