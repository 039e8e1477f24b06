"""Tests for the error bounds of approximate aggregations and for model performance on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from barvault.models.anomalies import score_bars
from barvault.models.regimes import assign_regimes
from barvault.models.revisions import predict_revisions
from barvault.models.volume import forecast_volume
from barvault.queries import estimates
from barvault.schema import BAR_VALUE_COLUMNS
from barvault.sources.tables import Tables
from tests.builders import MINUTE, bar, bars, values
from tests.comparison import assert_same_rows, read_pandas_table

KEY_COLUMNS = ["symbol", "open_time"]


@pytest.fixture(scope="module")
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="module", params=["awkward", "large"])
def either_dir(request, awkward_dir) -> str:
    return (
        awkward_dir
        if request.param == "awkward"
        else request.getfixturevalue("large_dir")
    )


def assert_quantiles(rows, groups) -> None:
    values_by_key = {key: np.sort(group.to_numpy()) for key, group in groups}
    assert sorted(tuple(row[:2]) for row in rows) == sorted(values_by_key)
    for row in rows:
        sorted_values = values_by_key[tuple(row[:2])]
        assert row.bars == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = np.flatnonzero(sorted_values == estimate) + 1
            assert np.abs(ranks - quantile * row.bars).min() <= 0.002 * row.bars + 1


def read_in_delivery_order(data_dir: str) -> pd.DataFrame:
    feed_pdf = read_pandas_table(data_dir, "feed_bars", base_only=True)
    return feed_pdf.drop_duplicates(["batch_id", "pos"]).sort_values(
        ["batch_id", "pos"]
    )


def join_batch_metadata(pdf: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    return pdf.merge(
        read_pandas_table(data_dir, "feed_batches")[
            ["batch_id", "reason", "fetched_at_ms"]
        ]
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_volume_quantiles_are_within_error_bounds(spark, either_dir):
    stored_pdf = read_pandas_table(either_dir, "stored_bars", base_only=True).dropna(
        subset="quote_asset_volume"
    )
    groups = stored_pdf.groupby(
        ["symbol", pd.to_datetime(stored_pdf["open_time"], unit="ms").dt.year]
    )
    assert_quantiles(
        estimates.approx_volume_quantiles(spark, either_dir).collect(),
        groups["quote_asset_volume"],
    )


def test_approx_arrival_delay_is_within_error_bounds(spark, either_dir):
    stored_keys = read_pandas_table(either_dir, "stored_bars", base_only=True)[
        KEY_COLUMNS
    ]
    first_deliveries = (
        read_in_delivery_order(either_dir)
        .drop_duplicates(KEY_COLUMNS)
        .merge(stored_keys, how="left", indicator=True)
    )
    new_bars = join_batch_metadata(
        first_deliveries[first_deliveries["_merge"] == "left_only"], either_dir
    )
    delays = (new_bars["fetched_at_ms"] - new_bars["close_time"]).groupby(
        [new_bars["symbol"], new_bars["reason"]]
    )
    assert_quantiles(
        estimates.approx_arrival_delay(spark, either_dir).collect(), delays
    )


def test_approx_distinct_bars_is_within_error_bounds(spark, either_dir):
    feed_pdf = join_batch_metadata(
        read_pandas_table(either_dir, "feed_bars", base_only=True), either_dir
    )
    day = pd.to_datetime(feed_pdf["fetched_at_ms"], unit="ms").dt.strftime("%Y-%m-%d")
    groups = pd.concat([feed_pdf.assign(day=day), feed_pdf.assign(day="all")]).groupby(
        ["symbol", "day"]
    )
    exact_counts = groups["open_time"].agg(["size", "nunique"])
    approx_counts = estimates.approx_distinct_bars(spark, either_dir).collect()
    assert len(approx_counts) == len(exact_counts)
    for symbol, fetch_day, feed_rows, distinct_bars in approx_counts:
        expected_rows, expected_distinct = exact_counts.loc[symbol, fetch_day]
        assert feed_rows == expected_rows
        assert abs(distinct_bars - expected_distinct) <= max(
            2, 0.05 * expected_distinct
        )


def test_volume_forecast_outperforms_previous_minute_baseline(spark, either_dir):
    stored_pdf = read_pandas_table(either_dir, "stored_bars", base_only=True).query(
        "volume >= 0"
    )
    current_pdf = stored_pdf[KEY_COLUMNS].assign(actual=np.log1p(stored_pdf["volume"]))
    lagged_pdf = current_pdf.assign(open_time=current_pdf["open_time"] + MINUTE).rename(
        columns={"actual": "previous"}
    )
    forecast_df = estimates.volume_forecast(spark, either_dir)
    assert_same_rows(
        forecast_df.drop("forecast"),
        current_pdf[current_pdf["open_time"] >= estimates.FORECAST_FROM_MS].merge(
            lagged_pdf
        ),
    )
    forecast_pdf = forecast_df.toPandas()
    assert np.isfinite(forecast_pdf["forecast"]).all()
    mse, baseline_mse = (
        ((forecast_pdf[name] - forecast_pdf["actual"]) ** 2).mean()
        for name in ("forecast", "previous")
    )
    assert mse <= 0.9 * baseline_mse


def test_volume_forecast_has_no_lookahead_bias(spark):
    def compute_forecasts(future_volume):
        history = [
            bar(i * MINUTE, volume=float(i * 7 % 11) if i < 150 else future_volume)
            for i in range(200)
        ]
        forecast_df = forecast_volume(bars(spark, history), split_ms=100 * MINUTE).rows
        return [
            forecast
            for time, forecast in values(forecast_df, "open_time", "forecast")
            if time <= 150 * MINUTE
        ]

    assert compute_forecasts(0.0) == pytest.approx(compute_forecasts(1e6))


def test_volume_forecast_reports_model_and_baseline_mse(spark):
    history = [bar(i * MINUTE, volume=float(i * 7 % 11)) for i in range(200)]
    result = forecast_volume(bars(spark, history), split_ms=100 * MINUTE)
    forecast_pdf = result.rows.toPandas()
    expected = [
        ((forecast_pdf[name] - forecast_pdf["actual"]) ** 2).mean()
        for name in ("forecast", "previous")
    ]
    assert [result.error, result.baseline_error] == pytest.approx(expected)


def test_empty_regimes_and_non_convergence_are_logged(spark, caplog):
    two_regime_bars = [
        bar(i * MINUTE, number_of_trades=i // 60 % 2) for i in range(360)
    ]
    assert set(
        values(assign_regimes(bars(spark, two_regime_bars), max_iterations=1), "regime")
    ) == {0, 1}
    assert "2 of 4 regimes have hours, and the fit has not converged" in caplog.text


def test_revision_labels_match_pandas_reference(spark, either_dir):
    feed_pdf = read_in_delivery_order(either_dir)
    first, last = (
        feed_pdf.drop_duplicates(KEY_COLUMNS, keep=keep)
        .set_index(KEY_COLUMNS)
        .sort_index()
        for keep in ("first", "last")
    )
    is_equal = (first == last) | (first.isna() & last.isna())
    revised = (
        (~is_equal[list(BAR_VALUE_COLUMNS)].all(axis=1))
        .astype("boolean")
        .mask(is_equal["batch_id"] & is_equal["pos"])
    )
    expected = join_batch_metadata(
        first.assign(revised=revised).reset_index(), either_dir
    )
    risk_df = estimates.revision_risk_model(spark, either_dir)
    assert_same_rows(
        risk_df.drop("risk"),
        expected.assign(held_out=expected["open_time"] // MINUTE % 2 == 1),
    )
    assert risk_df.toPandas()["risk"].between(0, 1).all()


def test_revision_risk_ranks_held_out_bars_without_label_leakage(spark, large_dir):
    tables = Tables(spark, large_dir)
    result = predict_revisions(tables.feed_bars, tables.feed_batches)
    held_out_pdf = result.rows.where("held_out AND revised IS NOT NULL").toPandas()
    auc = compute_roc_auc(held_out_pdf["risk"], held_out_pdf["revised"])
    assert auc >= 0.7
    assert result.held_out_auc == pytest.approx(auc, abs=0.01)

    odd_minutes_df = tables.feed_bars.where(col("open_time") % (2 * MINUTE) >= MINUTE)
    corrections_df = odd_minutes_df.withColumns(
        {"batch_id": col("batch_id") + 2**50, "close": lit(-1.0)}
    )
    relabelled_result = predict_revisions(
        tables.feed_bars.unionByName(corrections_df), tables.feed_batches
    )
    assert relabelled_result.model.weights == pytest.approx(
        result.model.weights, abs=1e-6
    )


def test_hours_are_assigned_to_nearest_regime_centroid(spark, either_dir):
    stored_pdf = read_pandas_table(either_dir, "stored_bars", base_only=True).query(
        "high >= low > 0"
    )
    hours = stored_pdf.assign(
        hour_start=stored_pdf["open_time"] // 3_600_000 * 3_600_000
    ).groupby(["symbol", "hour_start"])
    price_range = np.log(hours["high"].max() / hours["low"].min())
    activity = np.log1p(hours["number_of_trades"].mean())
    expected = pd.DataFrame({"price_range": price_range, "activity": activity})[
        hours.size() >= 5
    ]
    regimes_df = estimates.trading_regimes(spark, either_dir)
    assert_same_rows(regimes_df.drop("regime"), expected.reset_index())

    regimes_pdf = regimes_df.toPandas()
    scaled_features = regimes_pdf[["price_range", "activity"]].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    centroids = scaled_features.groupby(regimes_pdf["regime"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids["activity"].is_monotonic_increasing
    nearest_regime = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (nearest_regime == regimes_pdf["regime"]).mean() >= 0.99


def test_anomaly_scores_detect_corruption_that_passes_validation(spark, sample_root):
    stored_pdf = read_pandas_table(
        str(sample_root / "sf0.01"), "stored_bars", base_only=True
    ).reset_index(drop=True)
    corrupt_index = (
        stored_pdf.dropna().query("volume > 0").sample(90, random_state=1).index
    )
    # Inject synthetic corruption: a shifted decimal point, an outlier high and quote volume in the wrong unit.
    stored_pdf.loc[corrupt_index[:30], ["open", "high", "low", "close"]] *= 10
    stored_pdf.loc[corrupt_index[30:60], "high"] *= 1.1
    stored_pdf.loc[corrupt_index[60:], "quote_asset_volume"] *= 100
    scored_pdf = stored_pdf[KEY_COLUMNS].assign(
        corrupt=stored_pdf.index.isin(corrupt_index)
    )
    rows = stored_pdf.astype(object).where(stored_pdf.notna(), None).to_dict("records")
    scored_pdf = scored_pdf.merge(score_bars(bars(spark, rows)).toPandas())
    assert len(scored_pdf) == len(stored_pdf) and np.isfinite(scored_pdf["score"]).all()
    assert compute_roc_auc(scored_pdf["score"], scored_pdf["corrupt"]) >= 0.99


def test_models_handle_degenerate_training_data(spark, awkward_dir):
    constant_df = bars(spark, [bar(i * MINUTE) for i in range(10)])
    assert values(
        forecast_volume(constant_df, split_ms=0).rows, "forecast"
    ) == pytest.approx([np.log(2)] * 9)
    assert values(assign_regimes(constant_df), "regime") == [0]
    assert values(score_bars(constant_df), "score") == [0] * 10
    tables = Tables(spark, awkward_dir)
    deduplicated_df = tables.feed_bars.dropDuplicates(KEY_COLUMNS)
    assert set(
        values(predict_revisions(deduplicated_df, tables.feed_batches).rows, "risk")
    ) == {0.5}
