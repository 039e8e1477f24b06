"""Tests for market indicators that plain SQL cannot express, and edge cases of those it can."""

import math

import numpy as np
import pandas as pd
import pytest

from barvault.operators.averages import compute_emas
from barvault.operators.correlation import correlate_returns
from barvault.operators.indicators import compute_max_drawdowns
from barvault.operators.strategies import compute_breakout_trades
from barvault.queries.analytics import RETURN_CORRELATION_SQL, exponential_averages
from barvault.sources.tables import Tables
from tests.builders import DAY, MINUTE, bar, bars, values
from tests.comparison import assert_same_rows, read_pandas_table, run_sql


def reference_ema(pdf: pd.DataFrame, spans) -> pd.DataFrame:
    rows, emas = [], {}
    for symbol, time, close in sorted(
        pdf[["symbol", "open_time", "close"]].dropna().itertuples(index=False)
    ):
        prev_emas = emas.get(symbol, [close] * len(spans))
        emas[symbol] = [
            2 / (n + 1) * close + (1 - 2 / (n + 1)) * prev_ema
            for n, prev_ema in zip(spans, prev_emas)
        ]
        rows.append((symbol, time, *emas[symbol]))
    return pd.DataFrame(
        rows, columns=["symbol", "open_time", *[f"ema_{span}" for span in spans]]
    )


def test_emas_match_reference_implementation(spark, data_dir):
    expected = reference_ema(
        read_pandas_table(data_dir, "stored_bars", base_only=True), (12, 26)
    )
    assert_same_rows(exponential_averages(spark, data_dir), expected)


@pytest.mark.parametrize("spans", [(12, 26), (2, 5000)])
def test_emas_match_reference_on_long_dense_and_sparse_series(spark, spans):
    closes = np.exp(np.random.default_rng(5).normal(0, 0.05, 60_000).cumsum())
    dense_bars = [
        bar(i * MINUTE, "DENSE", close=close) for i, close in enumerate(closes)
    ]
    sparse_bars = [
        bar(i * 20 * DAY, "SPARSE", close=close) for i, close in enumerate(closes[:300])
    ]
    expected = reference_ema(pd.DataFrame(dense_bars + sparse_bars), spans)
    assert_same_rows(
        compute_emas(bars(spark, dense_bars + sparse_bars), spans), expected
    )


def test_max_drawdown_breaks_ties_by_earliest_bar(spark):
    closes = {
        "RISING": [1, 1, 2, 3],
        "TWICE": [4, 4, 3, 2, 2, 8, 4],
        "LATE": [2, 1, 0, None, 10, 9, 10, 1],
    }
    stored_df = bars(
        spark,
        [
            bar(i * DAY, symbol, close=c)
            for symbol, series in closes.items()
            for i, c in enumerate(series)
        ],
    )
    assert values(
        compute_max_drawdowns(stored_df),
        "symbol",
        "peak_time",
        "trough_time",
        "drawdown",
    ) == [
        ("LATE", 4 * DAY, 7 * DAY, 0.9),
        ("RISING", 0, 0, 0.0),
        ("TWICE", 0, 3 * DAY, 0.5),
    ]


def test_correlation_is_independent_of_panel_size(spark, data_dir):
    correlations_df = correlate_returns(
        Tables(spark, data_dir).stored_bars, symbols_per_panel=4
    )
    assert_same_rows(correlations_df, run_sql(RETURN_CORRELATION_SQL, data_dir))


def test_correlation_is_null_for_constant_returns(spark):
    close_fns = {
        "DOUBLING": lambda i: 2.0**i,
        "UP": lambda i: 2.0 + i % 3,
        "down": lambda i: 1 / (2.0 + i % 3),
    }
    stored_df = bars(
        spark,
        [
            bar(i * MINUTE, symbol, close=close_fns[symbol](i))
            for symbol in close_fns
            for i in range(-15, 15)
        ],
    )
    assert values(
        correlate_returns(stored_df), "symbol_a", "symbol_b", "shared", "correlation"
    ) == [
        ("DOUBLING", "UP", 29, None),
        ("DOUBLING", "down", 29, None),
        ("UP", "down", 29, pytest.approx(-1)),
    ]


def test_breakout_trades_match_sequential_backtest(spark, monkeypatch):
    monkeypatch.setattr("barvault.operators.strategies._BLOCK", 4)
    closes = [100 + 10 * math.sin(n / 3) + n % 3 for n in range(150)]
    history = [
        bar(n * 500 * MINUTE, open=close + 0.5, close=close)
        for n, close in enumerate(closes)
    ]
    fills = []
    for n in range(5, len(closes) - 1):
        if (
            closes[n] < min(closes[n - 5 : n])
            if len(fills) % 2
            else closes[n] > max(closes[n - 5 : n])
        ):
            fills.append(history[n + 1])
    invalid_bars = [bar(1, close=None), bar(9001 * MINUTE, open=0.0, close=999.0)]
    trades = (
        compute_breakout_trades(bars(spark, history + invalid_bars), lookback=5)
        .orderBy("trade_no")
        .collect()
    )
    fill_times = [
        time
        for trade in trades
        for time in (trade.entry_time, trade.exit_time)
        if time is not None
    ]
    assert fill_times == [fill["open_time"] for fill in fills] and len(trades) > 4
    growth_factors = [
        sell["open"] / buy["open"] for buy, sell in zip(fills[::2], fills[1::2])
    ]
    assert trades[len(growth_factors) - 1].equity == pytest.approx(
        math.prod(growth_factors)
    )
