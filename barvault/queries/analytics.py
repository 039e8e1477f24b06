"""Queries that compute market metrics from the stored base bars."""

from pyspark.sql import DataFrame, SparkSession

from barvault.operators import averages, indicators, strategies
from barvault.operators.correlation import correlate_returns
from barvault.queries import sql
from barvault.sources.tables import Tables


def daily_trading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily VWAP, taker buy share and realised volatility for each symbol."""
    return indicators.compute_daily_stats(Tables(spark, data_dir).stored_bars)


DAILY_TRADING_STATS_SQL = f"""
    SELECT symbol, {sql.bucket("1d")} AS day_start, count(*) AS bars,
        sum(quote_asset_volume) FILTER (volume > 0)
            / sum(volume) FILTER (volume > 0 AND quote_asset_volume IS NOT NULL) AS vwap,
        sum(taker_buy_base_asset_volume) FILTER (volume > 0)
            / sum(volume) FILTER (volume > 0 AND taker_buy_base_asset_volume IS NOT NULL) AS taker_share,
        count(log_return) AS "returns", sqrt(sum(log_return * log_return)) AS volatility
    FROM {sql.WITH_RETURNS} GROUP BY ALL"""


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close, high, low and total volume over a trailing one-hour window for each base bar."""
    return averages.compute_rolling_stats(Tables(spark, data_dir).stored_bars)


MOVING_AVERAGES_SQL = f"""
    SELECT symbol, open_time, count(*) OVER past AS bars, avg(close) OVER past AS mean_close,
        max(high) OVER past AS max_high, min(low) OVER past AS min_low, coalesce(sum(volume) OVER past, 0) AS volume
    FROM {sql.STORED_BASE}
    WINDOW past AS (PARTITION BY symbol ORDER BY open_time RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW)"""


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of the close over each symbol's full history."""
    return averages.compute_emas(Tables(spark, data_dir).stored_bars, spans=(12, 26))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown for each symbol."""
    return indicators.compute_max_drawdowns(Tables(spark, data_dir).stored_bars)


MAX_DRAWDOWN_SQL = f"""
    SELECT symbol, min(open_time) OVER (PARTITION BY symbol, peak_close) AS peak_time, peak_close,
        open_time AS trough_time, close AS trough_close, 1 - close / peak_close AS drawdown
    FROM (
        SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY open_time) AS peak_close
        FROM {sql.STORED_BASE} WHERE close > 0)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, open_time) = 1"""


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of one-minute returns for each pair of symbols over their common open times."""
    return correlate_returns(Tables(spark, data_dir).stored_bars)


RETURN_CORRELATION_SQL = f"""
    WITH moves AS (SELECT symbol, open_time, log_return AS r FROM {sql.WITH_RETURNS} WHERE log_return IS NOT NULL)
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared,
        CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
    FROM moves AS a JOIN moves AS b ON a.open_time = b.open_time AND a.symbol < b.symbol
    GROUP BY a.symbol, b.symbol HAVING shared >= 20"""


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying above and selling below the previous 20 closes; return each symbol's full trade history."""
    return strategies.compute_breakout_trades(
        Tables(spark, data_dir).stored_bars, lookback=20
    )


BREAKOUT_BACKTEST_SQL = f"""
    WITH signals AS (
        SELECT symbol, lead(open_time) OVER bars AS fill_time, lead(open) OVER bars AS fill_price,
            CASE WHEN close > max(close) OVER past THEN 'buy' WHEN close < min(close) OVER past THEN 'sell' END AS side
        FROM {sql.STORED_BASE} WHERE open > 0 AND close > 0
        WINDOW bars AS (PARTITION BY symbol ORDER BY open_time),
            past AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER past = 20 AND side IS NOT NULL AND fill_time IS NOT NULL),
    orders AS (
        SELECT * FROM signals QUALIFY side <> lag(side, 1, 'sell') OVER (PARTITION BY symbol ORDER BY fill_time)),
    trades AS (
        SELECT symbol, fill_time AS entry_time, fill_price AS entry_price,
            lead(fill_time) OVER fills AS exit_time, lead(fill_price) OVER fills AS exit_price
        FROM orders WINDOW fills AS (PARTITION BY symbol ORDER BY fill_time) QUALIFY side = 'buy')
    SELECT symbol, row_number() OVER so_far AS trade_no, entry_time, entry_price, exit_time, exit_price,
        exit_price / entry_price AS growth,
        CASE WHEN exit_time IS NOT NULL THEN product(exit_price / entry_price) OVER so_far END AS equity
    FROM trades WINDOW so_far AS (PARTITION BY symbol ORDER BY entry_time)"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly turnover-weighted index of all symbols, with counts of advancers and decliners."""
    return strategies.compute_turnover_index(Tables(spark, data_dir).stored_bars)


MARKET_INDEX_SQL = f"""
    WITH hours AS (
        SELECT symbol, {sql.bucket("1h")} AS hour_start, arg_max(close, open_time) AS price,
            sum(quote_asset_volume) FILTER (quote_asset_volume > 0) AS turnover
        FROM {sql.STORED_BASE} WHERE close > 0 GROUP BY ALL)
    SELECT *, 100 * product(growth) OVER (ORDER BY hour_start) AS level FROM (
        SELECT h.hour_start, count(*) AS members, count(*) FILTER (h.price > e.price) AS risers,
            count(*) FILTER (h.price < e.price) AS fallers,
            sum(e.turnover * (h.price / e.price)) / sum(e.turnover) AS growth
        FROM hours AS h JOIN hours AS e ON e.symbol = h.symbol AND e.hour_start = h.hour_start - 3600000
        WHERE e.turnover > 0 GROUP BY ALL)"""
