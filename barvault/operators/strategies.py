"""Backtests: a per-symbol breakout strategy and a turnover-weighted index of all symbols."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lead,
    lit,
    ln,
    max_by,
    sequence,
    when,
)

from barvault.functions.times import HOUR_MS, floor_div, floor_to
from barvault.operators.filters import filter_base_interval
from barvault.operators.ordered import Ordering, order_by_time
from barvault.scratch import checkpoint

# Block size, in bars or hours, for partitioning ordered computations.
_BLOCK = 4096


def compute_breakout_trades(bars: DataFrame, lookback: int = 20) -> DataFrame:
    """Compute long-only breakout trades: buy on a close above the previous ``lookback`` closes, sell on one below.

    Bars without a positive open and close are skipped, and time gaps are ignored. Orders fill at the next bar's
    open to avoid look-ahead bias. ``growth`` is exit price over entry price and ``equity`` is its cumulative product;
    both are null for an open trade.

    The position held after a signal depends only on that signal. A signal therefore triggers an order if and only if
    it differs from the previous one, and no state has to be carried through a symbol's history.
    """
    is_buy, price = col("is_buy"), col("price")
    ordering = Ordering(["symbol"], ["position"], floor_div("position", _BLOCK))
    signals = ordering.lag(
        checkpoint(_compute_breakout_signals(bars, lookback)), "was_holding", is_buy
    )
    orders = checkpoint(signals.filter(is_buy != coalesce("was_holding", lit(False))))
    trades = checkpoint(
        ordering.running_sum(orders, "trade_no", is_buy.cast("long"))
        .groupBy("symbol", "trade_no")
        .agg(
            F.max(when(is_buy, col("time"))).alias("entry_time"),
            F.max(when(is_buy, price)).alias("entry_price"),
            F.max(when(~is_buy, col("time"))).alias("exit_time"),
            F.max(when(~is_buy, price)).alias("exit_price"),
        )
        .withColumn("growth", col("exit_price") / col("entry_price"))
    )
    return _with_cumulative_product(
        trades,
        Ordering(["symbol"], ["trade_no"], floor_div("trade_no", _BLOCK)),
        "equity",
    )


def _compute_breakout_signals(bars: DataFrame, lookback: int) -> DataFrame:
    """Return each signal with its ``position`` in the symbol's bars and its fill ``time`` and ``price``."""
    close = col("close")
    position = col("position")
    priced_bars = (
        filter_base_interval(bars)
        .filter((col("open") > 0) & (close > 0))
        .select("symbol", "open_time", "open", close)
    )
    # Replicate each bar into every block that needs it for a lookback or lead.
    blocks = sequence(
        floor_div(position - 1, _BLOCK), floor_div(position + lookback, _BLOCK)
    )
    window = Window.partitionBy("block", "symbol").orderBy(position)
    lookback_window = window.rowsBetween(-lookback, -1)
    is_buy = when(close > F.max(close).over(lookback_window), True).when(
        close < F.min(close).over(lookback_window), False
    )
    return (
        order_by_time(["symbol"])
        .number(priced_bars, "position")
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "is_buy": is_buy,
                "time": lead("open_time").over(window),
                "price": lead("open").over(window),
            }
        )
        .filter((col("block") == floor_div(position, _BLOCK)) & (position > lookback))
        .select("symbol", position, "is_buy", "time", "price")
        .dropna()
    )


def compute_turnover_index(bars: DataFrame, start_level: float = 100.0) -> DataFrame:
    """Compute an hourly index of all symbols, each weighted by its turnover in the previous hour.

    A symbol is a constituent if it has a positive close in both the current and previous hour, and traded in the latter.
    ``growth`` is the weighted mean of constituent price ratios; ``level`` compounds it over all hours with a constituent.
    """
    quote_volume = col("quote_asset_volume")
    price = col("price")
    prev_price = col("earlier_price")
    hourly = checkpoint(
        filter_base_interval(bars)
        .filter(col("close") > 0)
        .groupBy(floor_to("open_time", HOUR_MS).alias("hour_start"), "symbol")
        .agg(
            max_by("close", "open_time").alias("price"),
            F.sum(when(quote_volume > 0, quote_volume)).alias("turnover"),
        )
    )
    prev_hourly = hourly.filter(col("turnover") > 0).select(
        (col("hour_start") + HOUR_MS).alias("hour_start"),
        "symbol",
        price.alias("earlier_price"),
        "turnover",
    )
    hourly_growth = checkpoint(
        hourly.drop("turnover")
        .join(prev_hourly, ["hour_start", "symbol"])
        .groupBy("hour_start")
        .agg(
            count("*").alias("members"),
            count_if(price > prev_price).alias("risers"),
            count_if(price < prev_price).alias("fallers"),
            (F.sum(col("turnover") * (price / prev_price)) / F.sum("turnover")).alias(
                "growth"
            ),
        )
    )
    compounded = _with_cumulative_product(
        hourly_growth,
        Ordering([], ["hour_start"], floor_div("hour_start", _BLOCK * HOUR_MS)),
        "level",
    )
    return compounded.withColumn("level", col("level") * start_level)


def _with_cumulative_product(
    df: DataFrame, ordering: Ordering, output_col: str
) -> DataFrame:
    """Add the cumulative product of ``growth``, summing logs so blocks can be combined. Null where ``growth`` is null."""
    log_sums = ordering.running_sum(df, output_col, ln("growth"))
    return log_sums.withColumn(
        output_col, when(col("growth").isNotNull(), exp(output_col))
    )
