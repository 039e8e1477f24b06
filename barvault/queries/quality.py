"""Data quality queries that detect invalid or anomalous bars."""

from pyspark.sql import DataFrame, SparkSession

from barvault.operators import quality
from barvault.plans.audits import quarantine_invalid_bars
from barvault.queries import sql
from barvault.queries.common import output
from barvault.schema import PRICE_COLUMNS, VOLUME_COLUMNS
from barvault.sources.tables import Tables


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine base bars that fail OHLCV validation and return one row per bar and violated rule."""
    return quarantine_invalid_bars(
        Tables(spark, data_dir).stored_bars, output(spark, "quarantine")
    )


BAR_QUALITY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT symbol, open_time, '{rule}' AS rule FROM {sql.STORED_BASE} WHERE {violation_condition}"
    for rule, violation_condition in {
        "missing_measure": " OR ".join(
            f"{name} IS NULL" for name in sql.MEASURE_COLUMNS
        ),
        "nonpositive_price": " OR ".join(f"{name} <= 0" for name in PRICE_COLUMNS),
        "price_order": "high < open OR high < close OR high < low OR low > open OR low > close",
        "negative_volume": " OR ".join(f"{name} < 0" for name in VOLUME_COLUMNS),
        "taker_exceeds_total": (
            "taker_buy_base_asset_volume > volume OR taker_buy_quote_asset_volume > quote_asset_volume"
        ),
        "volume_without_trades": "volume > 0 AND number_of_trades <= 0",
        "off_grid": f"open_time <> {sql.floor_to('open_time', 60000)}",
        "bad_close_time": "close_time <> open_time + 59999",
    }.items()
)


def derived_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find derived bars that are missing, stale or orphaned (no underlying base bars)."""
    return quality.audit_derived(Tables(spark, data_dir).stored_bars)


_MATCH_CONDITIONS = [
    *[
        f"s.{name} = e.{name}"
        for name in (*PRICE_COLUMNS, "close_time", "number_of_trades")
    ],
    *[
        f"abs(s.{name} - e.{name}) <= 1e-6 * greatest(abs(s.{name}), abs(e.{name}))"
        for name in VOLUME_COLUMNS
    ],
]

DERIVED_AUDIT_SQL = f"""
    SELECT {sql.KEY_COLUMNS},
        CASE WHEN s.close_time IS NULL THEN 'missing' WHEN e.close_time IS NULL THEN 'orphan'
            ELSE 'stale' END AS status,
        s.number_of_trades AS stored_trades, e.number_of_trades AS expected_trades
    FROM {sql.derived_bars("stored_bars")} AS e
    FULL JOIN (SELECT * FROM stored_bars WHERE "interval" IN {sql.DERIVED}) AS s USING ({sql.KEY_COLUMNS})
    WHERE ({" AND ".join(_MATCH_CONDITIONS)}) IS NOT TRUE"""


def partial_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find derived buckets that have missing minutes or are dropped because of a missing price."""
    return quality.find_incomplete_buckets(Tables(spark, data_dir).stored_bars)


PARTIAL_BUCKETS_SQL = f"""
    SELECT symbol, target AS "interval", bucket AS open_time,
        (epoch_ms(epoch_ms(bucket) + length::INTERVAL) - bucket) // 60000 AS minutes_expected,
        count(DISTINCT {sql.floor_to("b.open_time", 60000)}) AS minutes_present,
        0 IN (count(open), count(high), count(low), count(close)) AS dropped
    FROM {sql.assign_buckets("stored_bars")} AS b JOIN (VALUES
        ('5m', '5 minutes'), ('10m', '10 minutes'), ('30m', '30 minutes'), ('1h', '1 hour'), ('1d', '1 day'),
        ('1w', '7 days'), ('1mo', '1 month'), ('1yr', '1 year')) AS lengths(target, length) USING (target)
    GROUP BY symbol, target, bucket, length HAVING dropped OR minutes_present < minutes_expected"""


def idle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bars with no trades, such as during a trading halt."""
    return quality.find_idle_runs(Tables(spark, data_dir).stored_bars)


IDLE_RUNS_SQL = f"""
    SELECT symbol, min(open_time) AS run_start, max(open_time) AS run_end, count(*) AS bars
    FROM (
        SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY symbol ORDER BY open_time) AS breaks_so_far
        FROM (
            SELECT *, number_of_trades <> 0
                OR open_time - lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time) > 60000 AS breaks
            FROM {sql.STORED_BASE}))
    WHERE number_of_trades = 0 GROUP BY symbol, breaks_so_far HAVING bars >= 5"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close prices that deviate by more than 5% from the median close of neighbouring bars."""
    return quality.find_close_spikes(Tables(spark, data_dir).stored_bars)


PRICE_SPIKES_SQL = f"""
    SELECT symbol, open_time, close, median(close) OVER around AS median_close, count(*) OVER around AS neighbours
    FROM {sql.STORED_BASE} WHERE close > 0
    WINDOW around AS (
        PARTITION BY symbol ORDER BY open_time RANGE BETWEEN 300000 PRECEDING AND 300000 FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY neighbours >= 4 AND (close > 1.05 * median_close OR close < 0.95 * median_close)"""
