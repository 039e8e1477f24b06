"""Queries for gaps and data completeness in the archive."""

from pyspark.sql import DataFrame, SparkSession

from barvault.operators import gaps
from barvault.operators.fetching import plan_next_requests
from barvault.operators.filters import filter_tracked_symbols
from barvault.operators.paging import plan_page_requests
from barvault.plans.audits import report_skipped
from barvault.queries import sql
from barvault.queries.common import NOW_MS, output
from barvault.schema import SERIES_KEY
from barvault.settings import Settings
from barvault.sources.tables import Tables

_MINUTE = sql.floor_to("open_time", 60000)


def gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all gaps in each fixed-width series. Intervals without a fixed width are reported and skipped."""
    bars = Tables(spark, data_dir).stored_bars
    skipped_intervals = gaps.filter_without_step(bars).groupBy("interval").count()
    report_skipped(
        skipped_intervals,
        output(spark, "skipped"),
        "interval labels without a fixed width",
    )
    return gaps.find_gaps(bars)


GAP_RANGES_SQL = f"""
    SELECT symbol, "interval", gap_start, gap_end, (gap_end - gap_start + step - 1) // step AS missing_bars
    FROM (
        SELECT symbol, "interval", step, open_time + step AS gap_start,
            lead(open_time) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS gap_end
        FROM stored_bars JOIN {sql.INTERVAL_WIDTHS} USING ("interval"))
    WHERE gap_end > gap_start"""


def first_gap_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first missing open time in each fetch range. Ranges without a fixed width are reported and skipped."""
    tables = Tables(spark, data_dir)
    ranges = tables.fetch_ranges
    report_skipped(
        gaps.filter_without_step(ranges),
        output(spark, "skipped"),
        "ranges without a fixed width",
    )
    return gaps.find_first_gaps(
        ranges.drop("reason"), tables.stored_bars, NOW_MS
    ).select("range_id", *SERIES_KEY, "gap_start")


FIRST_GAP_START_SQL = f"""
    WITH asked AS (
        SELECT range_id AS id, symbol, "interval", step, start_ms, coalesce(end_ms, {NOW_MS}) AS end_ms
        FROM fetch_ranges JOIN {sql.INTERVAL_WIDTHS} USING ("interval"))
    SELECT id AS range_id, symbol, "interval", gap_start
    FROM asked JOIN {sql.first_gaps("asked", "stored_bars")} USING (id)"""


def unfillable_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that also exist in the source, so backfill can stop requesting them."""
    tables = Tables(spark, data_dir)
    return gaps.find_confirmed_gaps(tables.stored_bars, tables.feed_bars)


UNFILLABLE_GAPS_SQL = f"""
    SELECT h.symbol, gap_start, gap_end, count(DISTINCT a.batch_id) AS batches, max(a.batch_id) AS last_batch_id
    FROM {sql.minute_gaps(sql.ALL_KEYS)} AS h
    JOIN {sql.FEED_BASE} AS a ON a.symbol = h.symbol AND a.open_time = gap_start - 60000
    JOIN {sql.FEED_BASE} AS b ON b.symbol = h.symbol AND b.open_time = gap_end AND b.batch_id = a.batch_id
    GROUP BY ALL"""


def market_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no base bars for any symbol, which suggest a source outage."""
    return gaps.find_outages(Tables(spark, data_dir).stored_bars)


MARKET_OUTAGES_SQL = f"""
    SELECT start + 60000 AS outage_start, lead(start) OVER in_order AS outage_end,
        (outage_end - outage_start) // 60000 AS minutes,
        symbols AS symbols_before, lead(symbols) OVER in_order AS symbols_after
    FROM (SELECT {_MINUTE} AS start, count(DISTINCT symbol) AS symbols FROM {sql.STORED_BASE} GROUP BY ALL)
    WINDOW in_order AS (ORDER BY start) QUALIFY outage_end > outage_start"""


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute base bar completeness per symbol and month, and count the missing minutes the feed can fill."""
    tables = Tables(spark, data_dir)
    return gaps.compute_monthly_completeness(tables.stored_bars, tables.feed_bars)


MONTHLY_COMPLETENESS_SQL = f"""
    WITH kept AS (SELECT DISTINCT symbol, {_MINUTE} AS start FROM {sql.STORED_BASE}),
    fed AS (SELECT symbol, {_MINUTE} AS start FROM {sql.FEED_BASE} EXCEPT SELECT * FROM kept),
    months AS (
        SELECT symbol, epoch_ms(month) AS month_start, greatest(month_start, earliest) AS since,
            least(epoch_ms(month + INTERVAL 1 MONTH) - 60000, latest) AS through
        FROM (
            SELECT *, unnest(generate_series(
                date_trunc('month', epoch_ms(earliest))::TIMESTAMP, epoch_ms(latest), INTERVAL 1 MONTH)) AS month
            FROM (SELECT symbol, min(start) AS earliest, max(start) AS latest FROM kept GROUP BY symbol)))
    SELECT *, minutes_stored / minutes_expected AS completeness FROM (
        SELECT symbol, month_start, (through - since) // 60000 + 1 AS minutes_expected,
            (SELECT count(*) FROM kept WHERE symbol = m.symbol AND start BETWEEN since AND through) AS minutes_stored,
            (SELECT count(*) FROM fed WHERE symbol = m.symbol AND start BETWEEN since AND through) AS minutes_fillable
        FROM months AS m)"""


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a regular one-minute series, forward-filling gaps of up to an hour with flat bars."""
    return gaps.fill_short_gaps(Tables(spark, data_dir).stored_bars)


GAP_FILLED_BARS_SQL = f"""
    WITH bars AS (
        SELECT *, lead(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS next_time
        FROM {sql.STORED_BASE} WHERE open_time = {_MINUTE} AND close IS NOT NULL)
    SELECT symbol, open_time, open, high, low, close, volume, false AS filled FROM bars
    UNION ALL
    SELECT symbol, unnest(range(open_time + 60000, next_time, 60000)), close, close, close, close, 0, true
    FROM bars WHERE next_time - open_time <= 61 * 60000"""


def gap_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the minimum number of page-sized requests that cover all missing minutes for tracked symbols."""
    tables = Tables(spark, data_dir)
    return plan_page_requests(
        filter_tracked_symbols(tables.stored_bars, tables.tracked_symbols), NOW_MS
    )


def next_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next run's fetch requests: the full repair window, plus backfill up to the per-run limit."""
    tables = Tables(spark, data_dir)
    settings = Settings(now_ms=NOW_MS)
    return plan_next_requests(
        tables.tracked_symbols,
        tables.series_state,
        tables.stored_bars,
        tables.feed_bars,
        settings,
    )
