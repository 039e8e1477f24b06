"""Queries that filter, sort and look up stored bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from barvault.functions.intervals import interval_width_ms
from barvault.operators import filters, ranges
from barvault.queries import sql
from barvault.schema import BAR_KEY, SERIES_KEY
from barvault.sources.tables import Tables

# From 2023-01-01 00:00 to 2025-01-01 00:00 UTC, inclusive.
EXTRACT_START_MS = 1_672_531_200_000
EXTRACT_END_MS = 1_735_689_600_000

_BAR_IS_IN_RANGE = """r.symbol = b.symbol AND r."interval" = b."interval"
    AND open_time BETWEEN start_ms AND coalesce(end_ms, 9223372036854775807)"""


def symbol_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base bars for tracked symbols."""
    tables = Tables(spark, data_dir)
    return filters.filter_tracked_symbols(tables.stored_bars, tables.tracked_symbols)


SYMBOL_FILTER_SQL = f"SELECT * FROM stored_bars WHERE {sql.IS_TRACKED}"


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter tracked symbols' base bars to the extract time range and add timestamp and year columns."""
    bars = filters.filter_time_range(
        symbol_filter(spark, data_dir), EXTRACT_START_MS, EXTRACT_END_MS
    )
    return filters.with_year(filters.with_timestamps(bars))


TIME_RANGE_FILTER_SQL = f"""
    SELECT *, epoch_ms(open_time) AS open_ts, epoch_ms(close_time) AS close_ts, {sql.YEAR} AS year
    FROM stored_bars WHERE {sql.IS_TRACKED} AND open_time BETWEEN {EXTRACT_START_MS} AND {EXTRACT_END_MS}"""


def epoch_ms_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert open and close times to timestamps and back to epoch milliseconds, returning both forms."""
    bars = filters.with_timestamps(Tables(spark, data_dir).stored_bars)
    epoch_ms_columns = [
        unix_millis(f"{prefix}_ts").alias(f"{prefix}_time")
        for prefix in ("open", "close")
    ]
    return bars.select(*SERIES_KEY, "open_ts", "close_ts", *epoch_ms_columns)


EPOCH_MS_CONVERT_SQL = """
    SELECT symbol, "interval", epoch_ms(open_time) AS open_ts, epoch_ms(close_time) AS close_ts, open_time, close_time
    FROM stored_bars"""


def utc_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's key and UTC partition year."""
    return filters.with_year(Tables(spark, data_dir).stored_bars.select(*BAR_KEY))


UTC_YEAR_SQL = f"SELECT {sql.KEY_COLUMNS}, {sql.YEAR} AS year FROM stored_bars"


def interval_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored series with its interval width in milliseconds, or null if it has no fixed width."""
    return (
        Tables(spark, data_dir)
        .stored_bars.select(*SERIES_KEY)
        .distinct()
        .withColumn("width_ms", interval_width_ms())
    )


INTERVAL_WIDTH_SQL = f"""
    SELECT DISTINCT symbol, "interval", step AS width_ms FROM stored_bars LEFT JOIN {sql.INTERVAL_WIDTHS} USING ("interval")"""


def touched_year_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored base bars from the years affected by repairs and their adjacent years."""
    tables = Tables(spark, data_dir)
    return filters.filter_near_repaired_years(
        tables.stored_bars, tables.feed_bars, tables.feed_batches
    )


TOUCHED_YEAR_BARS_SQL = f"""
    SELECT b.* FROM {sql.STORED_BASE} AS b SEMI JOIN (
        SELECT DISTINCT symbol, {sql.YEAR} AS year FROM {sql.FEED_BASE}
        WHERE batch_id IN (SELECT batch_id FROM feed_batches WHERE reason = 'repair')) AS t
    ON t.symbol = b.symbol AND abs(t.year - {sql.YEAR}) <= 1"""


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's row number and page number within its series, ordered by open time."""
    return ranges.number_bars(Tables(spark, data_dir).stored_bars.select(*BAR_KEY))


TIME_ORDER_SQL = f"""
    SELECT *, ("position" + 999) // 1000 AS page FROM (
        SELECT {sql.KEY_COLUMNS}, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS "position"
        FROM stored_bars)"""


def range_page_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of bars in each requested range."""
    tables = Tables(spark, data_dir)
    return ranges.get_first_pages(tables.fetch_ranges, tables.stored_bars)


RANGE_PAGE_READ_SQL = f"""
    SELECT range_id, row_number() OVER (PARTITION BY range_id ORDER BY open_time) - 1 AS pos, b.*
    FROM fetch_ranges AS r JOIN stored_bars AS b ON {_BAR_IS_IN_RANGE} QUALIFY pos < 1000"""


def range_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each requested range into a single OHLCV bar."""
    tables = Tables(spark, data_dir)
    return ranges.summarise_ranges(tables.fetch_ranges, tables.stored_bars)


RANGE_ROLLUP_SQL = f"""
    SELECT range_id, count(open_time) AS bars, arg_min(b.open, open_time) FILTER (b.open IS NOT NULL) AS open,
        max(high) AS high, min(low) AS low, arg_max(b.close, open_time) FILTER (b.close IS NOT NULL) AS close,
        coalesce(sum(volume), 0) AS volume, coalesce(sum(number_of_trades), 0)::BIGINT AS number_of_trades
    FROM fetch_ranges AS r LEFT JOIN stored_bars AS b ON {_BAR_IS_IN_RANGE} GROUP BY range_id"""


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the symbol's latest close price before the start of each requested range (as-of join)."""
    tables = Tables(spark, data_dir)
    requests = tables.fetch_ranges.select("range_id", "symbol", "start_ms")
    return ranges.with_last_close(
        requests, tables.stored_bars, instant="start_ms"
    ).drop("start_ms")


PRICE_AS_OF_SQL = f"""
    SELECT range_id, r.symbol, open_time, close, start_ms - close_time AS age_ms
    FROM fetch_ranges AS r LEFT JOIN {sql.STORED_BASE} AS b
        ON r.symbol = b.symbol AND close_time < start_ms AND close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY range_id ORDER BY close_time DESC, open_time DESC) = 1"""


def merge_fetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or adjacent requested ranges within each series."""
    return ranges.merge_ranges(Tables(spark, data_dir).fetch_ranges)


MERGE_FETCH_RANGES_SQL = """
    WITH valid AS (SELECT * FROM fetch_ranges WHERE end_ms IS NULL OR end_ms >= start_ms),
    starts AS (
        SELECT DISTINCT symbol, "interval", start_ms AS group_start FROM valid AS r WHERE NOT EXISTS (
            SELECT 1 FROM valid AS e WHERE e.symbol = r.symbol AND e."interval" = r."interval"
                AND e.start_ms < r.start_ms AND (e.end_ms IS NULL OR e.end_ms::HUGEINT + 1 >= r.start_ms)))
    SELECT r.symbol, r."interval", group_start AS start_ms,
        CASE WHEN count(end_ms) = count(*) THEN max(end_ms) END AS end_ms,
        count(*) AS ranges, bool_or(reason = 'repair') AS has_repair
    FROM (
        SELECT *, (SELECT max(group_start) FROM starts AS s
            WHERE s.symbol = v.symbol AND s."interval" = v."interval" AND group_start <= v.start_ms) AS group_start
        FROM valid AS v) AS r
    GROUP BY r.symbol, r."interval", group_start"""
