"""Queries that replay a table through a streaming job, restart the job midway, and return its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barvault.queries import sql
from barvault.queries.common import NOW_MS, output, create_scratch_vault
from barvault.schema import BAR_COLUMNS
from barvault.sources.tables import Tables
from barvault.streaming.bars import DailyBars, GapMonitor, LatestBars
from barvault.streaming.pages import PageLogger, VaultUpdater
from barvault.streaming.progress import RunProgress
from barvault.streaming.replay import replay


def stream_archive_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars from a stream of raw pages into an archive and return its contents.

    Updates propagate to every derived interval, regardless of how late the bars arrive.
    """
    tables = Tables(spark, data_dir)
    vault = create_scratch_vault(spark, tables.stored_bars)
    replay(
        VaultUpdater(vault, tables.tracked_symbols, clock=lambda: NOW_MS),
        tables.kline_pages,
    )
    return vault.bars.read()


STREAM_ARCHIVE_UPDATE_SQL = f"""
    WITH applied AS MATERIALIZED {sql.TRACKED_PAGE_BARS},
    merged AS MATERIALIZED {sql.upsert("stored_bars", "applied")}
    SELECT * FROM merged ANTI JOIN {sql.affected_bucket_keys("applied")} USING ({sql.KEY_COLUMNS})
    UNION ALL {sql.refreshed_bars("merged", "applied")}"""


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log bars from incoming pages, quarantine invalid pages, and return totals per series."""
    job = PageLogger(output(spark, "page_log"))
    replay(job, Tables(spark, data_dir).kline_pages)
    return job.totals()


STREAM_PAGE_INGEST_SQL = f"""
    SELECT symbol, "interval", coalesce(logged, 0) AS bars, coalesce(rejected, 0) AS pages_rejected,
        coalesce(traded, 0)::BIGINT AS trades, oldest_open_time, newest_open_time
    FROM (
        SELECT symbol, "interval", count(*) AS logged, sum(number_of_trades) AS traded,
            min(open_time) AS oldest_open_time, max(open_time) AS newest_open_time
        FROM {sql.PAGE_BARS} GROUP BY ALL)
    FULL JOIN (
        SELECT symbol, "interval", count(*) AS rejected FROM {sql.CHECKED_PAGES}
        WHERE verdict NOT IN ('ok', 'empty') GROUP BY ALL) USING (symbol, "interval")"""


def stream_rollup_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily bars from a stream of minute bars, handling corrections and arbitrarily late data."""
    job = DailyBars(output(spark, "daily"))
    replay(job, Tables(spark, data_dir).feed_bars)
    return job.bars()


STREAM_ROLLUP_1D_SQL = (
    f"SELECT * FROM {sql.derived_bars(sql.latest_deliveries('feed_bars'), ('1d',))}"
)


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest bar and its lag for each series, even when historical bars arrive out of order."""
    job = LatestBars(output(spark, "latest"))
    replay(job, Tables(spark, data_dir).feed_bars)
    return job.bars().select(
        *BAR_COLUMNS, "batch_id", (NOW_MS - col("open_time")).alias("lag_ms")
    )


STREAM_LATEST_BAR_SQL = f"""
    SELECT {sql.BAR}, batch_id, {NOW_MS} - open_time AS lag_ms FROM feed_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time DESC, batch_id DESC, pos DESC) = 1"""


def stream_gap_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the remaining gaps in the stored base series as incoming bars fill, shrink or split them."""
    tables = Tables(spark, data_dir)
    job = GapMonitor(output(spark, "gaps"))
    job.add(tables.stored_bars)
    replay(job, tables.feed_bars)
    return job.holes()


STREAM_GAP_MONITOR_SQL = f"""
    SELECT *, (gap_end - gap_start + 59999) // 60000 AS missing_bars FROM {sql.minute_gaps(sql.ALL_KEYS)}"""


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and bar streams to count requests and received rows per run and reason."""
    tables = Tables(spark, data_dir)
    job = RunProgress(output(spark, "progress"))
    replay(job, tables.feed_batches, tables.feed_bars)
    return job.totals()


STREAM_RUN_PROGRESS_SQL = """
    SELECT run_id, reason, count(DISTINCT batch_id) AS requests, count(*) FILTER (pos IS NULL) AS empty_requests,
        count(pos) AS rows_received, count(*) FILTER (open_time < start_ms OR open_time > end_ms) AS rows_out_of_range
    FROM feed_batches LEFT JOIN (SELECT DISTINCT batch_id, pos, open_time FROM feed_bars) USING (batch_id)
    GROUP BY ALL"""
