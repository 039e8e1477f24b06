"""Queries that run the batch jobs on a scratch vault and return their output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from barvault.functions.bars import sum_or_zero
from barvault.functions.intervals import BASE_INTERVAL, DERIVED_INTERVALS
from barvault.functions.times import DAY_MS
from barvault.operators.filters import filter_base_interval
from barvault.operators.ingest import page_counters
from barvault.plans import update
from barvault.plans.refresh import refresh_buckets
from barvault.plans.runs import get_latest_run
from barvault.queries import sql
from barvault.queries.common import NOW_MS, create_scratch_vault
from barvault.schema import BACKFILL, BAR_COLUMNS, BAR_KEY, PARTITION_KEY
from barvault.scratch import materialize
from barvault.settings import Settings
from barvault.sources.tables import Tables
from barvault.sources.vault import Vault

_IN_REPAIR_WINDOW = f"open_time BETWEEN {NOW_MS} - 3 * 86400000 AND {NOW_MS}"
_WITHIN_BACKFILL_LIMIT = (
    "row_number() OVER (PARTITION BY symbol ORDER BY open_time) <= 2000"
)


def _backfill_sql(
    feed: str, bars: str, now_ms: int = NOW_MS, state: str = "series_state"
) -> str:
    return f"""(
        SELECT {sql.BAR} FROM {feed} ANTI JOIN {bars} USING ({sql.KEY_COLUMNS})
        JOIN {sql.resume_points(bars, now_ms, state)} USING (symbol)
        WHERE open_time >= resume_ms QUALIFY {_WITHIN_BACKFILL_LIMIT})"""


def archive_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily update from raw pages (repair, backfill, refresh, save state) and return the archive."""
    tables = Tables(spark, data_dir)
    vault = create_scratch_vault(spark, tables.stored_bars, tables.series_state)
    update.update_from_pages(
        vault, tables.kline_pages, tables.tracked_symbols, Settings(now_ms=NOW_MS)
    )
    return vault.bars.read()


ARCHIVE_UPDATE_SQL = f"""
    WITH feed AS MATERIALIZED {sql.TRACKED_PAGE_BARS},
    repairs AS (SELECT {sql.BAR} FROM feed WHERE {_IN_REPAIR_WINDOW}),
    repaired AS {sql.upsert("stored_bars", "repairs")},
    applied AS MATERIALIZED (SELECT * FROM repairs UNION ALL {_backfill_sql("feed", "repaired")}),
    merged AS MATERIALIZED {sql.upsert("stored_bars", "applied")},
    refreshed AS {sql.refreshed_bars("merged", "applied")}
    SELECT * FROM {sql.upsert("merged", "refreshed")}"""


def incremental_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three consecutive updates on one vault, the last with no new pages; report per run and tracked symbol.

    Each run receives all pages that have landed so far and must identify the new ones from the vault alone.
    """
    tables = Tables(spark, data_dir)
    vault_path = create_scratch_vault(
        spark, tables.stored_bars, tables.series_state
    ).root.path
    pages = tables.kline_pages
    symbols = tables.tracked_symbols
    schedule = [
        (NOW_MS - DAY_MS, pages.filter(col("fetched_at_ms") < NOW_MS)),
        (NOW_MS, pages),
        (NOW_MS, pages),
    ]
    reports = []
    for run_no, (now_ms, landed_pages) in enumerate(schedule, 1):
        vault = Vault.at(spark, vault_path)
        previous_load_id = max(vault.pages.loads(), default=0)
        update.update_from_pages(vault, landed_pages, symbols, Settings(now_ms=now_ms))
        report = _summarize_last_run(vault, symbols, previous_load_id)
        reports.append(materialize(report.select(lit(run_no).alias("run_no"), "*")))
    return reduce(DataFrame.unionByName, reports)


def _summarize_last_run(
    vault: Vault, symbols: DataFrame, previous_load_id: int
) -> DataFrame:
    is_backfill = col("reason") == BACKFILL
    metric_dfs = [
        vault.pages.read(after=previous_load_id)
        .groupBy("symbol")
        .agg(*page_counters()),
        get_latest_run(vault)
        .chosen.groupBy("symbol")
        .agg(count_if(is_backfill).alias("backfilled")),
        filter_base_interval(vault.state.read()).select(
            "symbol", col("backfill_cursor_ms").alias("cursor_ms")
        ),
        vault.bars.read()
        .groupBy("symbol")
        .agg(count("*").alias("bars"), F.sum("number_of_trades").alias("trades")),
    ]
    report = reduce(
        lambda acc, df: acc.join(df, "symbol", "left"), metric_dfs, symbols.distinct()
    )
    return report.fillna(0, report.drop("symbol", "cursor_ms").columns)


def _daily_run_sql(n: int, now_ms: int, is_new: str, has_landed: str) -> str:
    """Build CTEs deriving ``bars_<n>``, ``state_<n>`` and ``report_<n>`` from ``bars_<n-1>`` and ``state_<n-1>``."""
    return f"""
    feed_{n} AS MATERIALIZED {sql.latest_deliveries(f"(SELECT * FROM klines WHERE {has_landed})")},
    repairs_{n} AS (SELECT {sql.BAR} FROM feed_{n} WHERE open_time BETWEEN {now_ms} - 3 * 86400000 AND {now_ms}),
    repaired_{n} AS MATERIALIZED {sql.upsert(f"bars_{n - 1}", f"repairs_{n}")},
    added_{n} AS MATERIALIZED {_backfill_sql(f"feed_{n}", f"repaired_{n}", now_ms, f"state_{n - 1}")},
    applied_{n} AS MATERIALIZED (SELECT * FROM repairs_{n} UNION ALL SELECT * FROM added_{n}),
    merged_{n} AS MATERIALIZED {sql.upsert(f"bars_{n - 1}", f"applied_{n}")},
    refreshed_{n} AS MATERIALIZED {sql.refreshed_bars(f"merged_{n}", f"applied_{n}")},
    bars_{n} AS MATERIALIZED {sql.upsert(f"merged_{n}", f"refreshed_{n}")},
    state_{n} AS MATERIALIZED (
        SELECT symbol, '1m' AS "interval", coalesce(newest + 1, s.backfill_cursor_ms) AS backfill_cursor_ms,
            least(s.first_open_time_ms, oldest) AS first_open_time_ms, coalesce(added, 0) AS backfilled
        FROM (SELECT DISTINCT symbol FROM tracked_symbols)
        LEFT JOIN (SELECT * FROM state_{n - 1} WHERE {sql.IS_BASE}) AS s USING (symbol)
        LEFT JOIN (SELECT symbol, max(open_time) AS newest, count(*) AS added FROM added_{n} GROUP BY ALL)
            USING (symbol)
        LEFT JOIN (SELECT symbol, min(open_time) AS oldest FROM applied_{n} GROUP BY ALL) USING (symbol)),
    report_{n} AS (
        SELECT {n} AS run_no, symbol, coalesce(used, 0) AS pages_used, coalesce(rejected, 0) AS pages_rejected,
            coalesce(received, 0)::BIGINT AS rows_received, backfilled, backfill_cursor_ms AS cursor_ms,
            coalesce(counted, 0) AS bars, coalesce(traded, 0)::BIGINT AS trades
        FROM state_{n} LEFT JOIN (
            SELECT symbol, count(*) AS used, count(*) FILTER (verdict NOT IN ('ok', 'empty')) AS rejected,
                sum(size) FILTER (verdict = 'ok') AS received
            FROM checked WHERE {is_new} GROUP BY ALL) USING (symbol)
        LEFT JOIN (SELECT symbol, count(*) AS counted, sum(number_of_trades) AS traded FROM bars_{n} GROUP BY ALL)
            USING (symbol))"""


INCREMENTAL_DAILY_RUNS_SQL = f"""
    WITH checked AS MATERIALIZED (
        SELECT batch_id, symbol, fetched_at_ms < {NOW_MS} AS is_early, verdict, len(klines) AS size
        FROM {sql.CHECKED_PAGES} WHERE {sql.IS_TRACKED}),
    klines AS MATERIALIZED (SELECT b.*, is_early FROM {sql.PAGE_BARS} AS b JOIN checked USING (batch_id)),
    bars_0 AS (SELECT * FROM stored_bars),
    state_0 AS (SELECT * FROM series_state),
    {_daily_run_sql(1, NOW_MS - DAY_MS, is_new="is_early", has_landed="is_early")},
    {_daily_run_sql(2, NOW_MS, is_new="NOT is_early", has_landed="true")},
    {_daily_run_sql(3, NOW_MS, is_new="false", has_landed="true")}
    SELECT * FROM report_1 UNION ALL SELECT * FROM report_2 UNION ALL SELECT * FROM report_3"""


def archive_update_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill run after it writes its base bars, resume it, and return per-partition statistics."""
    tables = Tables(spark, data_dir)
    settings = Settings(now_ms=NOW_MS, repair_lookback_days=None)
    interrupted_vault = create_scratch_vault(spark, tables.stored_bars)
    update.plan_update(
        interrupted_vault, tables.feed_bars, tables.tracked_symbols, settings
    ).write_base()

    resumed_vault = Vault.at(spark, interrupted_vault.root.path)
    update.update_from_feed(
        resumed_vault, tables.feed_bars, tables.tracked_symbols, settings
    )
    return (
        resumed_vault.bars.scan()
        .groupBy(*PARTITION_KEY)
        .agg(
            count("*").alias("bars"),
            F.sum("number_of_trades").alias("trades"),
            sum_or_zero("volume").alias("volume"),
            F.max("close_time").alias("last_close_time"),
        )
    )


ARCHIVE_UPDATE_RESTART_SQL = f"""
    WITH applied AS MATERIALIZED (
        SELECT {sql.BAR} FROM {sql.TRACKED_FEED_BARS} ANTI JOIN stored_bars USING ({sql.KEY_COLUMNS})
        WHERE open_time >= 0 QUALIFY {_WITHIN_BACKFILL_LIMIT}),
    merged AS MATERIALIZED {sql.upsert("stored_bars", "applied")},
    refreshed AS {sql.refreshed_bars("merged", "applied")}
    SELECT symbol, "interval", {sql.YEAR} AS year, count(*) AS bars, sum(number_of_trades)::BIGINT AS trades,
        coalesce(sum(volume), 0) AS volume, max(close_time) AS last_close_time
    FROM {sql.upsert("merged", "refreshed")} GROUP BY ALL"""


def archive_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new archive with base bars, derived bars and state from raw pages, and return its bars."""
    tables = Tables(spark, data_dir)
    vault = create_scratch_vault(spark)
    update.build_from_pages(
        vault, tables.kline_pages, tables.tracked_symbols, Settings(now_ms=NOW_MS)
    )
    return vault.bars.read()


ARCHIVE_BUILD_SQL = f"""
    WITH loaded AS MATERIALIZED (SELECT {sql.BAR} FROM {sql.TRACKED_PAGE_BARS})
    SELECT * FROM loaded UNION ALL {sql.derived_bars("loaded")}"""


def refresh_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered base bars, recompute only the affected buckets, and return all derived bars."""
    tables = Tables(spark, data_dir)
    archive = create_scratch_vault(spark, tables.stored_bars).bars
    delivered_bars = filter_base_interval(tables.feed_bars)
    archive.upsert(delivered_bars)
    refresh_buckets(archive, delivered_bars, DERIVED_INTERVALS)
    return archive.read(intervals=DERIVED_INTERVALS)


REFRESH_DERIVED_SQL = f"""
    WITH merged AS MATERIALIZED {sql.upsert("stored_bars", sql.latest_deliveries(sql.FEED_BASE))},
    refreshed AS {sql.refreshed_bars("merged", "feed_bars")}
    SELECT * FROM {sql.upsert("merged", "refreshed")} WHERE "interval" IN {sql.DERIVED}"""


def repair_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last three days of delivered bars for tracked symbols; return all base bars with their ``action``."""
    tables = Tables(spark, data_dir)
    vault = create_scratch_vault(spark, tables.stored_bars, tables.series_state)
    settings = Settings(
        now_ms=NOW_MS, repair_lookback_days=3, backfill_pages=0, derived_intervals=()
    )
    run = update.plan_update(vault, tables.feed_bars, tables.tracked_symbols, settings)
    run.finish()
    was_stored = col("was_stored")
    action = when(was_stored, "replaced").when(~was_stored, "added").otherwise("kept")
    return (
        vault.bars.read(intervals=[BASE_INTERVAL])
        .join(run.chosen.select(*BAR_KEY, was_stored), list(BAR_KEY), "left")
        .select(*BAR_COLUMNS, action.alias("action"))
    )


REPAIR_RECENT_SQL = f"""
    WITH repairs AS (SELECT * FROM {sql.TRACKED_FEED_BARS} WHERE {_IN_REPAIR_WINDOW})
    SELECT {sql.BAR}, 'kept' AS action FROM {sql.STORED_BASE} ANTI JOIN repairs USING ({sql.KEY_COLUMNS})
    UNION ALL SELECT {sql.BAR}, 'replaced' FROM repairs SEMI JOIN stored_bars USING ({sql.KEY_COLUMNS})
    UNION ALL SELECT {sql.BAR}, 'added' FROM repairs ANTI JOIN stored_bars USING ({sql.KEY_COLUMNS})"""


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two pages of each tracked symbol's oldest missing bars, advance its cursor, and return those bars."""
    tables = Tables(spark, data_dir)
    vault = create_scratch_vault(spark, tables.stored_bars, tables.series_state)
    settings = Settings(
        now_ms=NOW_MS, repair_lookback_days=None, backfill_pages=2, derived_intervals=()
    )
    run = update.plan_update(vault, tables.feed_bars, tables.tracked_symbols, settings)
    run.finish()
    return run.chosen.select(*BAR_COLUMNS)


BACKFILL_HISTORY_SQL = (
    f"SELECT * FROM {_backfill_sql(sql.TRACKED_FEED_BARS, 'stored_bars')}"
)


def backfill_until_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill until the tracked symbols have every delivered open time, and return one row per page fetched."""
    tables = Tables(spark, data_dir)
    vault = create_scratch_vault(spark, tables.stored_bars)
    settings = Settings(now_ms=NOW_MS, derived_intervals=())
    page_stats = update.backfill_all(
        vault, tables.feed_bars, tables.tracked_symbols, settings
    )
    return page_stats.withColumn("page", col("page").cast("int")).withColumnRenamed(
        "page", "round"
    )
