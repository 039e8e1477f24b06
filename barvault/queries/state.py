"""Queries that read, update and audit the persisted state of each series."""

from pyspark.sql import DataFrame, SparkSession

from barvault.operators import coverage
from barvault.plans.audits import reconcile_state
from barvault.queries import sql
from barvault.queries.common import NOW_MS, create_scratch_vault
from barvault.sources.tables import Tables


def coverage_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's time coverage into the persisted state and return the updated state."""
    tables = Tables(spark, data_dir)
    state = create_scratch_vault(spark, state=tables.series_state).state
    state.replace(coverage.merge_coverage(state.read(), tables.feed_bars, NOW_MS))
    return state.read()


COVERAGE_MERGE_SQL = f"SELECT * FROM {sql.merged_state(NOW_MS)}"


def progress_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' backfill cursor and repair watermark from the request log, and return them."""
    tables = Tables(spark, data_dir)
    state = create_scratch_vault(spark, state=tables.series_state).state
    watermarks = coverage.infer_watermarks(tables.feed_batches, tables.feed_bars)
    state.replace(coverage.upsert_state(state.read(), watermarks))
    return state.read().select(*watermarks.columns)


PROGRESS_MARKS_SQL = """
    SELECT symbol, "interval", coalesce(moved, s.backfill_cursor_ms) AS backfill_cursor_ms,
        coalesce(repaired, s.last_repaired_through_ms) AS last_repaired_through_ms
    FROM series_state AS s FULL JOIN (
        SELECT r.symbol, r."interval",
            first(open_time + 1 ORDER BY batch_id DESC, open_time DESC)
                FILTER (reason = 'backfill' AND open_time IS NOT NULL) AS moved,
            first(fetched_at_ms ORDER BY batch_id DESC) FILTER (reason = 'repair') AS repaired
        FROM feed_batches AS r LEFT JOIN feed_bars USING (batch_id) GROUP BY ALL) USING (symbol, "interval")"""


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tracked symbol's backfill resume point from its cursor and the first gap in the archive."""
    tables = Tables(spark, data_dir)
    return coverage.find_resume_points(
        tables.tracked_symbols, tables.series_state, tables.stored_bars, NOW_MS
    )


RESUME_POINT_SQL = f"SELECT * FROM {sql.resume_points('stored_bars', NOW_MS)}"


def coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile persisted coverage with the archive (e.g. after a crash) and save the actual time bounds."""
    tables = Tables(spark, data_dir)
    return reconcile_state(
        create_scratch_vault(spark, state=tables.series_state).state, tables.stored_bars
    )


COVERAGE_AUDIT_SQL = f"""
    SELECT symbol, first_open_time_ms AS saved_first, latest_open_time_ms AS saved_latest,
        actual_first, actual_latest, coalesce(counted, 0) AS bars,
        CASE WHEN "interval" IS NULL THEN 'no_state' WHEN counted IS NULL THEN 'no_bars'
            WHEN saved_first = actual_first AND saved_latest = actual_latest THEN 'ok' ELSE 'drifted' END AS status
    FROM (SELECT * FROM series_state WHERE {sql.IS_BASE}) FULL JOIN (
        SELECT symbol, min(open_time) AS actual_first, max(open_time) AS actual_latest, count(*) AS counted
        FROM {sql.STORED_BASE} GROUP BY symbol) USING (symbol)"""
