"""Queries over the delivery log and the fetch requests that produced it."""

from pyspark.sql import DataFrame, SparkSession

from barvault.operators import deliveries, versions
from barvault.operators.gaps import union_bar_keys
from barvault.queries import sql
from barvault.queries.common import output
from barvault.sources.tables import Tables

# 2025-01-01 00:00 UTC.
AS_OF_MS = 1_735_689_600_000

# All stored bars and distinct deliveries, with a flag for rows that differ from the previous version.
_COMPARED_VERSIONS = f"""(
    SELECT *, row_number() OVER in_order > 1 AS has_earlier,
        struct_pack({sql.VALUE_COLUMNS}) IS DISTINCT FROM lag(struct_pack({sql.VALUE_COLUMNS})) OVER in_order AS differs
    FROM (SELECT DISTINCT * FROM {sql.ALL_VERSIONS})
    WINDOW in_order AS (PARTITION BY {sql.KEY_COLUMNS} ORDER BY batch_id NULLS FIRST, pos))"""


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored bars and deliveries, keeping duplicates. Stored bars have a null ``batch_id``."""
    tables = Tables(spark, data_dir)
    return deliveries.union_versions(tables.stored_bars, tables.feed_bars)


UNION_BATCHES_SQL = f"SELECT * FROM {sql.ALL_VERSIONS}"


def distinct_open_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct open times of each series across stored and delivered bars."""
    tables = Tables(spark, data_dir)
    return union_bar_keys(tables.stored_bars, tables.feed_bars).distinct()


DISTINCT_OPEN_TIMES_SQL = f"SELECT DISTINCT * FROM {sql.ALL_KEYS}"


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the delivery log to the latest version of each bar, then write and return the result."""
    return output(spark, "compacted").write_table(
        deliveries.compact_log(Tables(spark, data_dir).feed_bars)
    )


DEDUP_KEEP_LAST_SQL = f"""
    SELECT batch_id, pos, {sql.BAR}, deliveries FROM {sql.latest_deliveries("feed_bars")}
    JOIN (SELECT {sql.KEY_COLUMNS}, count(DISTINCT (batch_id, pos)) AS deliveries FROM feed_bars GROUP BY ALL)
        USING ({sql.KEY_COLUMNS})"""


def archive_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the base bars as of ``AS_OF_MS``, for reproducible backtests."""
    tables = Tables(spark, data_dir)
    return deliveries.get_bars_as_of(
        tables.stored_bars, tables.feed_bars, tables.feed_batches, AS_OF_MS
    )


ARCHIVE_AS_OF_SQL = f"""
    SELECT {sql.BAR}, batch_id AS source_batch_id FROM {sql.ALL_VERSIONS}
    WHERE {sql.IS_BASE}
        AND (batch_id IS NULL OR batch_id IN (SELECT batch_id FROM feed_batches WHERE fetched_at_ms <= {AS_OF_MS}))
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY batch_id DESC NULLS LAST, pos DESC) = 1"""


def batch_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open time range and row count of each delivered batch."""
    return deliveries.compute_batch_extents(Tables(spark, data_dir).feed_bars)


BATCH_EXTENT_SQL = """
    SELECT symbol, "interval", batch_id, min(open_time) AS oldest_open_time, max(open_time) AS newest_open_time,
        count(DISTINCT pos) AS row_count, count(DISTINCT open_time) AS distinct_times
    FROM feed_bars GROUP BY ALL"""


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each bar, with consecutive duplicates removed."""
    tables = Tables(spark, data_dir)
    return versions.build_version_history(tables.stored_bars, tables.feed_bars)


BAR_VERSION_HISTORY_SQL = f"""
    SELECT {sql.BAR}, (row_number() OVER in_order)::INTEGER AS version, batch_id,
        lead(batch_id) OVER in_order AS replaced_by
    FROM {_COMPARED_VERSIONS} WHERE differs
    WINDOW in_order AS (PARTITION BY {sql.KEY_COLUMNS} ORDER BY batch_id NULLS FIRST, pos)"""


def revisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revision rate of refetched bars by bar age, to help tune the repair lookback."""
    tables = Tables(spark, data_dir)
    return versions.compute_revision_rates(
        tables.stored_bars, tables.feed_bars, tables.feed_batches
    )


REVISIONS_BY_AGE_SQL = f"""
    SELECT v.symbol, least(greatest((fetched_at_ms - open_time) // 86400000, 0), 7)::INTEGER AS age_days,
        count(*) AS refetches, count(*) FILTER (differs) AS revised, revised / refetches AS revised_share
    FROM {_COMPARED_VERSIONS} AS v JOIN feed_batches USING (batch_id)
    WHERE v.{sql.IS_BASE} AND has_earlier GROUP BY v.symbol, age_days"""


def unfinished_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that were still open when last fetched and need to be refetched."""
    tables = Tables(spark, data_dir)
    return deliveries.still_open(tables.feed_bars, tables.feed_batches)


UNFINISHED_BARS_SQL = f"""
    SELECT b.symbol, b."interval", open_time, batch_id, close_time, fetched_at_ms,
        close_time - fetched_at_ms + 1 AS remaining_ms
    FROM {sql.latest_deliveries("feed_bars")} AS b JOIN feed_batches USING (batch_id)
    WHERE fetched_at_ms <= close_time"""


def repair_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repair requests whose response did not cover the full window, e.g. when truncated at the page limit."""
    tables = Tables(spark, data_dir)
    return deliveries.find_incomplete_repairs(tables.feed_batches, tables.feed_bars)


REPAIR_SHORTFALL_SQL = f"""
    WITH slots AS (
        SELECT batch_id, symbol, unnest(generate_series(
            {sql.floor_to("start_ms + 59999", 60000)}, least(end_ms, fetched_at_ms), 60000)) AS slot
        FROM feed_batches WHERE reason = 'repair' AND {sql.IS_BASE}),
    marked AS (
        SELECT *, max(slot) FILTER (came) OVER (PARTITION BY batch_id) AS last_delivered FROM slots
        LEFT JOIN (SELECT DISTINCT batch_id, open_time AS slot, true AS came FROM feed_bars) USING (batch_id, slot))
    SELECT batch_id, symbol, count(*) AS slots, count(came) AS delivered,
        min(slot) FILTER (came IS NULL) AS first_missing_ms,
        count(*) FILTER (last_delivered IS NULL OR slot > last_delivered) AS missing_tail
    FROM marked GROUP BY batch_id, symbol HAVING count(came) < count(*)"""
