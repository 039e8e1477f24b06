"""Queries that write, update or export an archive and read back the result."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from barvault.functions.bars import null_measures, sum_or_zero
from barvault.functions.intervals import BASE_INTERVAL
from barvault.operators.coverage import merge_coverage
from barvault.plans.publish import PublicFolder, publish_changes
from barvault.queries import sql
from barvault.queries.common import NOW_MS, output, create_scratch_vault
from barvault.schema import BAR_KEY, PARTITION_KEY, SERIES_KEY, STATE_SCHEMA
from barvault.sources.archive import BarArchive
from barvault.sources.tables import Tables
from barvault.sources.year_files import export_year_files, import_year_files

log = logging.getLogger(__name__)

SCANNED_YEARS = (2020, 2021, 2024, 2031)


def archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored bars to an archive and return summary statistics for each partition."""
    archive = create_scratch_vault(spark, Tables(spark, data_dir).stored_bars).bars
    return (
        archive.scan()
        .groupBy(*PARTITION_KEY)
        .agg(
            count("*").alias("bars"),
            F.min("open_time").alias("first_open_time"),
            F.max("open_time").alias("last_open_time"),
            F.sum("number_of_trades").alias("trades"),
            sum_or_zero("volume").alias("volume"),
            F.sum(null_measures()).alias("null_measures"),
        )
    )


ARCHIVE_WRITE_SQL = f"""
    SELECT symbol, "interval", {sql.YEAR} AS year, count(*) AS bars, min(open_time) AS first_open_time,
        max(open_time) AS last_open_time, sum(number_of_trades)::BIGINT AS trades,
        coalesce(sum(b.volume), 0) AS volume,
        8 * count(*) - {" - ".join(f"count(b.{name})" for name in sql.MEASURE_COLUMNS)} AS null_measures
    FROM stored_bars AS b GROUP BY ALL"""


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into an archive of the stored bars and return the full archive."""
    tables = Tables(spark, data_dir)
    archive = create_scratch_vault(spark, tables.stored_bars).bars
    incoming_count = archive.upsert(tables.feed_bars)
    log.info("upserted %d incoming rows", incoming_count)
    return archive.read()


ARCHIVE_UPSERT_SQL = (
    f"SELECT * FROM {sql.upsert('stored_bars', sql.latest_deliveries('feed_bars'))}"
)


def archive_scan_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived base bars for tracked symbols in ``SCANNED_YEARS``, pruning all other partitions."""
    tables = Tables(spark, data_dir)
    archive = create_scratch_vault(spark, tables.stored_bars).bars
    return archive.read(tables.tracked_symbols, [BASE_INTERVAL], SCANNED_YEARS)


ARCHIVE_SCAN_YEARS_SQL = f"SELECT * FROM stored_bars WHERE {sql.IS_TRACKED} AND {sql.YEAR} IN {SCANNED_YEARS}"


def archive_scan_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the key columns of archived base bars for tracked symbols, across all years."""
    tables = Tables(spark, data_dir)
    archive = create_scratch_vault(spark, tables.stored_bars).bars
    return archive.read(tables.tracked_symbols, [BASE_INTERVAL]).select(*BAR_KEY)


ARCHIVE_SCAN_TIMES_SQL = (
    f"SELECT {sql.KEY_COLUMNS} FROM stored_bars WHERE {sql.IS_TRACKED}"
)


def year_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored bars as one file per symbol, interval and year, then re-import them."""
    export_dir = output(spark, "export")
    export_year_files(Tables(spark, data_dir).stored_bars, export_dir)
    return import_year_files(export_dir)


YEAR_FILES_ROUND_TRIP_SQL = f"""
    SELECT *, concat(symbol, '/', "interval", '/', {sql.YEAR}, '.parquet') AS path FROM stored_bars"""


def publish_changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the changed partitions and return change counts for every partition with deliveries."""
    tables = Tables(spark, data_dir)
    return publish_changes(
        tables.stored_bars, tables.feed_bars, BarArchive(output(spark, "published"))
    )


PUBLISH_CHANGED_PARTITIONS_SQL = f"""
    SELECT symbol, "interval", year, inserted, updated, unchanged, inserted + updated > 0 AS changed,
        inserted + coalesce(bars_before, 0) AS bars_after
    FROM (
        SELECT symbol, "interval", {sql.YEAR} AS year, count(*) FILTER (kept IS NULL) AS inserted,
            count(*) FILTER (kept IS NOT NULL AND kept IS DISTINCT FROM sent) AS updated,
            count(*) FILTER (kept IS NOT DISTINCT FROM sent) AS unchanged
        FROM (SELECT {sql.KEY_COLUMNS}, struct_pack({sql.VALUE_COLUMNS}) AS sent FROM {sql.latest_deliveries("feed_bars")})
        LEFT JOIN (SELECT {sql.KEY_COLUMNS}, struct_pack({sql.VALUE_COLUMNS}) AS kept FROM stored_bars) USING ({sql.KEY_COLUMNS})
        GROUP BY ALL)
    LEFT JOIN (SELECT symbol, "interval", {sql.YEAR} AS year, count(*) AS bars_before FROM stored_bars GROUP BY ALL)
        USING (symbol, "interval", year)"""


def publish_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bars and state, upsert the deliveries and publish twice more; summarise each published series."""
    tables = Tables(spark, data_dir)
    public_folder = PublicFolder(output(spark, "public"))
    vault = create_scratch_vault(spark, tables.stored_bars, tables.series_state)
    public_folder.publish(vault.bars.read(), vault.state.read())
    vault.bars.upsert(tables.feed_bars)
    vault.state.replace(merge_coverage(vault.state.read(), tables.feed_bars, NOW_MS))
    rewrite_counts = [
        public_folder.publish(vault.bars.read(), vault.state.read())
        .files.groupBy(*SERIES_KEY)
        .agg(count("*").alias(name))
        for name in ("written_second", "written_third")
    ]

    bars_by_series = public_folder.bars().groupBy(*SERIES_KEY)
    summary = bars_by_series.agg(
        count_distinct("path"), count("*"), F.sum("number_of_trades")
    )
    summary = summary.toDF(*SERIES_KEY, "files", "bars", "trades")
    for df in (
        *rewrite_counts,
        public_folder.state().withColumn("has_state", lit(True)),
    ):
        summary = summary.join(df, list(SERIES_KEY), "full")
    defaults = dict.fromkeys(
        ["files", "written_second", "written_third", "bars", "trades"], 0
    ) | {"has_state": False}
    return summary.fillna(defaults).select(
        *SERIES_KEY, *defaults, *STATE_SCHEMA.names[len(SERIES_KEY) :]
    )


PUBLISH_WITH_STATE_SQL = f"""
    WITH merged AS MATERIALIZED {sql.upsert("stored_bars", sql.latest_deliveries("feed_bars"))},
    totals AS (
        SELECT symbol, "interval", count(DISTINCT {sql.YEAR}) AS years, count(*) AS counted,
            sum(number_of_trades)::BIGINT AS traded
        FROM merged GROUP BY ALL),
    changes AS (
        SELECT symbol, "interval", count(DISTINCT {sql.YEAR}) AS changed_years
        FROM (SELECT * FROM merged EXCEPT SELECT {sql.BAR} FROM stored_bars) GROUP BY ALL)
    SELECT symbol, "interval", coalesce(years, 0) AS files, coalesce(changed_years, 0) AS written_second,
        0::BIGINT AS written_third, coalesce(counted, 0) AS bars, coalesce(traded, 0) AS trades,
        s.symbol IS NOT NULL AS has_state, s.* EXCLUDE (symbol, "interval")
    FROM totals LEFT JOIN changes USING (symbol, "interval")
    FULL JOIN {sql.merged_state(NOW_MS)} AS s USING (symbol, "interval")"""
