"""Queries over raw API pages, from individual parsing steps to end-to-end ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, to_json

from barvault.operators import ingest
from barvault.operators.joins import ensure_min_partitions
from barvault.plans.intake import ingest_pages, validate_pages
from barvault.queries import sql
from barvault.queries.common import output
from barvault.schema import (
    DELIVERY_ORDER,
    MEASURES,
    REQUIRED_INTEGER_COLUMNS,
    SERIES_KEY,
)
from barvault.sources.tables import Tables


def _read_checked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.check_pages(
        ensure_min_partitions(Tables(spark, data_dir).kline_pages)
    )


def _read_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    exploded = ingest.explode_klines(_read_checked_pages(spark, data_dir))
    return exploded.filter(col("verdict") == ingest.OK).select(
        *DELIVERY_ORDER, *SERIES_KEY, "kline"
    )


def kline_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per kline in valid pages, with its field count and its fields as a JSON string array."""
    klines = _read_klines(spark, data_dir)
    return klines.withColumns({"cells": size("kline"), "kline": to_json("kline")})


def kline_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first eleven fields of each kline into named string columns."""
    return ingest.extract_kline_fields(_read_klines(spark, data_dir))


def kline_cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast kline prices and volumes to doubles. Invalid values become null and no rows are dropped."""
    return ingest.cast_measures(kline_project(spark, data_dir)).select(
        *DELIVERY_ORDER, *MEASURES
    )


KLINE_CAST_LENIENT_SQL = (
    f"SELECT batch_id, pos, {', '.join(sql.MEASURE_COLUMNS)} FROM {sql.PAGE_BARS}"
)


def kline_cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast kline timestamps and trade counts from valid pages to integers, failing on invalid values."""
    return ingest.cast_integers(kline_project(spark, data_dir)).select(
        *DELIVERY_ORDER, *REQUIRED_INTEGER_COLUMNS
    )


KLINE_CAST_STRICT_SQL = (
    f"SELECT batch_id, pos, {', '.join(sql.INTEGER_COLUMNS)} FROM {sql.PAGE_BARS}"
)


def page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write klines from valid pages as typed deliveries, record rejected pages, and return the deliveries."""
    return ingest_pages(
        Tables(spark, data_dir).kline_pages, output(spark, "decoded")
    ).deliveries


PAGE_INGEST_SQL = f"SELECT batch_id, pos, {sql.BAR} FROM {sql.PAGE_BARS}"


def page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each page and quarantine invalid pages."""
    return validate_pages(
        Tables(spark, data_dir).kline_pages, output(spark, "quarantine")
    )


PAGE_VALIDATION_SQL = f"""
    SELECT batch_id, verdict, len(klines) AS klines, bad_measures
    FROM {sql.CHECKED_PAGES} LEFT JOIN (
        SELECT batch_id, 8 * count(*) - {" - ".join(f"count({name})" for name in sql.MEASURE_COLUMNS)} AS bad_measures
        FROM {sql.PAGE_BARS} GROUP BY batch_id) USING (batch_id)"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, rejected pages, rows received and rows to write (base plus derived) for each run."""
    return ingest.compute_run_totals(_read_checked_pages(spark, data_dir))


RUN_SUMMARY_SQL = f"""
    WITH bars AS MATERIALIZED {sql.PAGE_BARS}
    SELECT run_id, requests_used, pages_rejected, rows_received, coalesce(buckets, 0) AS derived_buckets,
        rows_received + derived_buckets AS rows_written
    FROM (
        SELECT run_id, count(*) AS requests_used, count(*) FILTER (verdict NOT IN ('ok', 'empty')) AS pages_rejected,
            coalesce(sum(len(klines)) FILTER (verdict = 'ok'), 0)::BIGINT AS rows_received
        FROM {sql.CHECKED_PAGES} GROUP BY run_id)
    LEFT JOIN (
        SELECT run_id, count(DISTINCT (symbol, target, bucket)) AS buckets
        FROM {sql.assign_buckets("bars")} GROUP BY run_id) USING (run_id)"""
