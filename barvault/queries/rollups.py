"""Queries that roll up stored base bars into coarser intervals."""

from pyspark.sql import DataFrame, SparkSession

from barvault.functions.intervals import DERIVED_INTERVALS
from barvault.operators import rollup
from barvault.queries import sql
from barvault.queries.common import create_scratch_vault
from barvault.sources.tables import Tables


def _derive(spark: SparkSession, data_dir: str, *intervals: str) -> DataFrame:
    return rollup.roll_up(Tables(spark, data_dir).stored_bars, intervals)


def _derive_sql(*intervals: str) -> str:
    return f"SELECT * FROM {sql.derived_bars('stored_bars', intervals)}"


def ohlcv_rollup(spark: SparkSession, data_dir: str, interval: str = "5m") -> DataFrame:
    """Compute OHLCV aggregates for each bucket of ``interval``, including buckets with missing prices."""
    return rollup.aggregate_buckets(Tables(spark, data_dir).stored_bars, [interval])


OHLCV_ROLLUP_SQL = f"SELECT * FROM {sql.bucket_totals('stored_bars', ('5m',))}"


def drop_incomplete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored bars of any interval whose four OHLC prices are all non-null."""
    return rollup.drop_incomplete(Tables(spark, data_dir).stored_bars)


DROP_INCOMPLETE_BARS_SQL = (
    "SELECT * FROM stored_bars WHERE open + high + low + close IS NOT NULL"
)


def rollup_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up base bars into epoch-aligned 5-minute bars."""
    return _derive(spark, data_dir, "5m")


ROLLUP_5M_SQL = _derive_sql("5m")


def rollup_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up base bars into epoch-aligned 10-minute bars."""
    return _derive(spark, data_dir, "10m")


ROLLUP_10M_SQL = _derive_sql("10m")


def rollup_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up base bars into epoch-aligned 30-minute bars."""
    return _derive(spark, data_dir, "30m")


ROLLUP_30M_SQL = _derive_sql("30m")


def rollup_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up base bars into epoch-aligned hourly bars."""
    return _derive(spark, data_dir, "1h")


ROLLUP_1H_SQL = _derive_sql("1h")


def rollup_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up base bars into daily bars starting at midnight UTC."""
    return _derive(spark, data_dir, "1d")


ROLLUP_1D_SQL = _derive_sql("1d")


def rollup_1w(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly bars partitioned by the year of each week's Monday, and return them with the year column."""
    return create_scratch_vault(spark, _derive(spark, data_dir, "1w")).bars.scan()


ROLLUP_1W_SQL = f"SELECT *, {sql.YEAR} AS year FROM ({_derive_sql('1w')})"


def rollup_1mo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up base bars by UTC calendar month."""
    return _derive(spark, data_dir, "1mo")


ROLLUP_1MO_SQL = _derive_sql("1mo")


def rollup_1yr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up base bars by UTC calendar year."""
    return _derive(spark, data_dir, "1yr")


ROLLUP_1YR_SQL = _derive_sql("1yr")


def rollup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and yearly bars in a single scan."""
    return _derive(spark, data_dir, "1mo", "1yr")


ROLLUP_CALENDAR_SQL = _derive_sql("1mo", "1yr")


def rollup_all_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all derived intervals from the full base history, write them to an archive, and return its bars."""
    return create_scratch_vault(
        spark, _derive(spark, data_dir, *DERIVED_INTERVALS)
    ).bars.read()


ROLLUP_ALL_INTERVALS_SQL = _derive_sql(*sql.DERIVED)
