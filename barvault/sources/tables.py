"""The input tables of a data folder, each stored as ``<name>.parquet`` and read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barvault import schema


@dataclass(frozen=True)
class Tables:
    """Readers for an exported archive, its pending deliveries and its metadata."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def stored_bars(self) -> DataFrame:
        """Archived bars, one row per key."""
        return self._read("stored_bars", schema.BAR_SCHEMA)

    @property
    def feed_bars(self) -> DataFrame:
        """Typed bars as delivered. May contain repeated keys and exact duplicate rows."""
        return self._read("feed_bars", schema.DELIVERY_SCHEMA)

    @property
    def feed_batches(self) -> DataFrame:
        """The request log for ``feed_bars``. May be incomplete."""
        return self._read("feed_batches", schema.REQUEST_SCHEMA)

    @property
    def kline_pages(self) -> DataFrame:
        """Raw responses from the source, one row per request."""
        return self._read("kline_pages", schema.PAGE_SCHEMA)

    @property
    def fetch_ranges(self) -> DataFrame:
        """Time ranges requested by jobs and readers. Bounds are inclusive, and null means unbounded."""
        return self._read("fetch_ranges", schema.RANGE_SCHEMA)

    @property
    def series_state(self) -> DataFrame:
        """The progress saved by earlier runs, one row per series."""
        return self._read("series_state", schema.STATE_SCHEMA)

    @property
    def tracked_symbols(self) -> DataFrame:
        """The configured symbols. May contain duplicates."""
        return self._read("tracked_symbols", schema.SYMBOL_SCHEMA)
