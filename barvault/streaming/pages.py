"""Streaming jobs that consume raw pages."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from barvault.functions.bars import sum_or_zero
from barvault.functions.intervals import DERIVED_INTERVALS, validate_derived_intervals
from barvault.location import Location
from barvault.operators.coverage import merge_coverage
from barvault.operators.filters import filter_tracked_symbols
from barvault.operators.ingest import EMPTY, decode_pages, is_rejected
from barvault.operators.joins import ensure_min_partitions
from barvault.plans.intake import ingest_and_quarantine
from barvault.plans.refresh import refresh_buckets
from barvault.schema import DELIVERY_SCHEMA, PAGE_KEY, REJECTED_PAGE_SCHEMA, SERIES_KEY
from barvault.scratch import create_scratch_folder
from barvault.settings import current_time_ms
from barvault.sources.archive import BarArchive
from barvault.sources.bookkeeping import AppendLog
from barvault.sources.landed_pages import read_empty_pages, stream_landed_pages
from barvault.sources.partitions import PartitionedTable
from barvault.sources.vault import Vault
from barvault.streaming.job import StreamJob


class PageJob(StreamJob):
    """Base class for jobs that consume pages and write invalid ones to ``quarantine``."""

    def __init__(self, home: Location, quarantine: AppendLog) -> None:
        super().__init__(home)
        self.quarantine = quarantine
        self._landing: Location | None = None

    def follow(
        self, landing_folder: Location, every: str | None = None
    ) -> StreamingQuery:
        """Start streaming pages from a landing folder, including its empty files."""
        self._landing = landing_folder
        return self.start(stream_landed_pages(landing_folder), every=every)

    def _with_empty_files(self, batch_df: DataFrame, load_id: str) -> DataFrame:
        """Add empty files unless a different load quarantined them, so a replayed micro-batch still includes them."""
        if self._landing is None:
            return batch_df
        quarantined = self.quarantine.read().filter(col("load") != load_id)
        return batch_df.unionByName(
            read_empty_pages(self._landing).join(
                quarantined, list(PAGE_KEY), "left_anti"
            )
        )


class PageLogger(PageJob):
    """Appends deliveries from valid pages to a log and quarantines invalid pages, with exactly-once semantics."""

    def __init__(self, home: Location) -> None:
        super().__init__(
            home, AppendLog(home / "pages" / "table=quarantine", REJECTED_PAGE_SCHEMA)
        )
        self.log = AppendLog(home / "pages" / "table=log", DELIVERY_SCHEMA)

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        pages = ensure_min_partitions(self._with_empty_files(batch_df, str(epoch_id)))
        # Populate both tables in a single write so that pages are parsed once without caching.
        decoded = decode_pages(pages).filter(col("verdict") != EMPTY)
        partition_cols = {
            "table": when(is_rejected(), "quarantine").otherwise("log"),
            "load": lit(epoch_id),
        }
        output_df = decoded.withColumns(partition_cols)
        PartitionedTable(
            self.home / "pages", output_df.schema, list(partition_cols)
        ).replace(output_df)

    def totals(self) -> DataFrame:
        """Return per-series summary statistics for the log and quarantine tables."""
        return (
            self.log.read()
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy(*SERIES_KEY)
            .agg(
                count("pos").alias("bars"),
                count("verdict").alias("pages_rejected"),
                sum_or_zero("number_of_trades").alias("trades"),
                F.min("open_time").alias("oldest_open_time"),
                F.max("open_time").alias("newest_open_time"),
            )
        )


class VaultUpdater(PageJob):
    """Updates a vault from the base-interval pages of tracked symbols: base bars, then derived bars, then state.

    Bars of any age are applied, without limit. The archive stores each bar's delivery order, so a late-arriving
    page cannot overwrite newer data. If a correction leaves a bucket without a price, its bar is deleted;
    otherwise the result would depend on micro-batch boundaries.
    """

    def __init__(
        self,
        vault: Vault,
        symbols: DataFrame,
        intervals: Iterable[str] = DERIVED_INTERVALS,
        clock: Callable[[], int] = current_time_ms,
    ) -> None:
        super().__init__(vault.root / "stream", vault.quarantine)
        self.vault = vault
        self.symbols = symbols
        self.intervals = validate_derived_intervals(intervals)
        self.clock = clock

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        vault, load_id = self.vault, f"stream-{epoch_id}"
        pages = filter_tracked_symbols(
            self._with_empty_files(batch_df, load_id), self.symbols
        )
        ingested = ingest_and_quarantine(
            pages,
            create_scratch_folder(batch_df.sparkSession, "intake") / "decoded",
            self.quarantine,
            load_id,
        )
        if ingested.rows_received:
            BarArchive(vault.bars.location, keeps_delivery_order=True).upsert(
                ingested.deliveries
            )
            refresh_buckets(
                vault.bars, ingested.deliveries, self.intervals, withdraw=True
            )
            vault.state.replace(
                merge_coverage(vault.state.read(), ingested.deliveries, self.clock())
            )
