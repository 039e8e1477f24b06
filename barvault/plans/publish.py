"""Publish only changed partitions, so that refetching identical bars has no cost for downstream readers."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from barvault.location import Location
from barvault.operators.deliveries import (
    get_latest_deliveries,
    compute_partition_changes,
)
from barvault.operators.filters import with_year
from barvault.operators.joins import broadcast_if_small
from barvault.schema import BAR_COLUMNS, KLINE_SCHEMA, MEASURES, PARTITION_KEY
from barvault.scratch import checkpoint, materialize
from barvault.sources.archive import BarArchive
from barvault.sources.year_files import (
    export_state_file,
    import_state_file,
    import_year_files,
    write_year_files,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The ``symbol, interval, year, path`` of each year file written, and whether the state was written."""

    files: DataFrame
    state_written: bool


@dataclass(frozen=True)
class PublicFolder:
    """An archive for readers without Spark: ``data/<symbol>/<interval>/<year>.parquet`` and ``metadata/state.json``."""

    root: Location

    @property
    def state_file(self) -> Location:
        """The file that tracks each series' progress. It is written last, so it never references unpublished bars."""
        return self.root / "metadata" / "state.json"

    def bars(self) -> DataFrame:
        """Read the published bars, each with the ``path`` of its file."""
        return import_year_files(self.root / "data")

    def state(self) -> DataFrame:
        """Read the published state."""
        return import_state_file(self.state_file)

    def publish(self, bars: DataFrame, state: DataFrame) -> PublishResult:
        """Sync the folder with an archive, rewriting only the files that differ.

        The archive is compared against the folder's contents, so the next publish repairs an interrupted one.
        Only the bars of changed files are shuffled. A file whose bars have all been deleted is rewritten as empty.
        """
        changed_partitions = checkpoint(_find_changed_partitions(bars, self.bars()))
        output_rows = _filter_to_partitions(bars, changed_partitions).unionByName(
            changed_partitions, allowMissingColumns=True
        )
        result = PublishResult(
            write_year_files(output_rows, self.root / "data"),
            export_state_file(state, self.state_file),
        )
        state_outcome = "written" if result.state_written else "unchanged"
        log.info(
            "published %d year files to %s; state %s",
            result.files.count(),
            self.root.path,
            state_outcome,
        )
        return result


def _find_changed_partitions(new_bars: DataFrame, old_bars: DataFrame) -> DataFrame:
    """Find the partitions whose checksums (sums of 64-bit row hashes) differ between the two tables."""
    # xxhash64 skips nulls, so hash a null indicator for each measure too.
    row_hash = xxhash64(*KLINE_SCHEMA.names, *[isnull(name) for name in MEASURES]).cast(
        "decimal(20, 0)"
    )
    new_hashes = with_year(new_bars).select(*PARTITION_KEY, row_hash.alias("digest"))
    signed_hashes = new_hashes.union(
        with_year(old_bars).select(*PARTITION_KEY, -row_hash)
    )
    return (
        signed_hashes.groupBy(*PARTITION_KEY)
        .agg(F.sum("digest").alias("balance"))
        .filter("balance <> 0")
        .drop("balance")
    )


def publish_changes(
    stored: DataFrame, feed: DataFrame, target: BarArchive
) -> DataFrame:
    """Merge ``feed`` with the stored bars and write any changed partitions to ``target``.

    Returns the inserted, updated and unchanged key counts for every partition in the feed.
    """
    incoming = materialize(get_latest_deliveries(feed).select(*BAR_COLUMNS))
    incoming_partitions = checkpoint(
        with_year(incoming).select(*PARTITION_KEY).distinct()
    )
    changes = checkpoint(
        compute_partition_changes(
            _filter_to_partitions(stored, incoming_partitions), incoming
        )
    )
    changed_partitions = changes.filter("changed").select(*PARTITION_KEY)
    if not changed_partitions.isEmpty():
        target.write_merged(
            _filter_to_partitions(stored, changed_partitions),
            _filter_to_partitions(incoming, changed_partitions),
        )
    return changes


def _filter_to_partitions(bars: DataFrame, partitions: DataFrame) -> DataFrame:
    return with_year(bars).join(
        broadcast_if_small(partitions), list(PARTITION_KEY), "left_semi"
    )
