"""Metadata tables stored alongside the archive. Writes are safe to interrupt or retry."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from barvault.location import Location, empty_table, parquet_writer
from barvault.schema import DECODED_SCHEMA, INTEGER, TEXT, record
from barvault.sources.partitions import PartitionedTable


def _list_numbered_folders(folder: Location) -> list[str]:
    """Return the names of the numbered subfolders, newest first."""
    return sorted(
        (name for name in folder.glob("*") if name.isdigit()), key=int, reverse=True
    )


def _next_sequence_number(folder: Location) -> str:
    return f"{int(next(iter(_list_numbered_folders(folder)), 0)) + 1:08d}"


@dataclass(frozen=True)
class SnapshotTable:
    """A small table stored as full, versioned snapshots.

    Each version is written to its own folder and becomes visible once the write completes. A crash leaves the
    previous version current, and a new version can safely be derived from the current one.
    """

    location: Location
    schema: StructType

    def read(self) -> DataFrame:
        """Return the latest committed version, or an empty DataFrame if there is none."""
        for version in _list_numbered_folders(self.location):
            if (self.location / version / "_SUCCESS").exists():
                return (self.location / version).read_table(self.schema)
        return empty_table(self.location.spark, self.schema)

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the new current version."""
        writer = parquet_writer(df.select(*self.schema.names))
        version_folder = self.location / _next_sequence_number(self.location)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            version_folder.path
        )


@dataclass(frozen=True)
class AppendLog:
    """A log partitioned by load ID. Appends are idempotent: rewriting a load overwrites its partition."""

    location: Location
    schema: StructType

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.location, record(self.schema, load=TEXT), ["load"])

    def append(self, df: DataFrame, load_id: str | int) -> None:
        """Write ``df`` to the partition for ``load_id``."""
        self._table.replace(df.withColumn("load", lit(str(load_id))))

    def read(self) -> DataFrame:
        """Return all rows, including the ``load`` column."""
        return self._table.read()


@dataclass(frozen=True)
class PageLog:
    """All pages decoded by a vault's batch jobs, in numbered loads. Only sealed (committed) loads are visible."""

    location: Location

    def loads(self) -> list[int]:
        """Return the IDs of the sealed loads, oldest first."""
        return self._numbers("load=*/_SEALED")

    def next_load(self) -> Location:
        """Return the folder for the next load of decoded pages, which are partitioned by ``verdict``."""
        return self.location / f"load={max(self._numbers('load=*'), default=0) + 1}"

    def seal(self, load_folder: Location) -> None:
        """Commit a load by writing its ``_SEALED`` marker."""
        (load_folder / "_SEALED").write_text("")

    def read(self, after: int = 0) -> DataFrame:
        """Return the decoded pages from sealed loads with an ID greater than ``after``."""
        load_ids = [load_id for load_id in self.loads() if load_id > after]
        if not load_ids:
            return empty_table(self.location.spark, DECODED_SCHEMA)
        table = PartitionedTable(
            self.location, record(DECODED_SCHEMA, load=INTEGER), ["load", "verdict"]
        )
        return table.read().filter(col("load").isin(load_ids)).drop("load")

    def _numbers(self, pattern: str) -> list[int]:
        return sorted(
            int(path.partition("/")[0].removeprefix("load="))
            for path in self.location.glob(pattern)
        )


@dataclass(frozen=True)
class JournalEntry:
    """The planned writes and completed steps of a single run."""

    location: Location
    number: int

    def record(self, step: str, **metadata: Any) -> None:
        """Mark a step as complete and store its metadata."""
        (self.location / f"{step}.json").write_text(json.dumps(metadata))

    def has(self, step: str) -> bool:
        """Return True if the step has been recorded."""
        return (self.location / f"{step}.json").exists()

    def facts(self, step: str) -> dict[str, Any]:
        """Return the metadata recorded for a step."""
        return json.loads((self.location / f"{step}.json").read_text())


@dataclass(frozen=True)
class Journal:
    """The run history of an archive, numbered in start order."""

    location: Location

    def entries(self) -> Iterator[JournalEntry]:
        """Iterate over the entries of all runs, newest first."""
        return (
            JournalEntry(self.location / name, int(name))
            for name in _list_numbered_folders(self.location)
        )

    def next_entry(self) -> JournalEntry:
        """Return the entry for a new run."""
        name = _next_sequence_number(self.location)
        return JournalEntry(self.location / name, int(name))
