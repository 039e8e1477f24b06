"""The folder layout of an archive and its metadata tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from barvault.location import Location
from barvault.schema import REJECTED_PAGE_SCHEMA, STATE_SCHEMA
from barvault.sources.archive import BarArchive
from barvault.sources.bookkeeping import AppendLog, Journal, PageLog, SnapshotTable


@dataclass(frozen=True)
class Vault:
    """All tables that jobs maintain under one root. Holds no in-memory state; missing tables read as empty."""

    root: Location

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Vault:
        """Return the vault rooted at ``path``, which does not have to exist yet."""
        return cls(Location(spark, path))

    @property
    def bars(self) -> BarArchive:
        """Base and derived bars."""
        return BarArchive(self.root / "bars")

    @property
    def state(self) -> SnapshotTable:
        """The covered time range, backfill cursor and repair marker of each series."""
        return SnapshotTable(self.root / "state", STATE_SCHEMA)

    @property
    def pages(self) -> PageLog:
        """Parsed pages, containing the candidate bars for each run."""
        return PageLog(self.root / "pages")

    @property
    def quarantine(self) -> AppendLog:
        """Rejected pages, including their raw bodies."""
        return AppendLog(self.root / "quarantine", REJECTED_PAGE_SCHEMA)

    @property
    def journal(self) -> Journal:
        """The applied changes and completed steps of each batch run."""
        return Journal(self.root / "journal")
