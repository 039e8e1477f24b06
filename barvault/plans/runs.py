"""The steps of every batch update to a vault: plan, base bars, derived bars, state.

A run first writes its selected bars to the journal. Reselecting after a crash would be incorrect: bars already
stored would no longer appear missing, so their derived bars would never be computed and the backfill allowance
would be spent twice. Each later step reads only persisted data and is skipped once it is recorded as complete.
"""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from barvault.operators.coverage import (
    compute_backfill_cursors,
    merge_coverage,
    upsert_state,
)
from barvault.operators.ingest import page_counters
from barvault.operators.selection import SELECTION_SCHEMA
from barvault.plans.refresh import rebuild_derived, refresh_buckets
from barvault.schema import BACKFILL, DELIVERY_SCHEMA, SERIES_KEY, SERIES_SCHEMA
from barvault.settings import Settings
from barvault.sources.bookkeeping import JournalEntry
from barvault.sources.vault import Vault

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSummary:
    """Metrics for a run. The first three fields cover only raw pages not counted by an earlier run.

    ``resumed`` means that an interrupted run was completed and the current job's input has not been applied yet.
    """

    pages_used: int
    pages_rejected: int
    rows_received: int
    base_rows_written: int
    derived_rows_written: int
    resumed: bool = False

    @property
    def rows_written(self) -> int:
        """The total number of base and derived rows written."""
        return self.base_rows_written + self.derived_rows_written


@dataclass(frozen=True)
class Run:
    """A run whose plan is recorded in the vault's journal."""

    vault: Vault
    entry: JournalEntry

    @property
    def chosen(self) -> DataFrame:
        """The deliveries selected for this run, in ``SELECTION_SCHEMA``."""
        return (self.entry.location / "chosen").read_table(SELECTION_SCHEMA)

    @property
    def settings(self) -> Settings:
        """The settings the run started with."""
        return Settings(**self.entry.facts("plan")["settings"])

    @property
    def last_load(self) -> int:
        """The latest page log load counted by this run or an earlier one."""
        return self.entry.facts("plan").get("last_load", 0)

    @property
    def is_finished(self) -> bool:
        """Whether the final step has completed."""
        return self.entry.has("state")

    def write_base(self) -> None:
        """Upsert the selected bars."""
        if not self.entry.has("base"):
            self.entry.record(
                "base",
                rows=self.vault.bars.upsert(self.chosen.select(*DELIVERY_SCHEMA.names)),
            )

    def write_derived(self) -> None:
        """Recompute the buckets that contain a selected bar. Must be called after ``write_base``."""
        if not self.entry.has("derived"):
            archive = self.vault.bars
            intervals = self.settings.derived_intervals
            if self.entry.facts("plan")["is_first_load"]:
                rows_written = rebuild_derived(archive, intervals)
            else:
                rows_written = refresh_buckets(archive, self.chosen, intervals)
            self.entry.record("derived", rows=rows_written)

    def finish(self, *, resumed: bool = False) -> RunSummary:
        """Run all remaining steps. State is written last, so it never references bars that are not stored."""
        self.write_base()
        self.write_derived()
        if not self.is_finished:
            self.vault.state.replace(self._next_state())
            self.entry.record("state")
        summary = RunSummary(
            **self.entry.facts("plan")["intake"],
            base_rows_written=self.entry.facts("base")["rows"],
            derived_rows_written=self.entry.facts("derived")["rows"],
            resumed=resumed,
        )
        log.info("run %d finished: %s", self.entry.number, summary)
        return summary

    def abandon(self, reason: str) -> None:
        """Abandon a run that cannot finish so that new runs can start. Its writes are not rolled back."""
        self.entry.record("abandoned", reason=reason)
        log.warning(
            "run %d abandoned (%s); rebuild the derived bars to be sure of them",
            self.entry.number,
            reason,
        )

    def _next_state(self) -> DataFrame:
        selected = self.chosen
        now_ms = self.settings.now_ms
        repaired = (self.entry.location / "repaired").read_table(SERIES_SCHEMA)
        state = merge_coverage(self.vault.state.read(), selected, now_ms)
        state = upsert_state(
            state, compute_backfill_cursors(selected.filter(col("reason") == BACKFILL))
        )
        return upsert_state(
            state,
            repaired.withColumn("last_repaired_through_ms", lit(now_ms).cast("long")),
        )


def begin_run(
    vault: Vault,
    selected: DataFrame,
    settings: Settings,
    *,
    repaired: DataFrame | None = None,
) -> Run:
    """Write a run's plan to the journal without modifying any bars.

    ``repaired`` lists the series whose repair watermark the run advances.
    """
    if get_unfinished_run(vault):
        raise RuntimeError(
            "an earlier run is unfinished; finish or abandon it before beginning another"
        )
    last_counted_load = (
        previous_run.last_load if (previous_run := get_latest_run(vault)) else 0
    )
    entry = vault.journal.next_entry()
    (entry.location / "chosen").write_table(selected.to(SELECTION_SCHEMA))
    if repaired is not None:
        (entry.location / "repaired").write_table(repaired.select(*SERIES_KEY))
    entry.record(
        "plan",
        settings=asdict(settings),
        intake=vault.pages.read(after=last_counted_load)
        .agg(*page_counters())
        .first()
        .asDict(),
        last_load=max(vault.pages.loads(), default=last_counted_load),
        is_first_load=not vault.bars.location.exists(),
    )
    return Run(vault, entry)


def get_latest_run(vault: Vault) -> Run | None:
    """Return the most recently started run. Runs with an incomplete plan changed nothing and are ignored."""
    return next(
        (Run(vault, entry) for entry in vault.journal.entries() if entry.has("plan")),
        None,
    )


def get_unfinished_run(vault: Vault) -> Run | None:
    """Return the latest run if it is neither finished nor abandoned, otherwise ``None``."""
    run = get_latest_run(vault)
    return (
        run if run and not run.is_finished and not run.entry.has("abandoned") else None
    )
