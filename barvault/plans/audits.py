"""Data quality checks that write a quarantine table, corrected state or a report."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from barvault.location import Location
from barvault.operators.coverage import audit_coverage, restore_extents
from barvault.operators.quality import find_invalid_bars
from barvault.scratch import checkpoint
from barvault.sources.bookkeeping import SnapshotTable

log = logging.getLogger(__name__)

_MAX_EXAMPLES = 20


def quarantine_invalid_bars(bars: DataFrame, quarantine: Location) -> DataFrame:
    """Quarantine each invalid base bar once, with the rules it violates; return one row per bar and rule."""
    quarantined = quarantine.write_table(find_invalid_bars(bars))
    return quarantined.select("symbol", "open_time", explode("rules").alias("rule"))


def reconcile_state(state: SnapshotTable, bars: DataFrame) -> DataFrame:
    """Update the state with the actual extent of each base series; return the coverage audit from before the update."""
    saved_state = state.read()
    audit = checkpoint(audit_coverage(saved_state, bars))
    state.replace(restore_extents(saved_state, audit))
    return audit


def report_skipped(skipped: DataFrame, report: Location, description: str) -> int:
    """Write a job's skipped input rows to ``report``, log a warning if there are any and return the row count."""
    written = report.write_table(skipped)
    count = written.count()
    if count:
        examples = [row[0] for row in written.head(_MAX_EXAMPLES)]
        log.warning(
            "skipped %d %s, such as %s; all are in %s",
            count,
            description,
            examples,
            report.path,
        )
    return count
