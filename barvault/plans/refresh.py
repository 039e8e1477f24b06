"""Refresh derived bars after base bars change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barvault.functions.bars import has_all_prices
from barvault.functions.intervals import DERIVED_INTERVALS
from barvault.operators.filters import filter_base_interval
from barvault.operators.rollup import (
    drop_incomplete,
    get_required_partitions,
    roll_up,
    aggregate_affected_buckets,
)
from barvault.schema import BAR_KEY
from barvault.scratch import checkpoint, materialize
from barvault.sources.archive import BarArchive


def refresh_buckets(
    archive: BarArchive,
    changed_bars: DataFrame,
    intervals: Sequence[str] = DERIVED_INTERVALS,
    *,
    withdraw: bool = False
) -> int:
    """Recompute the buckets that contain a base bar in ``changed_bars`` and return the number of bars written.

    The base bars must already be in the archive. If a bucket is now missing a price, its existing bar is
    deleted when ``withdraw`` is set and kept otherwise.
    """
    if not intervals:
        return 0
    changed_bars = filter_base_interval(changed_bars)
    buckets = materialize(
        aggregate_affected_buckets(
            archive.scan(get_required_partitions(changed_bars)), changed_bars, intervals
        )
    )
    return archive.upsert(
        drop_incomplete(buckets),
        buckets.filter(~has_all_prices()) if withdraw else None,
    )


def rebuild_derived(
    archive: BarArchive, intervals: Sequence[str] = DERIVED_INTERVALS
) -> int:
    """Rebuild ``intervals`` from the full base history and return the number of bars written.

    Stored bars of those intervals are deleted if their bucket no longer produces a bar.
    """
    if not intervals:
        return 0
    archive.recover()
    stored = archive.read()
    derived = materialize(roll_up(stored, intervals))
    existing_keys = stored.filter(col("interval").isin(*intervals)).select(*BAR_KEY)
    return archive.upsert(
        derived,
        withdrawn=checkpoint(existing_keys.join(derived, list(BAR_KEY), "left_anti")),
    )
