"""Settings for archive maintenance jobs."""

import time
from dataclasses import dataclass, field

from barvault.functions.intervals import (
    BASE_INTERVAL,
    DERIVED_INTERVALS,
    validate_derived_intervals,
)
from barvault.functions.times import DAY_MS

# Maximum number of bars the source returns per request.
PAGE_SIZE = 1000


def current_time_ms() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. Invalid values raise ``ValueError`` before any data is processed.

    Attributes:
        now_ms: Reference time for the run. Pass it explicitly for reproducible results.
        base_interval: Interval ingested from the source. Only ``1m`` is supported.
        derived_intervals: Intervals to keep in sync with the base bars; may be empty.
        repair_lookback_days: Lookback window in which incoming bars overwrite stored ones. ``None`` disables repair.
        backfill_pages: Maximum pages of missing history to backfill per symbol per run. 0 disables backfill.
        page_size: Number of bars per page.
    """

    now_ms: int = field(default_factory=current_time_ms)
    base_interval: str = BASE_INTERVAL
    derived_intervals: tuple[str, ...] = DERIVED_INTERVALS
    repair_lookback_days: int | None = 3
    backfill_pages: int = 2
    page_size: int = PAGE_SIZE

    def __post_init__(self) -> None:
        if self.base_interval != BASE_INTERVAL:
            raise ValueError(
                f"the base interval must be {BASE_INTERVAL!r}, not {self.base_interval!r}"
            )
        if (self.repair_lookback_days or 0) < 0 or self.backfill_pages < 0:
            raise ValueError(
                "repair_lookback_days and backfill_pages must not be negative"
            )
        if self.page_size < 1:
            raise ValueError("page_size must be at least 1")
        object.__setattr__(
            self,
            "derived_intervals",
            validate_derived_intervals(self.derived_intervals),
        )

    @property
    def repair_window(self) -> tuple[int, int] | None:
        """Inclusive range of open times to repair, or ``None`` if repair is disabled."""
        if self.repair_lookback_days is None:
            return None
        return self.now_ms - self.repair_lookback_days * DAY_MS, self.now_ms

    @property
    def backfill_allowance(self) -> int:
        """Maximum number of bars to backfill per symbol per run."""
        return self.backfill_pages * self.page_size
