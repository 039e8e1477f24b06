"""Interval labels, interval widths and time buckets for derived bars."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import add_months, lit, stack, trunc, when

from barvault.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    WEEK_MS,
    Operand,
    column,
    date_start_ms,
    floor_to,
    utc_date,
    reduce_to_gregorian_cycle,
)

BASE_INTERVAL = "1m"

# Intervals that can be derived from base bars, ordered from finest to coarsest.
DERIVED_INTERVALS = ("5m", "10m", "30m", "1h", "1d", "1w", "1mo", "1yr")

# Intervals with a fixed width.
FIXED_INTERVALS = tuple("1s 1m 3m 5m 10m 15m 30m 1h 2h 4h 6h 8h 12h 1d 3d 1w".split())

_UNIT_MS = {"s": SECOND_MS, "m": MINUTE_MS, "h": HOUR_MS, "d": DAY_MS, "w": WEEK_MS}
_CALENDAR_UNITS = {"1mo": ("month", 1), "1yr": ("year", 12)}
_FIRST_MONDAY_MS = 4 * DAY_MS


def width_ms(interval: str) -> int:
    """Return a fixed interval's width in milliseconds. Raise ``ValueError`` for calendar or unknown intervals."""
    if interval not in FIXED_INTERVALS:
        raise ValueError(f"interval {interval!r} has no fixed width")
    return int(interval[:-1]) * _UNIT_MS[interval[-1]]


def interval_width_ms(interval: Column | str = "interval") -> Column:
    """The width of each row's interval label, or null where it has no fixed width."""
    interval_col = column(interval)
    width = when(interval_col == BASE_INTERVAL, MINUTE_MS)
    for label in FIXED_INTERVALS:
        if label != BASE_INTERVAL:
            width = width.when(interval_col == label, width_ms(label))
    return width.cast("long")


def validate_derived_intervals(intervals: Iterable[str]) -> tuple[str, ...]:
    """Deduplicate derived intervals and sort them finest first. Raise ``ValueError`` for unsupported ones."""
    requested = set(intervals)
    if unknown := requested.difference(DERIVED_INTERVALS):
        raise ValueError(
            f"cannot derive {sorted(unknown)}; choose from {list(DERIVED_INTERVALS)}"
        )
    return tuple(interval for interval in DERIVED_INTERVALS if interval in requested)


def bucket_start(time_ms: Operand, interval: str) -> Column:
    """Truncate a timestamp to its bucket start. Weeks start on Monday; months and years follow the calendar."""
    if interval in _CALENDAR_UNITS:
        unit, _ = _CALENDAR_UNITS[interval]
        reduced_ms = reduce_to_gregorian_cycle(time_ms)
        return (
            column(time_ms)
            - reduced_ms
            + date_start_ms(trunc(utc_date(reduced_ms), unit))
        )
    if interval == "1w":
        return floor_to(column(time_ms) - _FIRST_MONDAY_MS, WEEK_MS) + _FIRST_MONDAY_MS
    return floor_to(time_ms, width_ms(interval))


def bucket_length_ms(
    start_ms: Operand = "open_time", interval: Column | str = "interval"
) -> Column:
    """Return the full duration of each row's bucket. For months and years, it depends on the start date."""
    length = interval_width_ms(interval)
    start_ms = reduce_to_gregorian_cycle(start_ms)
    for label, (_, months) in _CALENDAR_UNITS.items():
        end_ms = date_start_ms(add_months(utc_date(start_ms), months))
        length = when(column(interval) == label, end_ms - start_ms).otherwise(length)
    return length


def explode_buckets(time_ms: Operand, intervals: Iterable[str]) -> Column:
    """Generate one ``(interval, bucket)`` row per interval for the buckets containing a timestamp."""
    stack_args = [
        arg
        for interval in intervals
        for arg in (lit(interval), bucket_start(time_ms, interval))
    ]
    return stack(lit(len(stack_args) // 2), *stack_args).alias("interval", "bucket")
