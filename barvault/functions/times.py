"""Arithmetic on epoch milliseconds. It is exact, works before 1970 and ignores the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    greatest,
    least,
    lit,
    pmod,
    unix_date,
    year,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The calendar repeats every 400 years. Dates have only 32 bits, so far-off times are first reduced by whole cycles.
GREGORIAN_CYCLE_MS = 146_097 * DAY_MS

# Stands in for "no end". It lies beyond any calendar date and leaves room for sums and differences.
FAR_FUTURE_MS = 2**61

Operand = Column | str | int


def column(value: Operand) -> Column:
    """A column from a column, a column name or a whole number."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value).cast("long")


def floor_to(value: Operand, width: Operand) -> Column:
    """The largest multiple of ``width`` at or below ``value``."""
    value = column(value)
    return value - pmod(value, column(width))


def ceil_to(value: Operand, width: Operand) -> Column:
    """The smallest multiple of ``width`` at or above ``value``."""
    return -floor_to(-column(value), width)


def floor_div(value: Operand, width: Operand) -> Column:
    """``value / width`` rounded down, without passing through a double."""
    return call_function("div", floor_to(value, width), column(width))


def ceil_div(value: Operand, width: Operand) -> Column:
    """``value / width`` rounded up, without passing through a double."""
    return -floor_div(-column(value), width)


def clamp_time_bound(time_ms: Operand) -> Column:
    """A requested bound pulled into the range that is safe to compute with; null means no end."""
    return greatest(
        least(column(time_ms), column(FAR_FUTURE_MS)), column(-FAR_FUTURE_MS)
    )


def utc_date(time_ms: Operand) -> Column:
    """The UTC calendar date of an instant."""
    return date_from_unix_date(floor_div(time_ms, DAY_MS).cast("int"))


def utc_year(time_ms: Operand) -> Column:
    """The UTC calendar year of any instant."""
    cycles = call_function("div", column(time_ms), column(GREGORIAN_CYCLE_MS)).cast(
        "int"
    )
    return year(utc_date(reduce_to_gregorian_cycle(time_ms))) + 400 * cycles


def reduce_to_gregorian_cycle(time_ms: Operand) -> Column:
    """The instant less than 400 years from 1970 that has the same place in the calendar."""
    return column(time_ms) % column(GREGORIAN_CYCLE_MS)


def date_start_ms(date: Column | str) -> Column:
    """The first millisecond of a UTC date."""
    return unix_date(date).cast("long") * DAY_MS
