"""Predicates and helper expressions for bar columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from barvault.schema import BAR_VALUE_COLUMNS, MEASURES, PRICE_COLUMNS


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row. Conditions must not be null."""
    return reduce(operator.add, (condition.cast("long") for condition in conditions))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def bar_values() -> Column:
    """Pack a bar's ten value columns into a struct for null-safe comparison."""
    return struct(*BAR_VALUE_COLUMNS)


def has_all_prices() -> Column:
    """Return true if open, high, low and close are all non-null."""
    return all_of(col(name).isNotNull() for name in PRICE_COLUMNS)


def null_measures() -> Column:
    """Count the null prices and volumes in each bar."""
    return count_true(col(name).isNull() for name in MEASURES)
