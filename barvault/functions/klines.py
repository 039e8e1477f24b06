"""Parse raw pages. A page is a JSON array of klines, each an array of numbers and numeric strings."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    format_string,
    from_json,
    get,
    lit,
    octet_length,
    raise_error,
    size,
    when,
)

from barvault.schema import KLINE_SCHEMA

# Spark's casts validate numeric syntax but are too permissive: they accept "1d", "+7" and "0x1p3".
_INTEGER_TEXT = r"\A-?[0-9]+\z"
_DECIMAL_CHARACTERS = r"\A[-+.0123456789eE ]*+\z"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_envelope(body: Column) -> Column:
    """Parse a response body with an end marker appended; ``extract_klines`` unwraps the result.

    Spark's parser stops after the first JSON value, so two concatenated responses would be accepted as one.
    The marker directly follows the first value only if there is no trailing content. It encodes the body's
    length so that content inside the body is not accidentally mistaken for the marker.
    """
    wrapped = concat(lit("["), body, lit(",[["), _end_marker(body), lit("]]]"))
    return from_json(wrapped, "array<array<array<string>>>", _STRICT_JSON)


def extract_klines(envelope: Column, body: Column) -> Column:
    """Return a page's klines as string arrays, or null if the body is not a single JSON array of arrays."""
    klines = get(envelope, 0)
    is_complete = (size(envelope) == 2) & (
        get(envelope, 1) == array(array(_end_marker(body)))
    )
    return when(is_complete & forall(klines, lambda kline: kline.isNotNull()), klines)


def _end_marker(body: Column) -> Column:
    return octet_length(body).cast("string")


def cell(kline: Column, field: str) -> Column:
    """Return a kline field as a string, or null if the kline is too short."""
    return get(kline, KLINE_SCHEMA.names.index(field))


def to_measure(text: Column) -> Column:
    """Parse a price or volume as a double. Return null unless it is a finite decimal number."""
    number = text.try_cast("double")
    return when(
        (F.abs(number) <= sys.float_info.max) & text.rlike(_DECIMAL_CHARACTERS), number
    )


def to_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer. Return null for invalid input."""
    return when(text.rlike(_INTEGER_TEXT), text.try_cast("long"))


def require_integer(text: Column, field: str) -> Column:
    """Parse like ``to_integer``, but fail the job on an invalid or missing value."""
    error_message = format_string(f"{field} must be a 64-bit integer, got %s", text)
    return coalesce(to_integer(text), raise_error(error_message))
