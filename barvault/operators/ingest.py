"""Parse raw pages into typed bars, validating times and trade counts strictly and prices and volumes leniently.

A page is valid if its body is a JSON array of klines that all have a valid open time, close time and
trade count. An invalid page is rejected entirely, because a source that corrupts one of those fields cannot be
trusted on the rest. An invalid price or volume is only set to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    greatest,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from barvault.functions.bars import all_of, count_true, sum_or_zero
from barvault.functions.intervals import (
    BASE_INTERVAL,
    DERIVED_INTERVALS,
    explode_buckets,
    width_ms,
)
from barvault.functions.klines import (
    cell,
    extract_klines,
    parse_envelope,
    require_integer,
    to_integer,
    to_measure,
)
from barvault.functions.times import column, floor_to
from barvault.schema import (
    DELIVERY_SCHEMA,
    KLINE_SCHEMA,
    MEASURES,
    REJECTED_PAGE_SCHEMA,
    REQUIRED_INTEGER_COLUMNS,
    SERIES_KEY,
)

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
BAD_INTEGER = "bad_integer"
OUT_OF_RANGE = "out_of_range"

# About 127 million years. Within this distance of the epoch, buckets, cursors and time differences fit in 64 bits.
MAX_ARCHIVE_TIME_MS = 4 * 10**18

# The earliest timestamp whose year start still fits in 64 bits, rounded up.
_EARLIEST_BUCKETED_MS = -(2**63) + 2**36


def is_rejected() -> Column:
    """Return true for pages that failed validation in ``check_pages``."""
    return col("verdict").isin(MALFORMED, BAD_INTEGER, OUT_OF_RANGE)


def check_pages(pages: DataFrame, *, for_archive: bool = False) -> DataFrame:
    """Parse and validate each page, adding its ``klines`` as string arrays and its ``verdict``.

    With ``for_archive``, also reject pages with an open time more than ``MAX_ARCHIVE_TIME_MS`` from the epoch.
    """
    body, klines = col("body"), col("klines")

    def has_valid_integers(kline: Column) -> Column:
        return all_of(
            to_integer(cell(kline, name)).isNotNull()
            for name in REQUIRED_INTEGER_COLUMNS
        )

    def is_in_range(kline: Column) -> Column:
        return (
            cell(kline, "open_time")
            .try_cast("long")
            .between(-MAX_ARCHIVE_TIME_MS, MAX_ARCHIVE_TIME_MS)
        )

    range_verdict = (
        when(forall(klines, is_in_range), OK).otherwise(OUT_OF_RANGE)
        if for_archive
        else OK
    )
    verdict = (
        when(klines.isNull(), MALFORMED)
        .when(size(klines) == 0, EMPTY)
        .when(forall(klines, has_valid_integers), range_verdict)
        .otherwise(BAD_INTEGER)
    )
    parsed = _with_column_evaluated_once(pages, "envelope", parse_envelope(body))
    unwrapped = parsed.withColumn("klines", extract_klines(col("envelope"), body)).drop(
        "envelope"
    )
    return _with_column_evaluated_once(unwrapped, "verdict", verdict)


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so the optimizer does not inline it into every downstream filter."""
    return df.withColumn(name, explode(array(value)))


def get_rejected_pages(checked_pages: DataFrame) -> DataFrame:
    """Return the rejected pages with their body and verdict, for quarantining."""
    return checked_pages.filter(is_rejected()).select(*REJECTED_PAGE_SCHEMA.names)


def summarise_page_validation(checked_pages: DataFrame) -> DataFrame:
    """Replace ``klines`` with their count and add the number of invalid prices and volumes in each ``OK`` page."""

    def add_invalid_count(acc: Column, kline: Column) -> Column:
        return acc + count_true(
            to_measure(cell(kline, name)).isNull() for name in MEASURES
        )

    bad_measures = when(
        col("verdict") == OK, aggregate("klines", column(0), add_invalid_count)
    )
    return checked_pages.withColumns(
        {"bad_measures": bad_measures, "klines": array_size("klines").cast("long")}
    )


def explode_klines(checked_pages: DataFrame) -> DataFrame:
    """Explode each ``OK`` page into rows with ``pos`` and ``kline``; any other page yields one row with both null.

    The body is retained only for rejected pages.
    """
    klines = when(col("verdict") == OK, col("klines"))
    body = when(is_rejected(), col("body")).alias("body")
    pages = checked_pages.select(
        "batch_id", *SERIES_KEY, "verdict", body, klines.alias("klines")
    )
    exploded = pages.select("*", posexplode_outer("klines").alias("pos", "kline")).drop(
        "klines"
    )
    return exploded.withColumn("pos", col("pos").cast("long"))


def extract_kline_fields(klines: DataFrame) -> DataFrame:
    """Replace ``kline`` with its first eleven fields as named string columns. Any further fields are unused."""
    return klines.withColumns(
        {name: cell(col("kline"), name) for name in KLINE_SCHEMA.names}
    ).drop("kline")


def cast_measures(df: DataFrame) -> DataFrame:
    """Cast prices and volumes to doubles. Invalid values become null and their rows are kept."""
    return df.withColumns({name: to_measure(col(name)) for name in MEASURES})


def cast_integers(df: DataFrame) -> DataFrame:
    """Cast times and trade counts to 64-bit integers. An invalid or missing value fails the job."""
    return df.withColumns(
        {name: require_integer(col(name), name) for name in REQUIRED_INTEGER_COLUMNS}
    )


def decode_pages(pages: DataFrame, *, for_archive: bool = False) -> DataFrame:
    """Decode pages in a single parse. Split the result with ``get_accepted_rows`` and ``get_rejected_pages``."""
    parsed = cast_measures(
        extract_kline_fields(
            explode_klines(check_pages(pages, for_archive=for_archive))
        )
    )
    # check_pages has already validated every integer, so a plain cast is safe.
    return parsed.withColumns(
        {name: col(name).cast("long") for name in REQUIRED_INTEGER_COLUMNS}
    )


def get_accepted_rows(decoded: DataFrame) -> DataFrame:
    """Return the delivery rows of all valid pages, including duplicates."""
    return decoded.filter(col("verdict") == OK).select(*DELIVERY_SCHEMA.names)


def page_counters() -> list[Column]:
    """Return aggregate expressions that count pages and klines in the output of ``decode_pages``."""
    return [
        count_if(coalesce("pos", lit(0)) == 0).alias("pages_used"),
        count_if(is_rejected()).alias("pages_rejected"),
        count("pos").alias("rows_received"),
    ]


def compute_run_totals(checked_pages: DataFrame) -> DataFrame:
    """Count pages used and rejected, klines received, and base plus derived rows to write per ``run_id``.

    Bodies are parsed once. Each page yields one row with a null time for its counters, and one row per
    five-minute bucket containing a base kline. Every derived bucket consists of whole five-minute buckets.
    """

    def floor_to_grain(kline: Column) -> Column:
        time = greatest(
            cell(kline, "open_time").cast("long"), column(_EARLIEST_BUCKETED_MS)
        )
        return floor_to(time, width_ms(DERIVED_INTERVALS[0]))

    is_ok = col("verdict") == OK
    grain_starts = transform("klines", floor_to_grain)
    null_time = array(lit(None).cast("long"))
    times = when(
        is_ok & (col("interval") == BASE_INTERVAL), array_union(null_time, grain_starts)
    ).otherwise(null_time)
    counters = {
        "requests_used": lit(1),
        "pages_rejected": is_rejected().cast("int"),
        "rows_received": when(is_ok, size("klines")),
    }
    exploded = checked_pages.withColumns(counters).select(
        "run_id", "symbol", *counters, explode(times).alias("time")
    )
    bucketed = exploded.select("*", explode_buckets("time", DERIVED_INTERVALS))
    is_counter_row = col("time").isNull() & (col("interval") == DERIVED_INTERVALS[0])
    buckets = bucketed.groupBy("bucket", "run_id", *SERIES_KEY).agg(
        *[F.sum(when(is_counter_row, col(name))).alias(name) for name in counters]
    )
    totals = buckets.groupBy("run_id").agg(
        *[sum_or_zero(name).alias(name) for name in counters],
        count("bucket").alias("derived_buckets")
    )
    return totals.withColumn(
        "rows_written", col("rows_received") + col("derived_buckets")
    )
