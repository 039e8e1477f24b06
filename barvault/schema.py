"""Schemas and column groups shared by the operators. All times are UTC epoch milliseconds."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()


def record(*parents: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``parents`` followed by ``fields``."""
    parent_fields = [field for parent in parents for field in parent]
    return StructType(
        parent_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


SERIES_SCHEMA = record(symbol=TEXT, interval=TEXT)

# Raw kline fields, in source order.
KLINE_SCHEMA = record(
    open_time=INTEGER,
    open=NUMBER,
    high=NUMBER,
    low=NUMBER,
    close=NUMBER,
    volume=NUMBER,
    close_time=INTEGER,
    quote_asset_volume=NUMBER,
    number_of_trades=INTEGER,
    taker_buy_base_asset_volume=NUMBER,
    taker_buy_quote_asset_volume=NUMBER,
)

BAR_SCHEMA = record(SERIES_SCHEMA, KLINE_SCHEMA)

# A delivery is a received bar, identified by its request (batch_id) and its position in the response (pos).
DELIVERY_SCHEMA = record(record(batch_id=INTEGER, pos=INTEGER), BAR_SCHEMA)

REQUEST_SCHEMA = record(
    record(batch_id=INTEGER, run_id=INTEGER),
    SERIES_SCHEMA,
    reason=TEXT,
    start_ms=INTEGER,
    end_ms=INTEGER,
    fetched_at_ms=INTEGER,
)

PAGE_SCHEMA = record(REQUEST_SCHEMA, body=TEXT)

REJECTED_PAGE_SCHEMA = record(
    record(batch_id=INTEGER), SERIES_SCHEMA, verdict=TEXT, body=TEXT
)

# A valid page produces one row per kline; any other page produces a single row with null kline fields.
DECODED_SCHEMA = record(DELIVERY_SCHEMA, verdict=TEXT, body=TEXT)

RANGE_SCHEMA = record(
    record(range_id=INTEGER),
    SERIES_SCHEMA,
    start_ms=INTEGER,
    end_ms=INTEGER,
    reason=TEXT,
)

# Per-series progress, persisted between runs.
STATE_SCHEMA = record(
    SERIES_SCHEMA,
    backfill_cursor_ms=INTEGER,
    first_open_time_ms=INTEGER,
    last_repaired_through_ms=INTEGER,
    last_rows_written=INTEGER,
    latest_open_time_ms=INTEGER,
    updated_at_ms=INTEGER,
)

SYMBOL_SCHEMA = record(symbol=TEXT)

SERIES_KEY = ("symbol", "interval")
BAR_KEY = (*SERIES_KEY, "open_time")
PARTITION_KEY = (*SERIES_KEY, "year")
PAGE_KEY = ("batch_id", *SERIES_KEY)
DELIVERY_ORDER = ("batch_id", "pos")

BAR_COLUMNS = tuple(BAR_SCHEMA.names)
BAR_VALUE_COLUMNS = tuple(name for name in BAR_COLUMNS if name not in BAR_KEY)
PRICE_COLUMNS = ("open", "high", "low", "close")
MEASURES = tuple(field.name for field in KLINE_SCHEMA if field.dataType == NUMBER)
VOLUME_COLUMNS = tuple(name for name in MEASURES if name not in PRICE_COLUMNS)
REQUIRED_INTEGER_COLUMNS = tuple(
    field.name for field in KLINE_SCHEMA if field.dataType == INTEGER
)

# Values of a request's reason column.
REPAIR, BACKFILL = "repair", "backfill"
