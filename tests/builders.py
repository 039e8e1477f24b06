"""Helpers for building test data."""

import json
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barvault.schema import (
    BAR_SCHEMA,
    DELIVERY_SCHEMA,
    KLINE_SCHEMA,
    MEASURES,
    PAGE_SCHEMA,
    STATE_SCHEMA,
    SYMBOL_SCHEMA,
)

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000


def at(iso_timestamp: str) -> int:
    """Convert an ISO date or timestamp in UTC to epoch milliseconds."""
    return (
        int(datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp())
        * 1000
    )


def bar(open_time: int, symbol: str = "AAA", **values: object) -> dict:
    """Build a one-minute bar whose prices, volumes and trade count default to 1."""
    key = {"symbol": symbol, "interval": "1m", "open_time": open_time}
    return (
        key
        | dict.fromkeys(MEASURES, 1.0)
        | {"close_time": open_time + 59_999, "number_of_trades": 1}
        | values
    )


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    )


def bars(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of bars."""
    return table(spark, BAR_SCHEMA, rows)


def feed(spark: SparkSession, batches: dict[int, Iterable[dict]]) -> DataFrame:
    """Create a DataFrame of deliveries from a mapping of batch id to bars."""
    rows = [
        {"batch_id": batch_id, "pos": pos} | row
        for batch_id, batch_bars in batches.items()
        for pos, row in enumerate(batch_bars)
    ]
    return table(spark, DELIVERY_SCHEMA, rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def symbols(spark: SparkSession, *names: str) -> DataFrame:
    """Create a DataFrame of tracked symbols."""
    return table(spark, SYMBOL_SCHEMA, [{"symbol": name} for name in names])


def state(spark: SparkSession, **state_by_symbol: dict) -> DataFrame:
    """Create a state DataFrame for the given symbols' base (1m) series."""
    return table(
        spark,
        STATE_SCHEMA,
        [
            {"symbol": symbol, "interval": "1m"} | row
            for symbol, row in state_by_symbol.items()
        ],
    )


def body(rows: Iterable[dict]) -> str:
    """Serialize bars as a JSON response body in the source's format."""
    return json.dumps(
        [[*(row[name] for name in KLINE_SCHEMA.names), "0"] for row in rows]
    )


def pages(spark: SparkSession, bodies: dict[int, str | None]) -> DataFrame:
    """Create a DataFrame of base (1m) pages for symbol AAA from a mapping of batch id to response body."""
    rows = [
        {"batch_id": batch_id, "symbol": "AAA", "interval": "1m", "body": text}
        for batch_id, text in bodies.items()
    ]
    return table(spark, PAGE_SCHEMA, rows)


def write_landed_page(folder: str, relative_path: str, text: str) -> None:
    """Write a page to the landing folder as a fetcher would."""
    path = Path(folder, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def list_data_files(folder: str) -> set[str]:
    """Return the relative paths of the Parquet files under a folder."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the untruncated physical plan of a DataFrame."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
