"""Helpers for comparing Spark results with DuckDB or pandas reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "stored_bars",
    "feed_bars",
    "feed_batches",
    "kline_pages",
    "fetch_ranges",
    "series_state",
    "tracked_symbols",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | pd.DataFrame
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point rounding."""
    actual = _normalize_arrow_table(actual)
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, actual.schema, preserve_index=False)
    expected = _normalize_arrow_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-13,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _normalize_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with nullable columns and timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, dtypes)))


def read_pandas_table(
    data_dir: str, name: str, *, base_only: bool = False
) -> pd.DataFrame:
    """Read an input table into pandas, keeping only 1m rows if ``base_only`` is set."""
    pdf = pd.read_parquet(Path(data_dir, f"{name}.parquet"))
    return pdf[pdf["interval"] == "1m"] if base_only else pdf
