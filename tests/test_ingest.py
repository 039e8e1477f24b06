"""Tests for parsing raw pages into typed bars. The malformed pages and cells here are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barvault.functions.klines import require_integer, to_integer, to_measure
from barvault.location import Location
from barvault.operators import ingest
from barvault.plans.intake import InvalidPageError, ingest_pages, validate_pages
from barvault.queries.pages import kline_page_scan, kline_project
from barvault.schema import DELIVERY_SCHEMA, KLINE_SCHEMA, REJECTED_PAGE_SCHEMA
from barvault.sources.landed_pages import read_landed_pages
from tests.builders import (
    bar,
    body,
    list_data_files,
    write_landed_page,
    pages,
    get_physical_plan,
    values,
)
from tests.comparison import read_pandas_table

KLINE = '[1500000000000, "12.50000000", "13", 12, " 1.275e1 ", "2", "1500000059999", "25.5", 3, "1", "12.75", "0"]'


def apply_converter(spark, converter, texts):
    return list(
        spark.range(1)
        .select(*[converter(lit(text).cast("string")) for text in texts])
        .first()
    )


def test_kline_is_parsed_into_typed_bar(spark, folder):
    result = ingest_pages(pages(spark, {7: f"[{KLINE}]"}), folder / "decoded")
    assert result.deliveries.schema == DELIVERY_SCHEMA
    assert [tuple(row) for row in result.deliveries.collect()] == [
        (
            7,
            0,
            "AAA",
            "1m",
            1500000000000,
            12.5,
            13.0,
            12.0,
            12.75,
            2.0,
            1500000059999,
            25.5,
            3,
            1.0,
            12.75,
        )
    ]


def test_to_measure_parses_finite_decimals_or_returns_null(spark):
    valid = {
        "1": 1.0,
        "-1.5": -1.5,
        " 2.5 ": 2.5,
        "1E3": 1000.0,
        "1e-3": 0.001,
        ".5": 0.5,
        "5.": 5.0,
        "+2": 2.0,
    }
    invalid = [
        "",
        " ",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "1d",
        "1f",
        "3,5",
        "1.2.3",
        "0x1p3",
        "1 2",
        "--",
        "e",
        None,
    ]
    assert apply_converter(spark, to_measure, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_to_integer_parses_plain_64_bit_integers_or_returns_null(spark):
    valid = {
        "0": 0,
        "-7": -7,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [str(2**63), "2.0", "1e3", "+7", " 7", "7\n", "-", "", "7L", None]
    assert apply_converter(spark, to_integer, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize("text", ["abc", None])
def test_require_integer_raises_on_invalid_input(spark, text):
    with pytest.raises(PySparkException, match="open_time must be a 64-bit integer"):
        apply_converter(spark, lambda col: require_integer(col, "open_time"), [text])


def test_validate_pages_classifies_pages_and_quarantines_invalid_ones(spark, folder):
    cases = [
        (f"[{KLINE},\n{KLINE}]", "ok", 2, 0),
        ('[[0, "x", null, 1, 1, 1, 59999, 1, 1]]', "ok", 1, 4),
        ("[]", "empty", 0, None),
        (f"[{KLINE}, [0, 1, 1]]", "bad_integer", 2, None),
        (f"[{KLINE}][{KLINE}]", "malformed", None, None),
        (f"[{KLINE}], []]", "malformed", None, None),
        (f"[{KLINE}, null]", "malformed", None, None),
        (KLINE, "malformed", None, None),
        (None, "malformed", None, None),
    ]
    validation_df = validate_pages(
        pages(spark, {n: case[0] for n, case in enumerate(cases)}),
        folder / "quarantine",
    )
    assert values(validation_df, *validation_df.columns) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]
    quarantined_df = (folder / "quarantine").read_table(REJECTED_PAGE_SCHEMA)
    assert (
        values(quarantined_df, "batch_id", "body", "verdict")
        == [(n, *case[:2]) for n, case in enumerate(cases)][3:]
    )


def test_ingest_reports_page_counts_and_rejected_pages(spark, caplog):
    result = ingest_pages(
        pages(spark, {1: body([bar(0), bar(0)]), 2: "[]", 3: "{}", 4: None})
    )
    assert (result.pages_used, result.pages_rejected, result.rows_received) == (4, 2, 2)
    assert values(result.rejected, "batch_id") == [3, 4]
    assert "rejected 2 of 4 pages" in caplog.text


def test_strict_mode_fails_before_writing(spark, folder):
    assert (
        ingest_pages(
            pages(spark, {1: body([bar(0)]), 2: "[]"}), strict=True
        ).rows_received
        == 1
    )
    with pytest.raises(InvalidPageError, match="batch 2"):
        ingest_pages(
            pages(spark, {1: body([bar(0)]), 2: "[["}), folder / "decoded", strict=True
        )
    assert not list_data_files(folder.path)


def test_landed_page_metadata_is_parsed_from_file_path(folder):
    write_landed_page(folder.path, "A+B é/1m/12.json", f"[\n{KLINE},\n{KLINE}\n]\n")
    write_landed_page(folder.path, "007/1d/3.json", f"[{KLINE}]")
    write_landed_page(folder.path, "007/1d/4.json.part", "[[")
    actual = values(
        ingest_pages(read_landed_pages(folder)).deliveries,
        "batch_id",
        "pos",
        "symbol",
        "interval",
    )
    assert actual == [
        (3, 0, "007", "1d"),
        (12, 0, "A+B é", "1m"),
        (12, 1, "A+B é", "1m"),
    ]


def test_ingest_rejects_empty_files_and_reads_hidden_symbol_folders(folder):
    for name in ("AAA/1m/1.json", "_AA/1m/3.json", ".AA/1m/4.json"):
        write_landed_page(folder.path, name, f"[{KLINE}]")
    for name in ("AAA/1m/2.json", "_A %é/1m/5.json"):
        write_landed_page(folder.path, name, "")
    result = ingest_pages(read_landed_pages(folder))
    assert values(result.deliveries, "batch_id", "symbol") == [
        (1, "AAA"),
        (3, "_AA"),
        (4, ".AA"),
    ]
    assert values(result.rejected, "batch_id", "symbol") == [(2, "AAA"), (5, "_A %é")]
    assert values(result.rejected, "verdict") == ["malformed"] * 2
    with pytest.raises(InvalidPageError):
        ingest_pages(read_landed_pages(folder), strict=True)


def test_batch_id_filter_skips_files_outside_range(folder):
    write_landed_page(folder.path, "AAA/1m/1.json", f"[{KLINE}]")
    write_landed_page(folder.path, "AAA/1m/2.json", "[]")
    # The first file exceeds this size limit, so reading it would fail the job.
    session = folder.spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 10)
    pages_df = read_landed_pages(Location(session, folder.path))
    assert values(pages_df.where(F.col("batch_id").between(2, 9)), "body") == ["[]"]


def test_empty_landing_folder_yields_no_pages(folder):
    assert ingest_pages(read_landed_pages(folder)).pages_used == 0


def test_cast_integers_raises_on_invalid_value(spark):
    raw_df = spark.createDataFrame(
        [("1", "2", "3"), ("1", "2", "3.0")],
        ["open_time", "close_time", "number_of_trades"],
    )
    with pytest.raises(PySparkException, match="number_of_trades"):
        ingest.cast_integers(raw_df).collect()


def test_page_bodies_are_parsed_once_without_python_udfs(spark, sample_root):
    raw_df = spark.read.parquet(str(sample_root / "sf0.001" / "kline_pages.parquet"))
    plan = get_physical_plan(ingest.get_accepted_rows(ingest.decode_pages(raw_df)))
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_extracted_cells_match_source_json(spark, data_dir):
    def cell_matches(text, expected):
        return (
            text == expected
            if expected is None or isinstance(expected, str)
            else json.loads(text) == expected
        )

    bodies = read_pandas_table(data_dir, "kline_pages").set_index("batch_id")["body"]
    scanned_rows = kline_page_scan(spark, data_dir).collect()
    klines_by_batch = {
        batch_id: json.loads(bodies[batch_id])
        for batch_id in {row.batch_id for row in scanned_rows}
    }
    assert len(scanned_rows) == sum(map(len, klines_by_batch.values())) > 0
    for row in scanned_rows:
        kline = klines_by_batch[row.batch_id][row.pos]
        assert row.cells == len(kline) and all(
            map(cell_matches, json.loads(row.kline), kline)
        )

    projected_rows = kline_project(spark, data_dir).collect()
    assert len(projected_rows) == len(scanned_rows)
    for row in projected_rows:
        padded_kline = klines_by_batch[row.batch_id][row.pos] + [None] * len(
            KLINE_SCHEMA
        )
        assert all(
            cell_matches(row[name], cell)
            for name, cell in zip(KLINE_SCHEMA.names, padded_kline)
        )
