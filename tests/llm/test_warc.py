"""Tests for dictionary-compressed WARC archives. All pages and URLs are synthetic."""

import base64
import hashlib
import random
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from barvault.llm import warc_records
from barvault.llm.warc import (
    ArchiveOptions,
    finish_names,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpora import to_multiset, generate_text, table, with_extra_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def site(page_count):
    rng = random.Random(1)
    menu = generate_text(rng, 150, "bb")
    return [
        (
            n,
            f"http://example.org/{n}",
            f"<nav>{menu}</nav><p>{generate_text(rng, 30, 'cc')}</p>",
        )
        for n in range(page_count)
    ]


def round_trip_archives(spark, folder, rows, **options):
    pages = with_extra_columns(
        table(spark, rows, PAGES_SCHEMA), "payload size original sha1"
    )
    write_archives(pages, folder / "out", NOON, ArchiveOptions(**options))
    return read_archives(folder / "out")


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, folder, join_strategy
):
    rows = site(30) + [
        (n, f"http://example.org/{n}", "<p>the same</p>") for n in range(30, 60)
    ]
    rows += [
        (60, None, None),
        (61, "", ""),
        (None, "x", "<p>the same</p>"),
        (62, "x", "é" * 2_000_000),
        rows[0],
    ]
    rows += [
        (
            63,
            "http://example.org/a b\r\nWARC-Type: forged",
            "\r\n\r\nWARC/1.1\r\n\r\n\x00",
        )
    ]
    records = round_trip_archives(spark, folder, rows)

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        latest_id = max(
            id_
            for id_, _, other_html in rows
            if id_ is not None and (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            *(("response", None) if page_id == latest_id else ("revisit", latest_id)),
        )

    index_df = resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert to_multiset(index_df) == to_multiset(
        build_expected_row(page_id, html) for page_id, _, html in rows
    )
    responses = records.filter("record_type = 'response'").collect()
    assert {(row.page_id, row.payload.decode()) for row in responses} <= {
        (row[0], row[2]) for row in rows
    }


def test_files_start_with_dictionary_and_records_decompress_independently(
    spark, folder
):
    records = round_trip_archives(spark, folder, site(300), file_bytes=10_000).collect()
    files = {
        path.name: path.read_bytes()
        for path in Path(folder.path).glob("out/*.warc.zst")
    }
    assert len(records) == 300 and len(files) > 6
    size_without_dictionary = 0
    for record in records:
        data = files[Path(record.path).name]
        magic, length = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + length])
        frame = data[record.offset : record.offset + record.length]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        content = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            content.startswith(b"WARC/1.1\r\n")
            and b"\r\nWARC-Date: 2024-05-01T12:00:00Z\r\n" in content
        )
        size_without_dictionary += len(zstandard.compress(content))
    assert sum(record.length for record in records) < size_without_dictionary / 2


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, folder):
    rows = [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "éé"), (4, "d", "éé")]
    records = round_trip_archives(spark, folder, rows, min_revisit_bytes=4)
    assert [
        row.page_id for row in records.filter("record_type = 'revisit'").collect()
    ] == [3]


def test_write_interrupted_before_rename_loses_no_records(spark, folder, monkeypatch):
    monkeypatch.setattr("barvault.llm.warc.finish_names", lambda _: None)
    assert round_trip_archives(spark, folder, site(40)).count() == 40
    finish_names(folder / "out")
    paths = [row.path for row in read_archives(folder / "out").collect()]
    assert len(paths) == 40 and all(path.endswith(".warc.zst") for path in paths)


def test_truncated_or_corrupted_archive_raises(spark, folder):
    (record,) = round_trip_archives(spark, folder, [(1, None, None)]).collect()
    (data,) = (path.read_bytes() for path in Path(folder.path).glob("out/*.warc.zst"))
    # Deliberately truncate and corrupt the archive.
    end = record.offset + record.length
    with pytest.raises(ValueError, match="cut off"):
        list(warc_records.iter_frames(data[: end - 1]))
    with pytest.raises(zstandard.ZstdError):
        list(warc_records.iter_frames(data[: end - 1] + bytes([data[end - 1] ^ 1])))


def test_empty_input_returns_no_rows(spark, folder):
    assert resolve_revisits(round_trip_archives(spark, folder, [])).collect() == []
