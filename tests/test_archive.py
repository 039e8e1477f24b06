"""Tests for the partitioned archive, its import/export format and its metadata tables."""

import json
import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from barvault.operators.filters import filter_time_range, with_year
from barvault.plans.publish import PublicFolder, publish_changes
from barvault.schema import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, STATE_SCHEMA
from barvault.scratch import create_scratch_folder, scratch_scope, get_shared_folder
from barvault.sources.archive import BarArchive
from barvault.sources.arrow_files import ArrowFolder
from barvault.sources.bookkeeping import AppendLog
from barvault.sources.partitions import PartitionedTable
from barvault.sources.year_files import (
    export_year_files,
    import_state_file,
    import_year_files,
)
from tests.builders import (
    MINUTE,
    at,
    bar,
    bars,
    list_data_files,
    feed,
    write_landed_page,
    state,
    symbols,
    values,
)
from tests.comparison import assert_same_rows

NEW_YEAR_MS = at("2025-01-01")


@pytest.fixture
def archive(vault) -> BarArchive:
    return vault.bars


def make_shuffled_minute_bars(count: int) -> list[dict]:
    return [
        bar(NEW_YEAR_MS + i * MINUTE)
        for i in random.Random(count).sample(range(-count, count), count)
    ]


def assert_files_in_time_order(folder: str) -> None:
    for name in list_data_files(folder):
        times = (
            pq.ParquetFile(Path(folder, name))
            .read(["open_time"])["open_time"]
            .to_pylist()
        )
        assert times == sorted(set(times))


def test_missing_archive_reads_as_empty_and_empty_input_writes_nothing(spark, archive):
    assert archive.upsert(bars(spark, [])) == 0
    assert not archive.location.exists()
    assert_same_rows(
        archive.read(symbols(spark, "AAA"), ["1m"], [2024]), bars(spark, [])
    )
    archive.create(bars(spark, []))
    assert archive.location.glob("*") == []
    assert archive.read().isEmpty()


def test_partition_values_round_trip(spark, archive):
    input_df = bars(
        spark,
        [
            bar(-1, symbol, interval="1d")
            for symbol in ("007", "a/b=c", "A ", "a ", "", "%41", "é")
        ],
    )
    archive.create(input_df)
    archive.upsert(input_df)
    assert_same_rows(archive.read(), input_df)


def test_create_fails_if_archive_exists(spark, archive):
    archive.create(bars(spark, [bar(0)]))
    with pytest.raises(AnalysisException, match="already exists"):
        archive.create(bars(spark, [bar(MINUTE)]))


def test_each_partition_is_one_file_sorted_by_time(spark, archive):
    archive.create(bars(spark, make_shuffled_minute_bars(500)).repartition(4))
    assert_files_in_time_order(archive.location.path)
    archive.upsert(
        bars(spark, make_shuffled_minute_bars(700)).repartition(4),
        withdrawn=bars(spark, [bar(NEW_YEAR_MS + 1)]),
    )
    assert_files_in_time_order(archive.location.path)
    partition_dirs = sorted(
        str(Path(name).parent) for name in list_data_files(archive.location.path)
    )
    assert partition_dirs == [
        "symbol=AAA/interval=1m/year=2024",
        "symbol=AAA/interval=1m/year=2025",
    ]


@pytest.mark.parametrize("max_incoming", [3, 4])
def test_upsert_replaces_rows_with_latest_delivery_in_affected_partitions_only(
    spark, archive, monkeypatch, max_incoming
):
    monkeypatch.setattr(
        "barvault.sources.archive.MAX_INCOMING_PER_PARTITION", max_incoming
    )
    archive.create(bars(spark, [bar(0), bar(MINUTE), bar(NEW_YEAR_MS), bar(0, "BBB")]))
    files_before = list_data_files(archive.location.path)
    feed_df = feed(
        spark,
        {
            2: [bar(0, open=3.0), bar(0, open=4.0, close=None)],
            1: [bar(2 * MINUTE), bar(0, open=2.0)],
        },
    )
    for _ in range(2):
        assert archive.upsert(feed_df) == 4
        assert values(
            archive.read(symbols(spark, "AAA"), years=[1970]),
            "open_time",
            "open",
            "close",
        ) == [
            (0, 4.0, None),
            (MINUTE, 1.0, 1.0),
            (2 * MINUTE, 1.0, 1.0),
        ]
    replaced_files = files_before - list_data_files(archive.location.path)
    assert [str(Path(name).parent) for name in replaced_files] == [
        "symbol=AAA/interval=1m/year=1970"
    ]


def test_late_page_does_not_overwrite_newer_rows_when_delivery_order_is_tracked(
    spark, archive
):
    archive.create(bars(spark, [bar(0), bar(MINUTE)]))
    ordered_archive = BarArchive(archive.location, keeps_delivery_order=True)
    ordered_archive.upsert(feed(spark, {9: [bar(0, open=9.0)]}))
    ordered_archive.upsert(feed(spark, {-3: [bar(0, open=3.0), bar(MINUTE, open=3.0)]}))
    assert values(archive.read(), "open_time", "open") == [(0, 9.0), (MINUTE, 3.0)]


def test_upsert_deletes_withdrawn_bars_even_if_partition_becomes_empty(spark, archive):
    archive.create(bars(spark, [bar(0), bar(MINUTE), bar(NEW_YEAR_MS)]))
    archive.upsert(bars(spark, []), withdrawn=bars(spark, [bar(0), bar(NEW_YEAR_MS)]))
    assert values(archive.read(), "open_time") == [MINUTE]
    archive.upsert(bars(spark, [bar(NEW_YEAR_MS)]))
    assert values(archive.read(), "open_time") == [MINUTE, NEW_YEAR_MS]


def test_reads_and_upserts_prune_unrelated_partitions(spark, archive):
    archive.create(
        bars(spark, [bar(NEW_YEAR_MS), bar(0), bar(0, "BBB"), bar(0, interval="5m")])
    )
    for name in list_data_files(archive.location.path):
        if "year=1970" in name:
            # Deliberately corrupt these files so that any attempt to read them fails.
            write_landed_page(archive.location.path, name, "not a Parquet file")
    archive.upsert(bars(spark, [bar(NEW_YEAR_MS + MINUTE)]))
    assert archive.read(symbols(spark, "AAA", "AAA"), ["1m"], [2025, 2031]).count() == 2
    assert values(
        filter_time_range(archive.scan(), NEW_YEAR_MS, 2**63 - 1), "open_time"
    ) == [NEW_YEAR_MS, NEW_YEAR_MS + MINUTE]


def test_scan_lists_only_requested_partitions(spark, archive):
    archive.create(
        bars(
            spark,
            [
                bar(NEW_YEAR_MS),
                bar(0),
                bar(0, "BBB"),
                bar(0, "a,{b}"),
                bar(0, interval="5m"),
            ],
        )
    )
    scanned_df = archive.scan(
        with_year(bars(spark, [bar(0), bar(0, "a,{b}"), bar(0, "ABSENT")]))
    )
    assert len(scanned_df.inputFiles()) == 2
    assert values(scanned_df, *BAR_KEY) == [("AAA", "1m", 0), ("a,{b}", "1m", 0)]
    # The glob patterns for all three symbols match the first symbol's partition directory.
    assert values(archive.read(symbols(spark, "BBB", "BBB ", "")), "symbol") == ["BBB"]


def test_path_with_glob_characters_raises_instead_of_reading_as_empty(spark, folder):
    archive = BarArchive(folder / "[bars]")
    archive.create(bars(spark, [bar(0)]))
    with pytest.raises(ValueError, match="pattern"):
        archive.upsert(bars(spark, [bar(MINUTE)]))


def test_matching_falls_back_to_join_above_partition_limit(spark, folder):
    table = PartitionedTable(folder / "table", BAR_SCHEMA, ["symbol"])
    table.create(bars(spark, [bar(0, symbol) for symbol in "ABCD"]))
    assert values(table.matching(symbols(spark, *"AABX"), max_named=2), "symbol") == [
        "A",
        "B",
    ]


@pytest.mark.parametrize("max_named", [1, 9])
def test_matching_filters_partitions_by_inclusive_lower_bound(spark, folder, max_named):
    table = PartitionedTable(folder / "table", BAR_SCHEMA, ["symbol", "open_time"])
    table.create(
        bars(spark, [bar(time, symbol) for time in (-1, 5, 9) for symbol in "ABC"])
    )
    matched_df = table.matching(
        bars(spark, [bar(-1, "A"), bar(5, "A"), bar(6, "B")]),
        max_named,
        onward="open_time",
    )
    assert values(matched_df, "symbol", "open_time") == [
        ("A", -1),
        ("A", 5),
        ("A", 9),
        ("B", 9),
    ]


def test_upsert_recovers_from_interrupted_partition_swap_without_data_loss(
    spark, archive
):
    # Simulate two crashed writes: one after deleting the old "A b" partition, the other before committing.
    archive.create(bars(spark, [bar(0, "KEPT")]))
    staged_rows = [bar(0, "A b"), bar(MINUTE, "A b"), bar(0, "KEPT", close=2.0)]
    BarArchive(archive.location / ".spark-staging-1").create(bars(spark, staged_rows))
    BarArchive(archive.location / ".spark-staging-2").create(
        bars(spark, [bar(0, "PARTIAL")])
    )
    (archive.location / ".spark-staging-2" / "_temporary").make_folder()

    archive.upsert(bars(spark, [bar(MINUTE, "A b")]))
    actual = values(archive.read(), "symbol", "open_time", "close")
    assert actual == [("A b", 0, 1.0), ("A b", MINUTE, 1.0), ("KEPT", 0, 1.0)]


def test_recover_completes_partial_partition_move(spark, folder):
    table, staging_table = (
        PartitionedTable(folder / name, BAR_SCHEMA, ["symbol"])
        for name in ("t", "t/.spark-staging-1")
    )
    staging_table.create(
        bars(spark, [bar(i * MINUTE) for i in range(4)]).repartitionByRange(
            2, "open_time"
        )
    )
    # Simulate a crash after moving one of two files on a store without directory renames.
    moved_file, _ = sorted(list_data_files(staging_table.location.path))
    (staging_table.location / moved_file).move_to(table.location / moved_file)
    table.recover()
    assert table.read().count() == 4


def test_publish_rewrites_only_changed_files_and_round_trips(spark, folder):
    public_folder = PublicFolder(folder / "public")

    def publish_and_verify(rows, state_df):
        inodes_before = {
            path: path.stat().st_ino for path in Path(folder.path).rglob("*.*")
        }
        result = public_folder.publish(bars(spark, rows), state_df)
        changed_files = {
            path
            for path in Path(folder.path).rglob("*.*")
            if inodes_before.get(path) != path.stat().st_ino
        }
        assert len(changed_files) == result.files.count() + result.state_written
        assert_same_rows(public_folder.bars().drop("path"), bars(spark, rows))
        assert_same_rows(public_folder.state(), state_df)
        return values(result.files, "path"), result.state_written

    initial_rows = [bar(0, open=None), bar(NEW_YEAR_MS), bar(0, "GONE")]
    updated_rows = [bar(0, high=None), bar(NEW_YEAR_MS)]
    updated_state_df = state(spark, AAA={"backfill_cursor_ms": 7}, BLANK={})
    assert len(publish_and_verify(initial_rows, state(spark, AAA={}))[0]) == 3
    assert publish_and_verify(updated_rows, updated_state_df) == (
        ["AAA/1m/1970.parquet", "GONE/1m/1970.parquet"],
        True,
    )
    assert publish_and_verify(updated_rows, updated_state_df) == ([], False)
    assert json.loads(public_folder.state_file.read_text()) == {
        "pairs": {"AAA:1m": {"backfill_cursor_ms": 7}, "BLANK:1m": {}}
    }


def test_exports_use_session_storage_config(spark, folder):
    # Dummy settings and credentials.
    storage_conf = {
        "fs.s3a.access.key": "any",
        "fs.s3a.bucket.bars.access.key": "own",
        "dfs.nameservices": "cluster",
    }
    session = spark.newSession()
    for name, value in storage_conf.items():
        session.conf.set(name, value)
    settings = replace(folder, spark=session).hadoop_settings
    assert (
        ArrowFolder.configured("s3a://bars/public", settings).options["access_key"]
        == "own"
    )
    assert (
        ArrowFolder.configured("hdfs://cluster/public", settings).options[
            "dfs.nameservices"
        ]
        == "cluster"
    )


def test_only_changed_partitions_are_published(spark, archive):
    stored_df = bars(
        spark, [bar(0, close=None), bar(NEW_YEAR_MS), bar(NEW_YEAR_MS + MINUTE)]
    )
    assert values(
        publish_changes(stored_df, feed(spark, {1: [bar(0, close=None)]}), archive),
        "changed",
    ) == [False]
    assert not archive.location.exists()
    publish_changes(
        stored_df,
        feed(spark, {1: [bar(0, close=None), bar(NEW_YEAR_MS, close=None)]}),
        archive,
    )
    assert values(archive.read(), "open_time", "close") == [
        (NEW_YEAR_MS, None),
        (NEW_YEAR_MS + MINUTE, 1.0),
    ]


def test_year_files_are_self_contained_and_sorted(spark, folder):
    target = folder / "year files"
    exported_df = bars(
        spark, [*make_shuffled_minute_bars(25_000), bar(0, "a b+c", interval="1M")]
    ).repartition(4)
    assert [export_year_files(exported_df, target) for _ in range(2)] == [3, 3]
    expected_files = {
        "AAA/1m/2024.parquet",
        "AAA/1m/2025.parquet",
        "a b+c/1M/1970.parquet",
    }
    assert {
        str(path.relative_to(target.path))
        for path in Path(target.path).rglob("*")
        if path.is_file()
    } == expected_files
    assert {
        tuple(pq.read_schema(Path(target.path, name)).names) for name in expected_files
    } == {BAR_COLUMNS}
    assert_files_in_time_order(target.path)
    imported_df = import_year_files(target)
    assert set(values(imported_df.select("path").distinct(), "path")) == expected_files
    assert_same_rows(imported_df.drop("path"), exported_df)


def test_export_escapes_symbols_to_prevent_hidden_files_and_path_traversal(
    spark, folder
):
    exported_df = bars(
        spark, [bar(0, symbol) for symbol in ("..", "../up", "_x", "", "a:b", "%2e2e")]
    )
    assert import_year_files(folder / "export").isEmpty()
    export_year_files(exported_df, folder / "export")
    assert folder.glob("*") == ["export"]
    assert_same_rows(import_year_files(folder / "export").drop("path"), exported_df)


def test_import_state_file_parses_json_into_state_table(folder):
    pairs = {"A:B:1m": {"backfill_cursor_ms": 5, "updated_at_ms": 6}, "C:1h": {}}
    write_landed_page(folder.path, "state.json", json.dumps({"pairs": pairs}, indent=2))
    assert values(import_state_file(folder / "state.json"), *STATE_SCHEMA.names) == [
        ("A:B", "1m", 5, None, None, None, None, 6),
        ("C", "1h", *[None] * 6),
    ]


def test_incomplete_snapshot_is_ignored(spark, vault):
    assert vault.state.read().isEmpty()
    vault.state.replace(state(spark, AAA={}))
    # Simulate the partial file left by a crash during the next write.
    write_landed_page(vault.state.location.path, "00000002/part-0.parquet", "cut off")
    assert values(vault.state.read(), "symbol") == ["AAA"]
    vault.state.replace(vault.state.read().unionByName(state(spark, BBB={})))
    assert values(vault.state.read(), "symbol") == ["AAA", "BBB"]


def test_append_log_is_idempotent_per_load_id(spark, folder):
    log = AppendLog(folder / "log", BAR_SCHEMA)
    for load_id in (0, 1, 1):
        log.append(bars(spark, [bar(0)]), load_id)
    assert values(log.read(), "load", *BAR_KEY) == [
        ("0", "AAA", "1m", 0),
        ("1", "AAA", "1m", 0),
    ]


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first.path != second.path
    assert first.path.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in first.path


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer = create_scratch_folder(spark, "test")
    with scratch_scope():
        inner = create_scratch_folder(spark, "test")
        assert inner.exists()
    assert [
        folder.exists()
        for folder in (outer, inner, create_scratch_folder(spark, "test"))
    ] == [True, False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
