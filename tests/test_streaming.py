"""Tests that streaming results are independent of micro-batch boundaries, arrival order and redelivery."""

import pytest
from pyspark.errors import StreamingQueryException

from barvault.schema import REQUEST_SCHEMA
from barvault.sources.landed_pages import stream_landed_pages
from barvault.sources.partitions import PartitionedTable
from barvault.streaming.bars import DailyBars, GapMonitor, LatestBars
from barvault.streaming.pages import PageLogger, VaultUpdater
from barvault.streaming.progress import RunProgress
from barvault.streaming.replay import replay
from tests.builders import (
    DAY,
    MINUTE,
    bar,
    bars,
    body,
    list_data_files,
    feed,
    write_landed_page,
    pages,
    symbols,
    table,
    values,
)


def test_pages_are_logged_exactly_once_when_job_fails_after_write(folder):
    class FailingPageLogger(PageLogger):
        def apply(self, batch_df, epoch_id):
            super().apply(batch_df, epoch_id)
            raise InterruptedError

    landing_dir = folder / "landing"
    write_landed_page(landing_dir.path, "AAA/1m/1.json", body([bar(0), bar(MINUTE)]))
    # The malformed page is synthetic.
    write_landed_page(landing_dir.path, "AAA/1m/2.json", "<html>")
    with pytest.raises(StreamingQueryException):
        FailingPageLogger(folder / "job").start(
            stream_landed_pages(landing_dir)
        ).awaitTermination()

    write_landed_page(landing_dir.path, "AAA/1m/3.json", body([bar(0)]))
    job = PageLogger(folder / "job")
    job.start(stream_landed_pages(landing_dir)).awaitTermination()
    assert values(job.log.read(), "batch_id", "pos") == [(1, 0), (1, 1), (3, 0)]
    assert values(job.quarantine.read(), "batch_id", "body") == [(2, "<html>")]


def test_vault_updater_uses_delivery_order_not_arrival_order(spark, vault):
    job = VaultUpdater(vault, symbols(spark, "AAA"), ["1h"], clock=lambda: 42)
    job.apply(pages(spark, {5: body([bar(0, high=2.0)]), 6: None}), 0)
    job.apply(pages(spark, {4: body([bar(0, high=9.0), bar(MINUTE)])}), 1)
    assert values(vault.bars.read(intervals=["1h"]), "high", "volume") == [(2.0, 2.0)]
    assert values(
        vault.state.read(), "first_open_time_ms", "latest_open_time_ms", "updated_at_ms"
    ) == [(0, MINUTE, 42)]
    assert values(vault.quarantine.read(), "batch_id") == [6]


def test_batch_upsert_preserves_delivery_order(spark, vault):
    job = VaultUpdater(vault, symbols(spark, "AAA"), [])
    job.apply(pages(spark, {5: body([bar(0, high=2.0)])}), 0)
    vault.bars.upsert(bars(spark, [bar(MINUTE)]))
    job.apply(pages(spark, {4: body([bar(0, high=9.0)])}), 1)
    assert values(vault.bars.read(), "open_time", "high") == [(0, 2.0), (MINUTE, 1.0)]


def test_follow_handles_empty_files_and_underscore_prefixed_symbols(folder):
    landing_dir = folder / "landing"
    job = PageLogger(folder / "job")
    write_landed_page(landing_dir.path, "_AA/1m/1.json", body([bar(0)]))
    for empty_file in ("AAA/1m/2.json", "_AA/1m/3.json"):
        write_landed_page(landing_dir.path, empty_file, "")
        job.follow(landing_dir).awaitTermination()
    assert values(job.log.read(), "batch_id", "symbol") == [(1, "_AA")]
    assert values(job.quarantine.read(), "batch_id", "verdict") == [
        (2, "malformed"),
        (3, "malformed"),
    ]


def test_derived_bar_is_deleted_when_bucket_price_becomes_null(spark, vault):
    job = VaultUpdater(vault, symbols(spark, "AAA"), ["5m", "1h"])
    job.apply(pages(spark, {1: body([bar(0), bar(5 * MINUTE), bar(400 * DAY)])}), 0)
    job.apply(pages(spark, {2: body([bar(0, low=None), bar(400 * DAY, low=None)])}), 1)
    assert values(vault.bars.read(intervals=["5m", "1h"]), "interval", "open_time") == [
        ("1h", 0),
        ("5m", 5 * MINUTE),
    ]


def test_corrections_update_delete_and_restore_daily_bar(spark, folder):
    job = DailyBars(folder)
    for batch_id, (high, expected) in enumerate(
        [(9.0, [9.0]), (3.0, [3.0]), (None, []), (4.0, [4.0])]
    ):
        job.apply(feed(spark, {batch_id: [bar(0, high=high)]}), batch_id)
        assert values(job.bars(), "high") == expected
        assert len(job.minutes.read().inputFiles()) == job.minutes.read().count() == 1


def test_late_bars_split_shrink_and_close_gaps(spark, folder):
    job = GapMonitor(folder)
    job.add(bars(spark, [bar(0), bar(6 * MINUTE), bar(0, "BBB"), bar(DAY, "BBB")]))
    for epoch_id, (minutes, gaps) in enumerate(
        [([3], [(1, 3), (4, 6)]), ([1, 3], [(2, 3), (4, 6)]), ([2, 4, 5], [])]
    ):
        job.apply(
            feed(spark, {epoch_id: [bar(minute * MINUTE) for minute in minutes]}),
            epoch_id,
        )
        expected = [("AAA", start * MINUTE, end * MINUTE) for start, end in gaps] + [
            ("BBB", MINUTE, DAY)
        ]
        assert values(job.holes(), "symbol", "gap_start", "gap_end") == expected


@pytest.mark.parametrize("instalments", [1, 4])
def test_older_bars_never_overwrite_latest_bar(spark, folder, instalments):
    responses = {1: [bar(DAY, close=1.0), bar(DAY, close=None)]} | {
        batch_id: [bar(batch_id * MINUTE)] for batch_id in range(2, 20)
    }
    job = LatestBars(folder)
    replay(job, feed(spark, responses), instalments=instalments)
    assert values(job.bars(), "open_time", "close") == [(DAY, None)]


def test_progress_matches_requests_to_bars_in_any_arrival_order(spark, folder):
    def make_request(batch_id):
        return {
            "batch_id": batch_id,
            "run_id": 1,
            "reason": "repair",
            "start_ms": 0,
            "end_ms": MINUTE,
        }

    job = RunProgress(folder)
    micro_batches = [
        ([1], {2: [bar(0), bar(DAY)], 9: [bar(0)]}, (1, 1, 0, 0)),
        ([2], {2: [bar(0)]}, (2, 1, 2, 1)),
        ([], {1: [bar(-1)], 2: [bar(0), bar(DAY), bar(MINUTE)]}, (2, 0, 4, 2)),
    ]
    for epoch_id, (requested_ids, responses, expected) in enumerate(micro_batches):
        batch_df = job.prepare(
            table(spark, REQUEST_SCHEMA, map(make_request, requested_ids)),
            feed(spark, responses),
        )
        for _ in range(2):
            job.apply(batch_df, epoch_id)
        assert [tuple(row) for row in job.totals().collect()] == [
            (1, "repair", *expected)
        ]
    assert len(job.arrivals.read().inputFiles()) == 1


def apply_batches(job, asked=(), answered=()):
    """Apply requests for the batch IDs in `asked` and responses for those in `answered`.

    Each response contains one in-range bar and one out-of-range bar.
    """
    spark = job.home.spark
    requests = [
        {
            "batch_id": batch_id,
            "run_id": 1,
            "reason": "repair",
            "start_ms": 0,
            "end_ms": 0,
        }
        for batch_id in asked
    ]
    feed_df = feed(spark, {batch_id: [bar(0), bar(MINUTE)] for batch_id in answered})
    job.apply(job.prepare(table(spark, REQUEST_SCHEMA, requests), feed_df), 0)


def get_counters(job):
    return values(
        job.totals(), "requests", "empty_requests", "rows_received", "rows_out_of_range"
    )


def test_progress_stores_sparse_batch_ids_in_one_file(folder):
    job = RunProgress(folder)
    batch_ids = [i * 10**15 for i in range(-20, 20)]
    apply_batches(job, asked=batch_ids[::2], answered=batch_ids[:10])
    apply_batches(job, asked=batch_ids[1::2], answered=batch_ids[10:30])
    assert get_counters(job) == [(40, 10, 60, 30)]
    assert len(job.arrivals.read().inputFiles()) == len(job.totals().inputFiles()) == 1


def test_progress_rewrites_only_partitions_of_incoming_batches(folder):
    job = RunProgress(folder, batches_per_shelf=10)
    apply_batches(job)
    apply_batches(job, asked=range(0, 60, 2))
    initial_files = list_data_files(job.arrivals.location.path)
    assert len(initial_files) == 3

    job = RunProgress(folder, batches_per_shelf=10)
    apply_batches(job, asked=range(1, 21, 2))
    files_after_insert = list_data_files(job.arrivals.location.path)
    assert initial_files < files_after_insert and len(files_after_insert) == 4

    apply_batches(job, answered=[8])
    assert len(initial_files - list_data_files(job.arrivals.location.path)) == 1
    assert len(files_after_insert & list_data_files(job.arrivals.location.path)) == 3
    assert get_counters(job) == [(40, 39, 2, 1)]


def test_progress_counts_batch_exactly_once_when_job_fails_between_writes(
    folder, monkeypatch
):
    job = RunProgress(folder, batches_per_shelf=2)
    original_replace = PartitionedTable.replace

    def replace_then_fail(target_table, df):
        original_replace(target_table, df)
        raise InterruptedError

    apply_batches(job, asked=[1, None], answered=[2])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", replace_then_fail)
        apply_batches(job, asked=[2, 3, 4, 5, None], answered=[1, 3, 6])
    apply_batches(job, asked=[2, 3, 4, 5, None], answered=[1, 3, 6])
    assert get_counters(job) == [(6, 3, 6, 3)]
