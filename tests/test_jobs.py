"""Tests for batch job output, persisted state and failure recovery."""

import re
from dataclasses import replace

import pytest

from barvault.operators import ingest
from barvault.operators.quality import audit_derived
from barvault.operators.rollup import roll_up
from barvault.plans import update
from barvault.plans.refresh import rebuild_derived, refresh_buckets
from barvault.plans.runs import RunSummary, get_unfinished_run
from barvault.schema import STATE_SCHEMA
from barvault.settings import Settings
from barvault.sources.bookkeeping import JournalEntry, PageLog
from barvault.sources.landed_pages import read_landed_pages
from barvault.streaming.pages import VaultUpdater
from tests.builders import (
    DAY,
    MINUTE,
    at,
    bar,
    bars,
    body,
    feed,
    write_landed_page,
    pages,
    get_physical_plan,
    state,
    symbols,
    values,
)
from tests.comparison import assert_same_rows

NOW = at("2025-01-02")
BASE_ONLY_SETTINGS = Settings(
    now_ms=NOW, derived_intervals=(), backfill_pages=1, page_size=2
)
HOURLY = replace(BASE_ONLY_SETTINGS, derived_intervals=("1h",))


def test_daily_run_writes_bars_state_and_quarantine_and_reports_totals(spark, vault):
    vault.bars.create(bars(spark, [bar(NOW - MINUTE, close=5.0)]))
    history = [bar(i * MINUTE) for i in range(3)]
    recent = [bar(NOW - MINUTE, close=6.0), bar(NOW)]
    # The error page is synthetic.
    pages_df = pages(
        spark, {1: body(history), 2: body(recent), 3: "[]", 4: '{"error": "slow down"}'}
    )

    summary = update.update_from_pages(
        vault, pages_df, symbols(spark, "AAA", "QUIET"), HOURLY
    )

    assert summary == RunSummary(4, 1, 5, base_rows_written=4, derived_rows_written=3)
    assert summary.rows_written == 7
    stored_rows = values(vault.bars.read(intervals=["1m"]), "open_time", "close")
    assert stored_rows == [(0, 1.0), (MINUTE, 1.0), (NOW - MINUTE, 6.0), (NOW, 1.0)]
    assert_same_rows(
        vault.bars.read(intervals=["1h"]), roll_up(vault.bars.read(), ["1h"])
    )
    assert values(vault.state.read(), *STATE_SCHEMA.names) == [
        ("AAA", "1m", MINUTE + 1, 0, NOW, 2, NOW, NOW),
        ("QUIET", "1m", None, None, NOW, None, None, None),
    ]
    assert values(vault.quarantine.read(), "batch_id", "verdict") == [(4, "malformed")]


def test_repair_applies_full_window_without_advancing_cursor(spark, vault):
    vault.state.replace(state(spark, AAA={"backfill_cursor_ms": 7}))
    feed_df = feed(
        spark, {1: map(bar, range(NOW - 3 * DAY - MINUTE, NOW + 2 * MINUTE, MINUTE))}
    )
    update.update_from_feed(
        vault,
        feed_df,
        symbols(spark, "AAA"),
        replace(BASE_ONLY_SETTINGS, backfill_pages=0),
    )
    assert values(vault.bars.read(), "open_time") == list(
        range(NOW - 3 * DAY, NOW + 1, MINUTE)
    )
    assert values(
        vault.state.read(), "backfill_cursor_ms", "last_repaired_through_ms"
    ) == [(7, NOW)]


def test_backfill_advances_past_unfillable_gap(spark, vault):
    open_times = [0, MINUTE, 600 * MINUTE, 601 * MINUTE, 602 * MINUTE]
    feed_df = feed(spark, {1: map(bar, open_times), 2: map(bar, open_times)})
    for stored_count in (2, 4, 5, 5):
        update.update_from_feed(
            vault,
            feed_df,
            symbols(spark, "AAA"),
            replace(BASE_ONLY_SETTINGS, repair_lookback_days=None),
        )
        assert values(vault.bars.read(), "open_time") == open_times[:stored_count]
        watermarks = values(
            vault.state.read(), "backfill_cursor_ms", "last_repaired_through_ms"
        )
        assert watermarks == [(open_times[stored_count - 1] + 1, None)]


@pytest.mark.parametrize("step", ["plan", "base", "derived", "state"])
def test_retry_after_failure_at_any_step_matches_uninterrupted_run(
    spark, vault, monkeypatch, step
):
    def run_update():
        feed_df = feed(spark, {1: [bar(i * MINUTE) for i in range(5)]})
        return update.update_from_feed(vault, feed_df, symbols(spark, "AAA"), HOURLY)

    def record_or_fail(
        entry, step_name, original_record=JournalEntry.record, **metadata
    ):
        if step_name == step:
            raise InterruptedError
        original_record(entry, step_name, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(JournalEntry, "record", record_or_fail)
        run_update()

    summary = run_update()
    assert (summary.rows_written, summary.resumed) == (3, step != "plan")
    assert get_unfinished_run(vault) is None
    stored_rows = values(vault.bars.read(), "interval", "open_time", "volume")
    assert stored_rows == [("1h", 0, 2.0), ("1m", 0, 1.0), ("1m", MINUTE, 1.0)]
    assert values(vault.state.read(), *STATE_SCHEMA.names) == [
        ("AAA", "1m", MINUTE + 1, 0, NOW, 2, MINUTE, NOW)
    ]


def test_unfinished_run_blocks_new_run(spark, vault):
    args = (
        vault,
        feed(spark, {1: [bar(NOW)]}),
        symbols(spark, "AAA"),
        replace(HOURLY, backfill_pages=0),
    )
    update.plan_update(*args)
    with pytest.raises(RuntimeError, match="unfinished"):
        update.plan_update(*args)


def test_build_from_pages_is_idempotent(spark, vault):
    pages_df = pages(
        spark,
        {1: body(bar(i * MINUTE) for i in range(5)), 2: body([bar(0, volume=3.0)])},
    )
    snapshots = []
    for _ in range(2):
        update.build_from_pages(vault, pages_df, symbols(spark, "AAA"), HOURLY)
        snapshots.append(
            (sorted(vault.bars.read().collect()), vault.state.read().collect())
        )
    assert snapshots[0] == snapshots[1]
    assert values(vault.bars.read(intervals=["1h"]), "volume") == [7.0]
    assert values(vault.state.read(), "first_open_time_ms", "latest_open_time_ms") == [
        (0, 4 * MINUTE)
    ]


def test_backfill_all_persists_fetched_pages_and_cursor(spark, vault):
    vault.bars.create(bars(spark, [bar(i * MINUTE) for i in (0, 2, 3, 5, 6)]))
    feed_df = feed(spark, {1: [bar(i * MINUTE, close=2.0) for i in range(7)]})
    update.backfill_all(vault, feed_df, symbols(spark, "AAA"), BASE_ONLY_SETTINGS)
    assert [close for _, close in values(vault.bars.read(), "open_time", "close")] == [
        1,
        2,
        2,
        1,
        2,
        2,
        1,
    ]
    assert values(vault.state.read(), "backfill_cursor_ms") == [5 * MINUTE + 1]


def test_refresh_never_overwrites_full_week_with_partial_aggregate(spark, vault):
    monday = at("2024-12-30")
    for days in ([0, 1], [2, 3, 4, 5, 6], [400]):
        changed_df = bars(spark, [bar(monday + day * DAY) for day in days])
        vault.bars.upsert(changed_df)
        assert refresh_buckets(vault.bars, changed_df, ["1w"]) == 1
    weekly_bars = values(
        vault.bars.scan().filter("interval = '1w'"), "year", "open_time", "volume"
    )
    assert weekly_bars == [(2024, monday, 7.0), (2026, monday + 399 * DAY, 1.0)]


def test_rebuild_deletes_derived_bars_without_valid_base_bars(spark, vault):
    vault.bars.create(
        bars(
            spark, [bar(0), bar(DAY), bar(NOW, interval="1h"), bar(NOW, interval="4h")]
        )
    )
    assert rebuild_derived(vault.bars) == 13
    vault.bars.upsert(bars(spark, [bar(0, high=None)]))
    assert rebuild_derived(vault.bars) == 8
    assert audit_derived(vault.bars.read()).isEmpty()
    assert values(vault.bars.read(intervals=["1h", "4h"]), "interval", "open_time") == [
        ("1h", DAY),
        ("4h", NOW),
    ]


def test_each_run_parses_only_new_pages_and_backfills_remaining_bars(
    spark, vault, folder, caplog
):
    def run_update():
        return update.update_from_pages(
            vault,
            read_landed_pages(landing_dir),
            symbols(spark, "AAA"),
            BASE_ONLY_SETTINGS,
        )

    landing_dir = folder / "landing"
    write_landed_page(
        landing_dir.path, "AAA/1m/1.json", body(bar(i * MINUTE) for i in range(5))
    )
    for batch_id in range(100, 125):
        write_landed_page(landing_dir.path, f"AAA/1m/{batch_id}.json", "")
    assert run_update() == RunSummary(26, 25, 5, 2, 0)
    report_path = re.search(r"rejected 25 of 26 pages; all are in (\S+)", caplog.text)[
        1
    ]
    assert values(spark.read.parquet(report_path), "batch_id") == list(range(100, 125))

    # Corrupt the first page so that it would be rejected if it were parsed again.
    write_landed_page(landing_dir.path, "AAA/1m/1.json", "[[")
    write_landed_page(landing_dir.path, "AAA/1m/0.json", "[]")
    write_landed_page(
        landing_dir.path, "AAA/1m/2.json", body([bar(4 * MINUTE, close=2.0)])
    )
    assert [run_update(), run_update()] == [
        RunSummary(2, 0, 1, 2, 0),
        RunSummary(0, 0, 0, 1, 0),
    ]
    assert values(vault.bars.read(), "close") == [1.0] * 4 + [2.0]
    assert values(vault.quarantine.read(), "batch_id") == list(range(100, 125))


@pytest.mark.parametrize(
    "step", [(PageLog, "seal"), (JournalEntry, "record")], ids=["unsealed", "unplanned"]
)
def test_pages_are_counted_and_quarantined_exactly_once_after_failure(
    spark, vault, monkeypatch, step
):
    def run_build():
        pages_df = pages(spark, {1: body([bar(0)]), 2: None})
        return update.build_from_pages(
            vault, pages_df, symbols(spark, "AAA"), BASE_ONLY_SETTINGS
        )

    def inject_failure(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, inject_failure)
        run_build()
    assert run_build() == RunSummary(2, 1, 1, 1, 0)
    assert values(vault.quarantine.read(), "batch_id") == [2]


@pytest.mark.parametrize("job", ["update", "build", "stream"])
def test_extreme_open_times_do_not_block_ingestion(spark, vault, job):
    now_ns = NOW * 1_000_000
    tracked_df = symbols(spark, "AAA")
    settings = Settings(now_ms=NOW)
    open_times = [now_ns, -(2**63), 2**63 - 1]
    pages_df = pages(
        spark,
        {
            batch_id: body([bar(time, close_time=0)])
            for batch_id, time in enumerate(open_times)
        },
    )
    if job == "stream":
        VaultUpdater(vault, tracked_df).apply(pages_df, 0)
    else:
        {"update": update.update_from_pages, "build": update.build_from_pages}[job](
            vault, pages_df, tracked_df, settings
        )
    assert vault.bars.read().count() == 9
    assert values(vault.quarantine.read(), "batch_id", "verdict") == [
        (1, "out_of_range"),
        (2, "out_of_range"),
    ]
    assert (
        ingest.compute_run_totals(ingest.check_pages(pages_df)).first().rows_written
        == 27
    )

    update.update_from_pages(
        vault, pages(spark, {9: body([bar(NOW)])}), tracked_df, BASE_ONLY_SETTINGS
    )
    assert values(vault.bars.read(intervals=["1m"]), "open_time") == [NOW, now_ns]


def test_abandoned_run_does_not_block_new_run(spark, vault, caplog):
    tracked_df = symbols(spark, "AAA")
    settings = replace(BASE_ONLY_SETTINGS, backfill_pages=0)
    update.plan_update(
        vault, feed(spark, {1: [bar(NOW)]}), tracked_df, settings
    ).abandon("wrong input")
    assert "run 1 abandoned (wrong input)" in caplog.text
    assert not update.update_from_feed(
        vault, feed(spark, {2: [bar(NOW - DAY)]}), tracked_df, settings
    ).resumed
    assert values(vault.bars.read(), "open_time") == [NOW - DAY]


def test_update_prunes_partitions_by_symbol_and_year(spark, vault):
    open_times = [at("2010-06-01"), at("2020-06-01"), NOW]
    vault.bars.create(
        bars(
            spark,
            [
                bar(time, symbol)
                for time in open_times
                for symbol in ("AAA", "NEW", "OTHER")
            ],
        )
    )
    vault.state.replace(
        state(
            spark, AAA={"backfill_cursor_ms": NOW, "first_open_time_ms": open_times[1]}
        )
    )
    tracked_df = symbols(spark, "AAA", "NEW")

    repair_df = update.read_bars_for_update(
        vault, tracked_df, replace(BASE_ONLY_SETTINGS, backfill_pages=0)
    )
    partition_filters = re.search(
        "PartitionFilters: (.*)", get_physical_plan(repair_df)
    )[1]
    assert "symbol" in partition_filters and re.search(
        r"year#\d+ >= 2024", partition_filters
    )
    assert not any("OTHER" in path for path in repair_df.inputFiles())
    repair_and_backfill_rows = values(
        update.read_bars_for_update(vault, tracked_df, BASE_ONLY_SETTINGS),
        "symbol",
        "year",
    )
    assert repair_and_backfill_rows == [
        ("AAA", 2020),
        ("AAA", 2025),
        ("NEW", 2010),
        ("NEW", 2020),
        ("NEW", 2025),
    ]
