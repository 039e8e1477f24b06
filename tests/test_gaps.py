"""Tests for gap detection and filling, resume points and persisted state."""

from barvault.operators import coverage
from barvault.operators.gaps import fill_short_gaps, find_gaps, find_first_gaps
from barvault.plans.audits import reconcile_state
from barvault.queries.gaps import gap_ranges
from barvault.schema import RANGE_SCHEMA, REQUEST_SCHEMA, STATE_SCHEMA
from barvault.sources.tables import Tables
from tests.builders import (
    DAY,
    MINUTE,
    bar,
    bars,
    feed,
    get_physical_plan,
    state,
    symbols,
    table,
    values,
)

# Each case is (stored open times, start_ms, end_ms, expected start of the first gap).
FIRST_GAP_CASES = {
    "one missing bar": ([0, 60_000, 180_000], 0, 240_000, 120_000),
    "no data": ([], 0, 240_000, 0),
    "nothing within the bounds": ([300_000], 0, 240_000, 0),
    "leading gap": ([60_000, 120_000], 0, 240_000, 0),
    "no gap": ([0, 60_000, 120_000], 0, 240_000, 180_000),
    "beyond the upper bound": ([0, 60_000, 120_000], 0, 120_000, 180_000),
    "run goes on past the upper bound": (
        [0, 60_000, 110_000, 170_000, 230_000],
        0,
        169_999,
        170_000,
    ),
    "repeated and unordered": ([60_000, 0, 60_000, 180_000], 0, 240_000, 120_000),
    "two gaps": ([0, 120_000, 300_000], 0, 300_000, 60_000),
    "lower bound off the grid": ([0, 60_000, 120_000], 1, 240_000, 1),
    "a short step is no gap": ([0, 30_000, 90_000], 0, 240_000, 150_000),
    "a step one millisecond too long": ([0, 60_001], 0, 240_000, 60_000),
    "inverted bounds": ([0, 60_000], 60_000, 0, 60_000),
    "no end means now": (range(0, 4 * DAY, MINUTE), 0, None, 3 * DAY + MINUTE),
}


def test_find_first_gaps(spark):
    stored_df = bars(
        spark,
        [
            bar(time, case)
            for case, (times, *_) in FIRST_GAP_CASES.items()
            for time in times
        ],
    )
    ranges = [
        {"symbol": case, "interval": "1m", "start_ms": start, "end_ms": end}
        for case, (_, start, end, _) in FIRST_GAP_CASES.items()
    ]
    gaps_df = find_first_gaps(
        table(spark, RANGE_SCHEMA, ranges), stored_df, now_ms=3 * DAY
    )
    assert dict(values(gaps_df, "symbol", "gap_start")) == {
        case: row[-1] for case, row in FIRST_GAP_CASES.items()
    }


def test_find_gaps_reads_only_key_columns(spark, awkward_dir):
    plan = get_physical_plan(find_gaps(Tables(spark, awkward_dir).stored_bars))
    assert plan.count("ReadSchema") == 1
    assert "ReadSchema: struct<symbol:string,interval:string,open_time:bigint>" in plan


def test_gap_ranges_logs_skipped_intervals_without_fixed_width(
    spark, awkward_dir, caplog
):
    gap_ranges(spark, awkward_dir)
    assert "skipped 2 interval labels" in caplog.text


def test_gaps_up_to_one_hour_are_forward_filled_across_midnight(spark):
    stored_df = bars(
        spark, [bar(-MINUTE, close=2.0), bar(60 * MINUTE, close=3.0), bar(122 * MINUTE)]
    )
    filled_df = fill_short_gaps(stored_df).filter("filled")
    assert values(filled_df, "open_time", "open", "volume") == [
        (i * MINUTE, 2.0, 0.0) for i in range(60)
    ]


def test_find_resume_points(spark):
    state_df = state(
        spark,
        NO_CURSOR={"first_open_time_ms": 123},
        NO_BARS={"first_open_time_ms": 123, "backfill_cursor_ms": 456},
        HOLE={"first_open_time_ms": 0, "backfill_cursor_ms": 180_001},
        WHOLE={"first_open_time_ms": 0, "backfill_cursor_ms": 60_001},
    )
    stored_df = bars(
        spark,
        [
            bar(time, symbol)
            for symbol in ("NO_CURSOR", "HOLE", "WHOLE")
            for time in (0, 60_000, 180_000)
        ],
    )
    symbols_df = symbols(spark, "NO_CURSOR", "NO_BARS", "HOLE", "WHOLE", "NEW")
    resume_points = dict(
        values(
            coverage.find_resume_points(symbols_df, state_df, stored_df, DAY),
            "symbol",
            "resume_ms",
        )
    )
    assert resume_points == {
        "NO_CURSOR": 0,
        "NO_BARS": 123,
        "HOLE": 120_000,
        "WHOLE": 60_001,
        "NEW": 0,
    }


def test_merge_coverage_is_idempotent(spark):
    feed_df = feed(spark, {1: [bar(-MINUTE)], 2: [bar(-2 * MINUTE), bar(-2 * MINUTE)]})
    merged_df = coverage.merge_coverage(state(spark), feed_df.unionByName(feed_df), 9)
    expected = [("AAA", "1m", None, -2 * MINUTE, None, 2, 0, 9)]
    assert values(merged_df, *STATE_SCHEMA.names) == expected
    assert (
        values(coverage.merge_coverage(merged_df, feed_df, 9), *STATE_SCHEMA.names)
        == expected
    )


def test_upsert_state_sets_cursor_from_latest_non_empty_backfill_and_preserves_other_fields(
    spark,
):
    reasons = {
        1: "backfill",
        2: "backfill",
        3: "backfill",
        4: "repair",
        5: "repair",
        6: "other",
    }
    series_key = {"symbol": "AAA", "interval": "1m"}
    requests = [
        series_key | {"batch_id": n, "reason": reason, "fetched_at_ms": -n}
        for n, reason in reasons.items()
    ]
    feed_df = feed(
        spark,
        {1: [bar(DAY)], 2: [bar(MINUTE), bar(0)], 4: [bar(2 * DAY)], 6: [bar(3 * DAY)]},
    )
    watermarks_df = coverage.infer_watermarks(
        table(spark, REQUEST_SCHEMA, requests), feed_df
    )
    updated_state_df = coverage.upsert_state(
        state(spark, AAA={"backfill_cursor_ms": DAY, "updated_at_ms": 7}), watermarks_df
    )
    assert values(updated_state_df, *STATE_SCHEMA.names) == [
        ("AAA", "1m", MINUTE + 1, None, -5, None, None, 7)
    ]


def test_reconcile_state_updates_only_first_and_latest_open_times(spark, vault):
    stale_state = {
        "first_open_time_ms": 5,
        "latest_open_time_ms": 6,
        "backfill_cursor_ms": 7,
    }
    vault.state.replace(
        state(
            spark,
            AAA=stale_state,
            GONE=stale_state,
            HOURLY=stale_state | {"interval": "1h"},
        )
    )
    audit_df = reconcile_state(
        vault.state, bars(spark, [bar(0), bar(DAY), bar(MINUTE, "NEW")])
    )
    assert values(audit_df, "symbol", "status") == [
        ("AAA", "drifted"),
        ("GONE", "no_bars"),
        ("NEW", "no_state"),
    ]
    assert values(vault.state.read(), "symbol", *stale_state) == [
        ("AAA", 0, DAY, 7),
        ("GONE", None, None, 7),
        ("HOURLY", 5, 6, 7),
        ("NEW", MINUTE, MINUTE, None),
    ]
