"""Tests that parallel pagination matches a sequential reference implementation."""

import bisect
import random

import numpy as np
import pytest

from barvault.operators.fetching import plan_backfill_requests, plan_repair_requests
from barvault.operators.paging import paginate_spans
from barvault.plans.update import update_from_feed
from barvault.queries.common import NOW_MS
from barvault.queries.gaps import (
    UNFILLABLE_GAPS_SQL,
    gap_fetch_plan,
    next_fetch_requests,
)
from barvault.queries.maintenance import backfill_until_complete
from barvault.queries.state import RESUME_POINT_SQL
from barvault.settings import Settings
from tests.builders import DAY, MINUTE, bar, bars, feed, state, symbols, values
from tests.comparison import read_pandas_table, run_sql


def reference_pages(positions, page_size):
    """Greedily paginate sorted positions into (page, first, last, count) tuples."""
    pages, index = [], 0
    while index < len(positions):
        end = bisect.bisect_left(
            positions,
            positions[index] + page_size,
            index,
            min(index + page_size, len(positions)),
        )
        pages.append(
            (
                len(pages) + 1,
                int(positions[index]),
                int(positions[end - 1]),
                end - index,
            )
        )
        index = end
    return pages


def missing_minutes(open_times, start, end):
    """Return the epoch minutes in [start, end) that contain none of the open times."""
    minutes = np.arange(start, end)
    return minutes[
        ~np.isin(
            minutes,
            np.array(sorted(open_times), dtype=np.int64) // MINUTE,
            kind="table",
        )
    ]


def read_tracked_open_times(data_dir, table_name):
    bars_pdf = read_pandas_table(data_dir, table_name, base_only=True)
    tracked_symbols = sorted(
        set(read_pandas_table(data_dir, "tracked_symbols")["symbol"])
    )
    return {
        symbol: set(bars_pdf["open_time"][bars_pdf["symbol"] == symbol])
        for symbol in tracked_symbols
    }


@pytest.mark.parametrize(
    ("size", "pages_per_section"), [(1, 3), (7, 1), (7, 3), (50, 2)]
)
def test_paginate_spans_matches_greedy_reference(spark, size, pages_per_section):
    rng = random.Random(size)
    spans, expected = [], []
    for symbol, count in (("A", 1), ("B", 5), ("C", 40), ("D", 120)):
        bounds = sorted(rng.sample(range(-300, 600), 2 * count))
        symbol_spans = [
            (first, rng.choice([first, end - 1]))
            for first, end in zip(bounds[::2], bounds[1::2])
        ]
        spans += [(symbol, *span) for span in symbol_spans]
        positions = [
            position
            for first, last in symbol_spans
            for position in range(first, last + 1)
        ]
        expected += [(symbol, *page) for page in reference_pages(positions, size)]
    pages_df = paginate_spans(
        spark.createDataFrame(spans, "symbol string, first long, last long"),
        size,
        pages_per_section,
    )
    assert values(pages_df, "symbol", "page", "first", "last", "wanted") == expected


def test_gap_fetch_plan_matches_brute_force_scan(spark, data_dir):
    expected = [
        (symbol, page_number, first * MINUTE, last * MINUTE, count)
        for symbol, open_times in read_tracked_open_times(
            data_dir, "stored_bars"
        ).items()
        if open_times
        for page_number, first, last, count in reference_pages(
            missing_minutes(open_times, min(open_times) // MINUTE, NOW_MS // MINUTE),
            1000,
        )
    ]
    plan_df = gap_fetch_plan(spark, data_dir)
    assert values(plan_df, *plan_df.columns) == expected


def test_backfill_until_complete_matches_sequential_fetching(spark, data_dir):
    expected = []
    stored_by_symbol = read_tracked_open_times(data_dir, "stored_bars")
    for symbol, feed_times in read_tracked_open_times(data_dir, "feed_bars").items():
        page_number = 0
        stored_times = stored_by_symbol[symbol]
        while missing := feed_times - stored_times:
            start, page_number = min(missing), page_number + 1
            page = sorted(time for time in feed_times if time >= start)[:1000]
            expected.append(
                (
                    symbol,
                    page_number,
                    page[0],
                    page[-1],
                    len(page),
                    len(missing.intersection(page)),
                )
            )
            stored_times.update(page)
    pages_df = backfill_until_complete(spark, data_dir)
    assert values(pages_df, *pages_df.columns) == expected


def test_backfill_requests_oldest_gaps_from_resume_point(spark, data_dir):
    resume_points = {
        row["symbol"]: row["resume_ms"]
        for row in run_sql(RESUME_POINT_SQL, data_dir).to_pylist()
    }
    stored_by_symbol = read_tracked_open_times(data_dir, "stored_bars")
    cutoff_ms = NOW_MS - 3 * DAY
    covered_times = {
        symbol: {
            time for time in stored_by_symbol[symbol] if time >= resume_ms - MINUTE
        }
        for symbol, resume_ms in resume_points.items()
    }
    expected = {
        (symbol, resume_ms, None)
        for symbol, resume_ms in resume_points.items()
        if resume_ms < min({cutoff_ms, *covered_times[symbol]})
    }
    for gap in run_sql(UNFILLABLE_GAPS_SQL, data_dir).to_pylist():
        if (
            gap["symbol"] in covered_times
            and gap["gap_end"] >= resume_points[gap["symbol"]]
        ):
            covered_times[gap["symbol"]].update(
                range(gap["gap_start"], gap["gap_end"], MINUTE), [gap["gap_end"]]
            )

    for symbol, open_times in covered_times.items():
        if open_times:
            missing = missing_minutes(
                open_times, min(open_times) // MINUTE, cutoff_ms // MINUTE
            )
            expected |= {
                (symbol, (page[1] - 1) * MINUTE, None)
                for page in reference_pages(missing, 999)[:2]
            }
    requests = values(
        next_fetch_requests(spark, data_dir).where("reason = 'backfill'"),
        "symbol",
        "start_ms",
        "end_ms",
    )
    assert requests == sorted(expected)
    assert all(
        start > resume_points[symbol] - 2 * MINUTE for symbol, start, _ in requests
    )


def test_repeated_request_and_update_cycles_complete_backfill(spark, vault):
    def minutes_to_ms(*minutes):
        return [minute * MINUTE for minute in minutes]

    source_times = {
        "LAGS": minutes_to_ms(*range(10, 38)),
        "BARE": minutes_to_ms(*range(20, 34)),
    }
    source_times["SKIPS"] = minutes_to_ms(1, 2, 20, 21, 30, 31, 32)
    resume_points = {"LAGS": 30 * MINUTE, "BARE": 26 * MINUTE + 1, "SKIPS": 0}
    vault.bars.create(
        bars(
            spark,
            [bar(time, "LAGS") for time in minutes_to_ms(10, 20, 30, 33)]
            + [bar(MINUTE, "SKIPS")],
        )
    )
    lagging_state = {
        "backfill_cursor_ms": 33 * MINUTE + 1,
        "first_open_time_ms": resume_points["LAGS"],
    }
    vault.state.replace(
        state(
            spark,
            LAGS=lagging_state,
            BARE={"backfill_cursor_ms": resume_points["BARE"]},
        )
    )
    settings = Settings(
        40 * MINUTE,
        derived_intervals=(),
        repair_lookback_days=None,
        backfill_pages=1,
        page_size=4,
    )
    tracked_df = symbols(spark, *source_times)
    responses = []

    def count_missing_bars():
        stored_keys = set(values(vault.bars.read(), "symbol", "open_time"))
        return {
            symbol: sum(
                t >= resume_points[symbol] and (symbol, t) not in stored_keys
                for t in source_times[symbol]
            )
            for symbol in source_times
        }

    while any((missing_before := count_missing_bars()).values()):
        feed_df = feed(spark, dict(enumerate(responses)))
        requests_df = plan_backfill_requests(
            tracked_df, vault.state.read(), vault.bars.read(), feed_df, settings
        )
        for symbol, start in values(requests_df, "symbol", "start_ms"):
            responses.append(
                [bar(time, symbol) for time in source_times[symbol] if time >= start][
                    : settings.page_size
                ]
            )
        update_from_feed(
            vault, feed(spark, dict(enumerate(responses))), tracked_df, settings
        )
        assert all(
            count < missing_before[symbol] or count == 0
            for symbol, count in count_missing_bars().items()
        )


def test_gap_before_cursor_is_requested_until_confirmed_unfillable(spark):
    def get_request_starts(responses):
        stored_df = bars(spark, [bar(MINUTE), bar(5 * MINUTE), bar(DAY)])
        state_df = state(
            spark, AAA={"backfill_cursor_ms": DAY + 1, "first_open_time_ms": MINUTE}
        )
        settings = Settings(now_ms=9 * DAY, backfill_pages=1)
        requests_df = plan_backfill_requests(
            symbols(spark, "AAA"), state_df, stored_df, feed(spark, responses), settings
        )
        return values(requests_df, "start_ms")

    assert get_request_starts({1: [bar(MINUTE)], 2: [bar(5 * MINUTE)]}) == [MINUTE]
    assert get_request_starts({3: [bar(MINUTE), bar(5 * MINUTE)]}) == [5 * MINUTE]


def test_repair_requests_paginate_full_window(spark):
    requests_df = plan_repair_requests(
        symbols(spark, "AAA", "AAA"), Settings(now_ms=2 * DAY, repair_lookback_days=1)
    )
    boundary_ms = DAY + 1000 * MINUTE
    assert values(requests_df, "reason", "start_ms", "end_ms") == [
        ("repair", DAY, boundary_ms - 1),
        ("repair", boundary_ms, 2 * DAY),
    ]
