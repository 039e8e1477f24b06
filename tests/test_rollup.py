"""Tests for rolling up base bars into derived intervals."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from barvault.functions.intervals import DERIVED_INTERVALS
from barvault.operators.rollup import (
    aggregate_buckets,
    get_required_partitions,
    roll_up,
    aggregate_affected_buckets,
)
from barvault.schema import BAR_KEY
from barvault.sources.tables import Tables
from tests.builders import MINUTE, at, bar, bars, get_physical_plan, values
from tests.comparison import assert_same_rows


def test_aggregates_minute_bars_into_one_10m_bar(spark):
    start = at("2023-11-14 22:10")
    volumes = {
        "quote_asset_volume": 10.0,
        "taker_buy_base_asset_volume": 0.5,
        "taker_buy_quote_asset_volume": 5.0,
    }
    minute_bars = [
        bar(
            start + i * MINUTE,
            open=i + 1.0,
            high=i + 2.0,
            low=i + 0.0,
            close=i + 1.5,
            number_of_trades=2,
            **volumes,
        )
        for i in reversed(range(10))
    ]
    assert [
        tuple(row) for row in roll_up(bars(spark, minute_bars), ["10m"]).collect()
    ] == [
        (
            "AAA",
            "10m",
            start,
            1.0,
            11.0,
            0.0,
            10.5,
            10.0,
            start + 599_999,
            100.0,
            20,
            5.0,
            50.0,
        )
    ]


def test_ignores_nulls_per_column(spark):
    minute_bars = [
        bar(0, open=None, close=2.0, volume=None),
        bar(MINUTE, open=5.0, close=None, volume=None),
    ]
    assert values(
        roll_up(bars(spark, minute_bars), ["5m"]), "open", "close", "volume"
    ) == [(5.0, 2.0, 0.0)]


def test_dropped_bucket_still_contributes_to_coarser_intervals(spark):
    rows = [
        bar(0, close=None, volume=7.0),
        bar(5 * MINUTE),
        bar(0, "BBB"),
        bar(0, interval="5m", volume=99.0),
    ]
    assert values(roll_up(bars(spark, rows), ["5m", "1h"]), *BAR_KEY, "volume") == [
        ("AAA", "1h", 0, 8.0),
        ("AAA", "5m", 5 * MINUTE, 1.0),
        ("BBB", "1h", 0, 1.0),
        ("BBB", "5m", 0, 1.0),
    ]


def test_gapless_history_produces_expected_bar_counts(spark):
    history_df = bars(
        spark, [bar(at("2017-08-17 04:00") + i * MINUTE) for i in range(28_000)]
    )
    derived_rows = roll_up(history_df).collect()
    counts = Counter(row.interval for row in derived_rows)
    assert [counts[interval] for interval in DERIVED_INTERVALS] == [
        5600,
        2800,
        934,
        467,
        20,
        4,
        2,
        1,
    ]
    assert sum(row.volume for row in derived_rows) == 28_000 * len(DERIVED_INTERVALS)


@pytest.mark.parametrize("intervals", [["15m"], ["1M"], []])
def test_rejects_invalid_intervals(spark, intervals):
    with pytest.raises(ValueError):
        roll_up(bars(spark, []), intervals)


@pytest.mark.parametrize("intervals", [DERIVED_INTERVALS, ("30m", "1w"), ("1w", "1mo")])
def test_affected_buckets_match_full_rollup(spark, awkward_dir, intervals):
    stored_df = Tables(spark, awkward_dir).stored_bars
    changed_df = stored_df.filter(col("volume") == 50)
    expected_df = aggregate_buckets(stored_df, intervals).join(
        aggregate_buckets(changed_df, intervals), list(BAR_KEY), "left_semi"
    )
    assert_same_rows(
        aggregate_affected_buckets(stored_df.repartition(5), changed_df, intervals),
        expected_df,
    )


def test_only_weeks_spanning_year_boundary_require_two_year_partitions(spark):
    changed_df = bars(
        spark,
        [
            bar(at("2024-12-30"), "A"),
            bar(at("2025-01-05"), "B"),
            bar(at("2025-01-06"), "C"),
        ],
    )
    partitions = values(get_required_partitions(changed_df), "symbol", "year")
    assert partitions == [
        ("A", 2024),
        ("A", 2025),
        ("B", 2024),
        ("B", 2025),
        ("C", 2025),
    ]


def test_rollup_of_all_intervals_uses_one_filtered_scan_and_one_shuffle(
    spark, awkward_dir
):
    plan = get_physical_plan(roll_up(Tables(spark, awkward_dir).stored_bars))
    node_counts = Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
    assert (
        node_counts["Scan"],
        node_counts["Exchange"],
        node_counts["HashAggregate"],
        node_counts["Sort"],
    ) == (1, 1, 2, 0)
    assert "EqualTo(interval,1m)" in plan
