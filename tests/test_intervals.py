"""Tests for time arithmetic, time buckets, interval labels and settings."""

import pytest

from barvault.functions.intervals import FIXED_INTERVALS, bucket_start, width_ms
from barvault.functions.times import ceil_div, ceil_to, floor_div, floor_to, utc_year
from barvault.settings import Settings
from tests.builders import DAY, HOUR, at


@pytest.mark.parametrize("value", [-11, -10, -1, 0, 9, 10, 2**60 + 1])
def test_rounding_is_exact_for_positive_and_negative_values(spark, value):
    actual = (
        spark.range(1)
        .select(*[f(value, 10) for f in (floor_div, floor_to, ceil_div, ceil_to)])
        .first()
    )
    assert tuple(actual) == (
        value // 10,
        value // 10 * 10,
        -(-value // 10),
        -(-value // 10) * 10,
    )


@pytest.mark.parametrize(
    ("moment", "week", "month", "year"),
    [
        ("2024-12-29 23:59", "2024-12-23", "2024-12-01", "2024-01-01"),
        ("2024-12-30 00:00", "2024-12-30", "2024-12-01", "2024-01-01"),
        ("2025-01-01 00:00", "2024-12-30", "2025-01-01", "2025-01-01"),
        ("2024-02-29 23:59", "2024-02-26", "2024-02-01", "2024-01-01"),
        ("1970-01-01 00:00", "1969-12-29", "1970-01-01", "1970-01-01"),
        ("1969-12-31 23:59", "1969-12-29", "1969-12-01", "1969-01-01"),
    ],
)
def test_calendar_buckets_are_utc(spark, moment, week, month, year):
    bucket_starts = [
        bucket_start(at(moment), interval) for interval in ("1w", "1mo", "1yr")
    ]
    actual = spark.range(1).select(*bucket_starts, utc_year(at(moment))).first()
    assert tuple(actual) == (at(week), at(month), at(year), int(year[:4]))


def test_fixed_interval_widths_increase_from_one_second_to_one_week():
    widths = [width_ms(interval) for interval in FIXED_INTERVALS]
    assert widths == sorted(set(widths))
    assert (len(widths), widths[0], width_ms("12h"), widths[-1]) == (
        16,
        1000,
        12 * HOUR,
        7 * DAY,
    )


@pytest.mark.parametrize("interval", ["1M", "1mo", "1yr", "7m", "1m ", ""])
def test_width_ms_rejects_calendar_and_unknown_intervals(interval):
    with pytest.raises(ValueError, match="no fixed width"):
        width_ms(interval)


@pytest.mark.parametrize(
    "bad",
    [
        {"base_interval": "5m"},
        {"derived_intervals": ("1h", "15m")},
        {"repair_lookback_days": -1},
        {"backfill_pages": -1},
        {"page_size": 0},
    ],
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError):
        Settings(**bad)


def test_default_settings():
    settings = Settings(now_ms=at("2026-07-09"), derived_intervals=["1yr", "5m", "5m"])
    assert settings.derived_intervals == ("5m", "1yr")
    assert settings.repair_window == (at("2026-07-06"), at("2026-07-09"))
    assert settings.backfill_allowance == 2000


@pytest.mark.parametrize("cycles", [-700_000, -1, 137_000, 700_000])
def test_calendar_functions_handle_times_outside_date_type_range(spark, cycles):
    offset_ms = cycles * 146_097 * DAY
    time_ms = at("2024-02-29 12:00") + offset_ms
    actual = (
        spark.range(1)
        .select(
            utc_year(time_ms),
            bucket_start(time_ms, "1mo"),
            bucket_start(time_ms, "1yr"),
        )
        .first()
    )
    assert tuple(actual) == (
        2024 + 400 * cycles,
        at("2024-02-01") + offset_ms,
        at("2024-01-01") + offset_ms,
    )
