"""Plan the next requests for a fetcher to send to the source. Responses are returned as pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from barvault.functions.intervals import BASE_INTERVAL
from barvault.functions.times import MINUTE_MS, clamp_time_bound, column, floor_to
from barvault.operators.coverage import base_series, find_resume_points
from barvault.operators.filters import filter_tracked_symbols
from barvault.operators.gaps import find_confirmed_gaps
from barvault.operators.joins import broadcast_if_small
from barvault.operators.paging import plan_page_requests
from barvault.schema import BACKFILL, REPAIR, SERIES_KEY
from barvault.scratch import checkpoint
from barvault.settings import Settings

_REQUEST_COLUMNS = (*SERIES_KEY, "reason", "start_ms", "end_ms")


def plan_repair_requests(symbols: DataFrame, settings: Settings) -> DataFrame:
    """Split each symbol's repair window into page-sized requests so that no response is truncated."""
    start_ms, end_ms = settings.repair_window or (0, 0)
    page_ms = settings.page_size * MINUTE_MS
    return (
        base_series(symbols)
        .filter(lit(settings.repair_window is not None))
        .withColumn(
            "start_ms",
            explode(sequence(column(start_ms), column(end_ms), column(page_ms))),
        )
        .withColumns(
            {
                "end_ms": least(col("start_ms") + (page_ms - 1), column(end_ms)),
                "reason": lit(REPAIR),
            }
        )
        .select(*_REQUEST_COLUMNS)
    )


def plan_backfill_requests(
    symbols: DataFrame,
    state: DataFrame,
    stored: DataFrame,
    feed: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Plan requests for each symbol's oldest gaps between its resume point and the repair window, up to its quota.

    Backfill stores nothing before the resume point, so earlier gaps are skipped. A gap request starts one minute
    early and is open-ended. If the source has no data for the gap, the response contains the bars on both sides,
    and once that response appears in ``feed``, the gap is not requested again.

    If no bar exists at or just before the resume point, the source's next available timestamp is unknown, so one
    probe request starts at the resume point. It does not count towards the ``settings.backfill_pages`` quota, so
    it cannot starve gap requests if it never returns a new bar.
    """
    stored = filter_tracked_symbols(stored, symbols)
    feed = filter_tracked_symbols(feed, symbols)
    resume_ms = col("resume_ms")
    raw_resume_points = find_resume_points(symbols, state, stored, settings.now_ms)
    resume_points = checkpoint(
        raw_resume_points.select(
            "symbol", clamp_time_bound(resume_ms).alias("resume_ms")
        )
    )
    resume_lookup = broadcast_if_small(resume_points)
    bars_from_resume = stored.join(resume_lookup, "symbol").filter(
        col("open_time") >= resume_ms - MINUTE_MS
    )

    confirmed_gaps = (
        find_confirmed_gaps(stored, feed)
        .join(resume_lookup, "symbol")
        .filter(col("gap_end") >= resume_ms)
        .select(
            "symbol",
            floor_to("gap_start", MINUTE_MS).alias("first"),
            floor_to("gap_end", MINUTE_MS).alias("last"),
        )
    )
    until_ms, _ = settings.repair_window or (settings.now_ms, None)
    gap_requests = (
        plan_page_requests(
            bars_from_resume,
            until_ms,
            max(settings.page_size - 1, 1),
            settled=confirmed_gaps,
        )
        .filter(col("request_no") <= settings.backfill_pages)
        .select("symbol", (col("start_ms") - MINUTE_MS).alias("start_ms"))
    )
    symbols_with_resume_bar = bars_from_resume.filter(
        col("open_time") <= resume_ms
    ).select("symbol")
    probe_requests = resume_points.filter(resume_ms < until_ms).join(
        symbols_with_resume_bar, "symbol", "left_anti"
    )
    return (
        gap_requests.unionByName(
            probe_requests.withColumnRenamed("resume_ms", "start_ms")
        )
        .filter(lit(settings.backfill_pages > 0))
        .distinct()
        .withColumns(
            {
                "interval": lit(BASE_INTERVAL),
                "reason": lit(BACKFILL),
                "end_ms": lit(None).cast("long"),
            }
        )
        .select(*_REQUEST_COLUMNS)
    )


def plan_next_requests(
    symbols: DataFrame,
    state: DataFrame,
    stored: DataFrame,
    feed: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Plan the next run's repair and backfill requests. Both bounds are inclusive, and a null end is unbounded."""
    return plan_repair_requests(symbols, settings).unionByName(
        plan_backfill_requests(symbols, state, stored, feed, settings)
    )
