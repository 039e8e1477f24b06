"""Batch jobs that update a vault.

If the vault has an interrupted run, each job resumes that run instead of starting a new one, so a
scheduler can safely retry. The summary then reports ``resumed``; call the job again to apply new input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from barvault.operators.coverage import base_series
from barvault.operators.deliveries import get_latest_deliveries
from barvault.operators.filters import filter_tracked_symbols
from barvault.operators.ingest import get_accepted_rows
from barvault.operators.paging import plan_catch_up_pages
from barvault.operators.selection import (
    select_bars_to_apply,
    get_selected_deliveries,
    get_earliest_required_years,
)
from barvault.plans.intake import log_new_pages
from barvault.plans.runs import Run, RunSummary, begin_run, get_unfinished_run
from barvault.schema import BACKFILL
from barvault.scratch import checkpoint
from barvault.settings import Settings
from barvault.sources.vault import Vault

# Reason recorded for bars in an initial load. It advances neither the backfill cursor nor the repair watermark.
LOAD_REASON = "load"


def update_from_pages(
    vault: Vault,
    pages: DataFrame,
    symbols: DataFrame,
    settings: Settings,
    *,
    strict: bool = False,
) -> RunSummary:
    """Run the daily update: parse new base pages for tracked symbols, repair, backfill, refresh and save state.

    Bars are selected from all ingested pages, so any beyond the per-run limit are deferred to the next run.
    """
    if interrupted_run := get_unfinished_run(vault):
        return interrupted_run.finish(resumed=True)
    return plan_update(
        vault,
        ingest_and_read_feed(vault, pages, symbols, strict=strict),
        symbols,
        settings,
    ).finish()


def update_from_feed(
    vault: Vault, feed: DataFrame, symbols: DataFrame, settings: Settings
) -> RunSummary:
    """Run the daily update on deliveries that are already parsed into typed columns."""
    if interrupted_run := get_unfinished_run(vault):
        return interrupted_run.finish(resumed=True)
    return plan_update(vault, feed, symbols, settings).finish()


def ingest_and_read_feed(
    vault: Vault, pages: DataFrame, symbols: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Append new base pages for tracked symbols to the page log and return all accepted deliveries in the log."""
    log_new_pages(vault, filter_tracked_symbols(pages, symbols), strict=strict)
    return get_accepted_rows(vault.pages.read())


def plan_update(
    vault: Vault, feed: DataFrame, symbols: DataFrame, settings: Settings
) -> Run:
    """Select the bars for a daily run and write them to the journal without modifying the archive."""
    selected_bars = select_bars_to_apply(
        feed,
        read_bars_for_update(vault, symbols, settings),
        vault.state.read(),
        symbols,
        settings,
    )
    return begin_run(
        vault,
        selected_bars,
        settings,
        repaired=base_series(symbols) if settings.repair_window else None,
    )


def read_bars_for_update(
    vault: Vault, symbols: DataFrame, settings: Settings
) -> DataFrame:
    """Read stored base bars for tracked symbols, pruning year partitions not needed for repair or backfill."""
    vault.bars.recover()
    return vault.bars.scan(
        get_earliest_required_years(symbols, vault.state.read(), settings),
        later_years=True,
    )


def build_from_pages(
    vault: Vault,
    pages: DataFrame,
    symbols: DataFrame,
    settings: Settings,
    *,
    strict: bool = False,
) -> RunSummary:
    """Run an initial load of all base pages for tracked symbols, with no age cutoff or per-run limit."""
    if interrupted_run := get_unfinished_run(vault):
        return interrupted_run.finish(resumed=True)
    feed = filter_tracked_symbols(
        ingest_and_read_feed(vault, pages, symbols, strict=strict), symbols
    )
    return begin_run(
        vault,
        get_latest_deliveries(feed).withColumn("reason", lit(LOAD_REASON)),
        settings,
    ).finish()


def backfill_all(
    vault: Vault, feed: DataFrame, symbols: DataFrame, settings: Settings
) -> DataFrame:
    """Backfill until the archive has every base open time in ``feed``, and return one summary row per page.

    Any interrupted run is finished first. All pages are then planned together and applied in a single run.
    """
    if interrupted_run := get_unfinished_run(vault):
        interrupted_run.finish(resumed=True)
    vault.bars.recover()
    tracked_feed = filter_tracked_symbols(feed, symbols)
    page_plan = checkpoint(
        plan_catch_up_pages(
            tracked_feed, vault.bars.scan(base_series(symbols)), settings.page_size
        )
    )
    begin_run(
        vault,
        get_selected_deliveries(
            page_plan.withColumn("reason", lit(BACKFILL)), tracked_feed
        ),
        settings,
    ).finish()
    return page_plan.groupBy("symbol", "page").agg(
        F.min("open_time").alias("start_ms"),
        F.max("open_time").alias("newest_ms"),
        count("*").alias("received"),
        count_if(~col("was_stored")).alias("added"),
    )
