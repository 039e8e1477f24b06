"""Plan the minimum number of fixed-size pages needed to cover missing data.

The greedy algorithm is optimal: each page starts at the first required position not covered by an earlier page.
Although this looks sequential, a section of a series depends on earlier ones only through the overhang: how far
their last page extends into it, which is always less than one page. Each section is therefore solved for all
possible overhangs at once, the actual overhangs are propagated using one small row per section, and each section
then generates its pages.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from barvault.functions.times import MINUTE_MS, ceil_to, floor_div, floor_to
from barvault.operators.filters import filter_base_interval
from barvault.operators.joins import broadcast_if_small
from barvault.operators.ordered import order_by_time
from barvault.operators.presence import (
    compare_masks,
    split_spans,
    merge_runs,
    build_minute_masks,
    build_presence_masks,
    explode_span_sections,
    masks_to_spans,
    explode_mask_times,
)
from barvault.schema import BAR_KEY
from barvault.scratch import checkpoint
from barvault.settings import PAGE_SIZE

# Pickle this module's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGES_PER_SECTION = 512


def plan_page_requests(
    bars: DataFrame,
    until_ms: int,
    page_size: int = PAGE_SIZE,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Plan the fewest requests of ``page_size`` minutes that cover each symbol's missing minutes before ``until_ms``.

    Planning starts at each symbol's first bar. Minutes in the ``(symbol, first, last)`` spans of ``settled`` do not
    count as missing. ``start_ms`` and ``end_ms`` are the first and last missing minute of a request.
    """
    present = masks_to_spans(
        build_minute_masks(filter_base_interval(bars)), ["symbol"], MINUTE_MS
    )
    if settled is not None:
        present = present.unionByName(settled)
    missing = merge_runs(present, ["symbol"], MINUTE_MS).select(
        "symbol",
        (floor_div("last", MINUTE_MS) + 1).alias("first"),
        (
            floor_div(least("next_first", ceil_to(until_ms, MINUTE_MS)), MINUTE_MS) - 1
        ).alias("last"),
    )
    return paginate_spans(
        missing.filter(col("first") <= col("last")), page_size
    ).select(
        "symbol",
        col("page").cast("int").alias("request_no"),
        (col("first") * MINUTE_MS).alias("start_ms"),
        (col("last") * MINUTE_MS).alias("end_ms"),
        col("wanted").alias("missing_minutes"),
    )


def plan_catch_up_pages(
    feed: DataFrame, stored: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the base timestamps of ``feed``, starting each page at the oldest one not yet stored or covered.

    Returns the bar key, ``page`` and ``was_stored`` for every timestamp on a page. A page contains the next
    ``page_size`` feed timestamps, stored or not, so gaps in the feed do not count towards its size.
    """
    feed_times = explode_mask_times(
        compare_masks(filter_base_interval(feed), filter_base_interval(stored)),
        "offered",
    )
    numbered = checkpoint(order_by_time(["symbol"]).number(feed_times, "position"))
    missing = masks_to_spans(
        build_presence_masks(
            numbered.filter(~col("was_stored")), ["symbol"], 1, "position"
        ),
        ["symbol"],
        1,
    )
    pages = paginate_spans(missing, page_size).withColumn(
        "last", col("first") + (page_size - 1)
    )
    return (
        numbered.withColumn("shelf", floor_to("position", page_size))
        .join(
            broadcast_if_small(
                checkpoint(explode_span_sections(pages, page_size, "shelf"))
            ),
            ["shelf", "symbol"],
        )
        .filter(col("position").between(col("first"), col("last")))
        .select(*BAR_KEY, "page", "was_stored")
    )


def paginate_spans(
    spans: DataFrame, page_size: int, pages_per_section: int = PAGES_PER_SECTION
) -> DataFrame:
    """Cover each symbol's disjoint ``[first, last]`` spans of integer positions with pages.

    Returns each 1-based ``page`` with its ``first`` and ``last`` required position and the count of required
    positions in ``wanted``.
    """
    section_size = page_size * pages_per_section
    section_spans = checkpoint(
        split_spans(spans.select("symbol", "first", "last"), section_size, "section")
    )
    transitions = section_spans.groupBy("section", "symbol").applyInArrow(
        lambda section: _compute_section_transitions(section, page_size, section_size),
        "symbol string, section long, next_overhang array<long>, pages array<long>",
    )
    initial_states = transitions.groupBy("symbol").applyInArrow(
        lambda sections: _chain_sections(sections, section_size),
        "symbol string, section long, overhang long, pages_before long",
    )
    partial_pages = (
        section_spans.join(initial_states, ["section", "symbol"])
        .groupBy("section", "symbol")
        .applyInArrow(
            lambda section: _list_pages(section, page_size),
            "symbol string, page long, first long, last long, wanted long",
        )
    )
    # A page that crosses a section boundary has one row from each section.
    return partial_pages.groupBy("symbol", "page", "first").agg(
        F.max("last").alias("last"), F.sum("wanted").alias("wanted")
    )


def _sorted_spans(section: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.sort(section["first"].to_numpy()), np.sort(section["last"].to_numpy())


def _advance_cursors(
    span_starts: np.ndarray, span_ends: np.ndarray, cursors: np.ndarray, page_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Advance ``cursors`` in place past all spans. Each cursor holds its first uncovered position.

    Each iteration covers one span per active cursor and yields the indices of those cursors, their start
    positions and the number of pages each added.
    """
    while (active := np.flatnonzero(cursors <= span_ends[-1])).size:
        span_idx = np.searchsorted(span_ends, cursors[active])
        starts = np.maximum(span_starts[span_idx], cursors[active])
        page_counts = (span_ends[span_idx] - starts) // page_size + 1
        cursors[active] = starts + page_counts * page_size
        yield active, starts, page_counts


def _compute_section_transitions(
    section: pa.Table, page_size: int, section_size: int
) -> pa.Table:
    section_start = section["section"][0].as_py()
    cursors = section_start + np.arange(page_size)
    total_pages = np.zeros_like(cursors)
    for active, _, page_counts in _advance_cursors(
        *_sorted_spans(section), cursors, page_size
    ):
        total_pages[active] += page_counts
    next_overhang = np.maximum(cursors - (section_start + section_size), 0)
    return pa.table(
        {
            "symbol": section["symbol"][:1],
            "section": [section_start],
            "next_overhang": [next_overhang],
            "pages": [total_pages],
        }
    )


def _chain_sections(sections: pa.Table, section_size: int) -> pa.Table:
    sections = sections.sort_by("section")
    overhangs, pages_before = [], []
    overhang, total_pages, expected_start = 0, 0, None
    for i, section_start in enumerate(sections["section"].to_pylist()):
        if section_start != expected_start:
            overhang = 0
        overhangs.append(overhang)
        pages_before.append(total_pages)
        total_pages += sections["pages"][i][overhang].as_py()
        overhang = sections["next_overhang"][i][overhang].as_py()
        expected_start = section_start + section_size
    keys = {name: sections[name] for name in ("symbol", "section")}
    return pa.table(keys | {"overhang": overhangs, "pages_before": pages_before})


def _list_pages(section: pa.Table, page_size: int) -> pa.Table:
    span_starts, span_ends = _sorted_spans(section)
    initial_state = section.slice(0, 1).to_pylist()[0]
    cursor = np.array([initial_state["section"] + initial_state["overhang"]])
    start_batches = [cursor - page_size]
    for _, page_starts, page_counts in _advance_cursors(
        span_starts, span_ends, cursor, page_size
    ):
        start_batches.append(page_starts[0] + page_size * np.arange(page_counts[0]))
    page_starts = np.concatenate(start_batches)

    # The first page carries over from the previous section and may cover no required positions in this one.
    span_idx = np.searchsorted(span_starts, page_starts + page_size) - 1
    nonempty_idx = np.flatnonzero(span_idx >= 0)
    page_starts = page_starts[nonempty_idx]
    span_idx = span_idx[nonempty_idx]
    last_required = np.minimum(span_ends[span_idx], page_starts + page_size - 1)
    cumulative_required = np.cumsum(span_ends - span_starts + 1)[span_idx] - (
        span_ends[span_idx] - last_required
    )
    return pa.table(
        {
            "symbol": pa.repeat(section["symbol"][0], len(nonempty_idx)),
            "page": initial_state["pages_before"] + nonempty_idx,
            "first": page_starts,
            "last": last_required,
            "wanted": np.diff(cumulative_required, prepend=0),
        }
    )
