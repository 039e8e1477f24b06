"""Tests that short-range queries and idle-run detection shuffle only nearby bars, not the full history."""

import pytest
from pyspark.sql.functions import col, lit, when

from barvault.operators.quality import find_idle_runs
from barvault.operators.ranges import get_first_pages, summarise_ranges
from barvault.schema import BAR_SCHEMA, RANGE_SCHEMA
from tests.builders import DAY, MINUTE, bar, bars, table, values

DAYS = 200


@pytest.fixture(scope="module")
def history(spark):
    literal_columns = {name: lit(value) for name, value in bar(0).items()}
    return (
        spark.range(DAYS * 1440)
        .withColumns(literal_columns | {"open_time": col("id") * MINUTE})
        .to(BAR_SCHEMA)
    )


@pytest.fixture(scope="module")
def ranges(spark):
    bounds = [(5 * DAY, 5 * DAY + 2 * MINUTE), (100 * DAY - 2 * MINUTE, None)]
    rows = [
        bar(0) | {"range_id": n, "start_ms": start, "end_ms": end}
        for n, (start, end) in enumerate(bounds)
    ]
    return table(spark, RANGE_SCHEMA, rows)


def measure_max_shuffle_rows(df):
    """Execute a DataFrame and return the maximum number of rows written by any single shuffle."""

    def get_max_rows_written(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_max_rows_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_max_rows_written(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return max(
            [
                rows_written,
                *(
                    get_max_rows_written(node.children().apply(n))
                    for n in range(node.children().size())
                ),
            ]
        )

    df.collect()
    return get_max_rows_written(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("few_requests", [0, 99], ids=["salted", "broadcast"])
def test_first_pages_shuffle_only_overlapping_days(
    ranges, history, monkeypatch, few_requests
):
    monkeypatch.setattr("barvault.operators.ranges._FEW_REQUESTS", few_requests)
    pages_df = get_first_pages(ranges, history, page_size=4)
    assert 0 < measure_max_shuffle_rows(pages_df) < 4 * 1440
    expected = [(0, n, 5 * DAY + n * MINUTE) for n in range(3)]
    expected += [(1, n, 100 * DAY + (n - 2) * MINUTE) for n in range(4)]
    assert values(pages_df, "range_id", "pos", "open_time") == expected


def test_range_summaries_shuffle_only_boundary_bars(ranges, history):
    summaries_df = summarise_ranges(ranges, history)
    assert 0 < measure_max_shuffle_rows(summaries_df) < DAYS * 1440 / 25
    assert values(summaries_df, "range_id", "bars") == [(0, 3), (1, 100 * 1440 + 2)]


def test_idle_run_detection_shuffles_few_bars_with_trades(history):
    is_idle = col("open_time").between(DAY - 3 * MINUTE, DAY + 3 * MINUTE)
    idle_runs_df = find_idle_runs(
        history.withColumn("number_of_trades", when(is_idle, 0).otherwise(1))
    )
    assert 0 < measure_max_shuffle_rows(idle_runs_df) < 20
    assert values(idle_runs_df, "run_start", "bars") == [(DAY - 3 * MINUTE, 7)]


@pytest.mark.parametrize(
    "first", [0, MINUTE // 2], ids=["idle on the grid", "trades on the grid"]
)
def test_bar_with_trades_at_sub_minute_offset_splits_idle_run(spark, first):
    rows = [bar(first + n * MINUTE, number_of_trades=0) for n in range(5)] + [
        bar(first + 3 * MINUTE // 2)
    ]
    idle_runs_df = find_idle_runs(bars(spark, rows), min_bars=2)
    assert values(idle_runs_df, "run_start", "bars") == [
        (first, 2),
        (first + 2 * MINUTE, 3),
    ]
