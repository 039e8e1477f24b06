"""Tests that operators which split skewed groups match their naive, single-task equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    median,
    spark_partition_id,
)

from barvault.operators.deliveries import get_bars_as_of
from barvault.operators.joins import broadcast_if_small, prefilter, salted_join
from barvault.operators.ordered import Ordering, as_of_join, order_by_time
from barvault.operators.versions import compute_revision_rates, build_version_history
from barvault.queries.deliveries import BAR_VERSION_HISTORY_SQL, REVISIONS_BY_AGE_SQL
from barvault.scratch import checkpoint
from barvault.sources.tables import Tables
from tests.builders import HOUR, get_physical_plan, values
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(3)
    rows = [
        (key, hour * HOUR, rng.choice([None, rng.randrange(-50, 50)]))
        for key, count in (("busy", 150), ("quiet", 5), ("single", 1))
        for hour in rng.sample(range(-200, 200), count)
    ]
    return spark.createDataFrame(rows, "key string, time long, value long")


@pytest.mark.parametrize(
    "method", ["number", "running_sum", "running_max", "max_before", "lag", "lead"]
)
def test_blockwise_windows_match_native_windows(events, method):
    ordering = order_by_time(["key"], "time")
    window = Window.partitionBy("key").orderBy("time")
    value, time = col("value"), col("time")
    blockwise_df, native_expr = {
        "number": (ordering.number(events, "result"), F.count("*").over(window)),
        "running_sum": (
            ordering.running_sum(events, "result", value),
            coalesce(F.sum(value).over(window), lit(0)),
        ),
        "running_max": (
            ordering.running_max(events, "result", value),
            F.max(value).over(window),
        ),
        "max_before": (
            ordering.running_max(events, "result", value, before=True),
            F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        "lag": (ordering.lag(events, "result", time), lag(time).over(window)),
        "lead": (ordering.lead(events, "result", time), lead(time).over(window)),
    }[method]
    assert_same_rows(blockwise_df, events.withColumn("result", native_expr))


def test_head_returns_first_rows_per_group(events):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("time"))
    expected_df = (
        events.withColumn("place", row_number).filter("place <= 40").drop("place")
    )
    assert_same_rows(order_by_time(["key"], "time").head(events, 40), expected_df)


def test_as_of_join_counts_events_up_to_each_timestamp(spark, events):
    event_times = values(events.filter("key = 'busy'"), "time")
    probe_times = [
        -(10**15),
        event_times[0] - 1,
        event_times[0],
        event_times[0],
        event_times[70],
        event_times[70] + 1,
        10**15,
    ]
    probes_df = spark.createDataFrame(
        [("busy", t) for t in probe_times] + [("unknown", 0)],
        "key string, instant long",
    )
    counts_df = as_of_join(
        probes_df,
        {"seen": col("instant")},
        events,
        ["key"],
        "time",
        lit(1),
        Ordering.running_sum,
    )
    expected = [
        ("busy", probe_time, sum(t <= probe_time for t in event_times))
        for probe_time in probe_times
    ] + [("unknown", 0, 0)]
    assert values(counts_df, "key", "instant", "seen") == expected


def test_salted_join_distributes_hot_key_without_losing_rows(spark, events):
    targets_df = spark.createDataFrame(
        [("busy", 1), ("busy", 2), ("quiet", 3), ("other", 4)], "key string, n long"
    )
    joined_df = salted_join(events, targets_df, ["key"], "time", probes_per_salt=10)
    assert_same_rows(joined_df, events.join(targets_df, "key"))
    partition_ids = {
        partition_id
        for key, partition_id in joined_df.select("key", spark_partition_id()).collect()
        if key == "busy"
    }
    assert len(partition_ids) > 3


@pytest.mark.parametrize(
    ("max_rows", "strategy"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(events, max_rows, strategy):
    joined_df = events.join(
        broadcast_if_small(checkpoint(events.groupBy("key").count()), max_rows), "key"
    )
    assert strategy in get_physical_plan(joined_df)
    assert joined_df.count() == events.count()


@pytest.mark.parametrize(("max_rows", "kept"), [(5, 5), (4, 156)])
def test_prefilter_applies_only_within_row_limit(events, max_rows, kept):
    assert (
        prefilter(
            events, events.filter("key = 'quiet'").select("key"), max_rows
        ).count()
        == kept
    )


def test_sliced_ordering_of_hot_keys_matches_reference_sql(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    history_df = build_version_history(
        tables.stored_bars, tables.feed_bars, rows_per_slice=4
    )
    assert "_block" in get_physical_plan(history_df)
    assert_same_rows(history_df, run_sql(BAR_VERSION_HISTORY_SQL, awkward_dir))
    rates_df = compute_revision_rates(
        tables.stored_bars, tables.feed_bars, tables.feed_batches, rows_per_slice=4
    )
    assert_same_rows(rates_df, run_sql(REVISIONS_BY_AGE_SQL, awkward_dir))


def test_as_of_snapshot_is_identical_with_and_without_broadcast(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    (median_fetched_at_ms,) = tables.feed_batches.agg(
        median("fetched_at_ms").cast("long")
    ).first()
    inputs = (
        tables.stored_bars,
        tables.feed_bars,
        tables.feed_batches,
        median_fetched_at_ms,
    )
    assert_same_rows(get_bars_as_of(*inputs, max_broadcast=0), get_bars_as_of(*inputs))
