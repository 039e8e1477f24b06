"""Bar version history: the values that upserts overwrite, and how often a refetch revises a bar."""

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from barvault.functions.bars import bar_values
from barvault.functions.times import DAY_MS, floor_div, floor_to
from barvault.operators.deliveries import SORT_KEY, union_versions
from barvault.operators.filters import filter_base_interval
from barvault.operators.joins import broadcast_if_small
from barvault.operators.ordered import Ordering
from barvault.schema import BAR_COLUMNS, DELIVERY_ORDER, SERIES_KEY
from barvault.scratch import checkpoint, materialize

# Keys with more rows than this are treated as skewed and split across tasks.
ROWS_PER_SLICE = 100_000

# Bars at least this many days old share one age bucket in ``compute_revision_rates``.
MAX_AGE_BUCKET_DAYS = 7


def build_version_history(
    stored: DataFrame, feed: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return one row per change to a bar's values, with a 1-based ``version`` number.

    ``batch_id`` is the batch that introduced the version (null for the stored bar); ``replaced_by`` is the batch
    that superseded it (null for the current version).
    """

    def build_history(df: DataFrame, ordering: Ordering) -> DataFrame:
        with_previous = ordering.lag(df, "previous", bar_values())
        changes = with_previous.filter(~bar_values().eqNullSafe(col("previous"))).drop(
            "previous"
        )
        numbered = ordering.lead(
            ordering.number(changes, "version"), "replaced_by", col("batch_id")
        )
        return numbered.select(
            *BAR_COLUMNS, col("version").cast("int"), "batch_id", "replaced_by"
        )

    affected, unaffected = _split_by_delivered_days(stored, feed)
    first_versions = unaffected.select(*BAR_COLUMNS, lit(1).alias("version"))
    versions = _apply_in_delivery_order(affected, feed, build_history, rows_per_slice)
    return versions.unionByName(first_versions, allowMissingColumns=True)


def compute_revision_rates(
    stored: DataFrame,
    feed: DataFrame,
    requests: DataFrame,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Count base bar refetches and how many of them revised the bar, per symbol and age in days."""

    def find_refetches(df: DataFrame, ordering: Ordering) -> DataFrame:
        delivery_id = struct(*DELIVERY_ORDER)
        with_previous = ordering.lag(
            df, "previous", struct(delivery_id.alias("id"), bar_values().alias("bar"))
        )
        is_revised = bar_values() != col("previous.bar")
        refetches = with_previous.filter(delivery_id != col("previous.id"))
        return refetches.select(
            "symbol", "open_time", "batch_id", is_revised.alias("is_revised")
        )

    affected, _ = _split_by_delivered_days(
        filter_base_interval(stored), filter_base_interval(feed)
    )
    refetches = _apply_in_delivery_order(
        affected, filter_base_interval(feed), find_refetches, rows_per_slice
    )
    age_days = floor_div(col("fetched_at_ms") - col("open_time"), DAY_MS)
    age_bucket = least(greatest(age_days, lit(0)), lit(MAX_AGE_BUCKET_DAYS)).cast("int")
    return (
        refetches.join(requests.select("batch_id", "fetched_at_ms"), "batch_id")
        .groupBy("symbol", age_bucket.alias("age_days"))
        .agg(count("*").alias("refetches"), count_if("is_revised").alias("revised"))
        .withColumn("revised_share", col("revised") / col("refetches"))
    )


def _split_by_delivered_days(
    stored: DataFrame, feed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored bars into those whose series and day appear in ``feed`` and the rest, which need no sorting."""
    day = floor_to("open_time", DAY_MS).alias("day")
    join_keys = ["day", *SERIES_KEY]
    days = broadcast_if_small(checkpoint(feed.select(day, *SERIES_KEY).distinct()))
    with_day = stored.select("*", day)
    return with_day.join(days, join_keys, "left_semi").drop("day"), with_day.join(
        days, join_keys, "left_anti"
    ).drop("day")


def _apply_in_delivery_order(
    stored: DataFrame,
    feed: DataFrame,
    transform: Callable[[DataFrame, Ordering], DataFrame],
    rows_per_slice: int,
) -> DataFrame:
    """Apply ``transform`` to the versions of each key, choosing the ordering by the key's row count.

    Most keys have only a few rows and use a plain window. A stuck client can refetch the same bar
    indefinitely, so skewed keys are detected first and ordered in slices.
    """
    versions = union_versions(stored, feed)
    default_ordering = Ordering(SORT_KEY, DELIVERY_ORDER, block=None)
    key_hash = xxhash64(*SORT_KEY).alias("key_hash")
    skewed_keys = checkpoint(
        feed.groupBy(key_hash).count().filter(col("count") > rows_per_slice)
    )
    if skewed_keys.isEmpty():
        return transform(versions, default_ordering)

    hashed = versions.select("*", key_hash)
    skewed_keys = broadcast_if_small(skewed_keys)
    non_skewed = hashed.join(skewed_keys, "key_hash", "left_anti")
    skewed = hashed.join(skewed_keys, "key_hash", "left_semi").dropDuplicates(
        [*DELIVERY_ORDER, *SORT_KEY]
    )
    sliced = _with_slices(materialize(skewed), rows_per_slice)
    return transform(non_skewed, default_ordering).unionByName(
        transform(sliced, Ordering(SORT_KEY, DELIVERY_ORDER, col("slice")))
    )


def _with_slices(df: DataFrame, rows_per_slice: int) -> DataFrame:
    """Add a ``slice`` index that increases with delivery order, with about ``rows_per_slice`` rows per slice."""
    row_count, max_pos = df.agg(count("*"), F.max("pos")).first()
    num_slices = -(-row_count // rows_per_slice)
    # Encode delivery order as a single non-decreasing number. Stored bars sort first.
    sort_value = col("batch_id").cast("double") + col("pos") / (max_pos + 1.0)
    with_sort_value = df.withColumn("place", coalesce(sort_value, lit(float("-inf"))))
    quantiles = with_sort_value.approxQuantile(
        "place", [(i + 1) / num_slices for i in range(num_slices)], 0.1 / num_slices
    )
    splits = sorted({float("-inf"), *quantiles, float("inf")})
    return (
        Bucketizer(splits=splits, inputCol="place", outputCol="slice")
        .transform(with_sort_value)
        .drop("place")
    )
