"""A seeded shuffle of a corpus into shards, in two passes over the records and with built-in functions only.

The first pass scatters the records by a seeded hash into buckets that fit a task's memory. The second gives each bucket
a Fisher-Yates shuffle and writes it. The buckets in a row are a uniformly random order of the corpus, which is cut into
shards of equal length. There is no global sort, and the number of tasks follows the data, not the number of shards.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    expr,
    flatten,
    get,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from barvault.location import Location, parquet_writer
from barvault.operators.joins import task_count
from barvault.scratch import materialize

# A corpus that would fit into fewer buckets still gets this many, so that it keeps a small cluster busy.
_MIN_BUCKETS = 24


def record_size() -> Column:
    """The bytes of a document: those of its text in UTF-8, and eight for its id."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 8


def write_shards(
    docs: DataFrame,
    target: Location,
    shards: int,
    seed: int = 0,
    bucket_rows: int = 1 << 16,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Shuffle ``docs`` into the new folder ``target``, as ``shard=0`` and so on, and return them as read back.

    Each record gains ``shard`` and ``slot``, its place in the shard from 0 without gaps; columns of those names are
    replaced and all others kept. Shard lengths differ by at most one, and each file is a run of consecutive slots.
    The order depends on the records and the arguments, not on the partitioning or the cluster.

    A bucket is one task, sized to hold ``bucket_bytes`` or ``bucket_rows`` records, whichever is less; a longer text
    is taken whole. The hash covers ``doc_id`` and ``text``, so equal texts, null texts and null ids scatter like any
    others. Repeated rows are all kept. To scatter them too, the hash also covers each row's place in the input if
    there are any, and only then does the order depend on that. With fewer records than shards some shards have no
    folder, and an empty table writes none.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    records, tickets = _with_shuffle_keys(docs.drop("shard", "slot"), seed)
    rows, size = (
        total or 1 for total in tickets.agg(F.count("*"), F.sum("size")).first()
    )
    buckets = max(
        math.ceil(rows / bucket_rows), math.ceil(size / bucket_bytes), _MIN_BUCKETS
    )
    bucket = pmod("ticket", lit(buckets)).cast("int").alias("bucket")

    # A bucket's permutation travels to its task as rows without a record, so the records are shuffled only once.
    arrival = (
        row_number().over(
            Window.partitionBy("bucket").orderBy(
                asc_nulls_last("ticket"), "record.doc_id"
            )
        )
        - 1
    )
    placed = (
        records.select(bucket, "ticket", "record")
        .unionByName(
            _compute_positions(tickets.groupBy(bucket).count(), seed),
            allowMissingColumns=True,
        )
        .repartitionById(buckets, "bucket")
        .withColumn("arrival", coalesce("arrival", arrival))
        .withColumn(
            "position", F.max("position").over(Window.partitionBy("bucket", "arrival"))
        )
        .filter(col("ticket").isNotNull())
        .withColumn("shard", expr(f"int(position * {shards} div {rows})"))
        .withColumn(
            "slot", expr(f"position - (shard * {rows}L + {shards - 1}) div {shards}")
        )
        .select("record.*", "shard", "slot")
    )
    parquet_writer(placed.sortWithinPartitions("shard", "slot")).partitionBy(
        "shard"
    ).save(target.path)
    return target.read_table(placed.schema)


def _with_shuffle_keys(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Each ``record`` with its ``size`` and the hash that scatters it, and a written table to count the latter two."""
    ticket = xxhash64(lit(seed), "doc_id", "text").alias("ticket")
    records = docs.select(
        struct("*").alias("record"), record_size().alias("size"), ticket
    )
    tickets = materialize(records.drop("record"))
    if tickets.groupBy("ticket").count().filter(col("count") > 1).isEmpty():
        return records, tickets
    # A row's place can differ between attempts, so the records are written down once with the tickets that they drew.
    records = materialize(
        records.withColumn("ticket", xxhash64("ticket", monotonically_increasing_id()))
    )
    return records, records


def _compute_positions(counts: DataFrame, seed: int) -> DataFrame:
    """The ``position`` in the final order of each ``arrival`` in each ``bucket``, from the buckets' counts alone."""
    # This window has one row per bucket.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn("offset", coalesce(F.sum("count").over(earlier), lit(0)))
        .repartition(task_count(counts.sparkSession), "bucket")
        .select(
            "bucket",
            "offset",
            inline(fisher_yates(col("count"), xxhash64(lit(seed), "bucket"))),
        )
        .select("bucket", "arrival", (col("offset") + col("place")).alias("position"))
    )


def fisher_yates(count: Column, seed: Column) -> Column:
    """A Fisher-Yates shuffle of ``count`` records, as an array of each one's ``arrival`` and final ``place``, from 0.

    Step ``i`` swaps place ``i`` with a place drawn from 0 to ``i``. SQL has no array to swap in, so the swaps are
    traced instead: record ``i`` lands on the place drawn at step ``i``, and the next step that draws the place where
    it lies moves it to that step's own place. Sorting the visits to each place finds those steps, and pointer
    doubling follows their chains, which gives exactly the sequential result in ``count * log(count)`` time.
    """

    def visits_of(step: Column) -> Column:
        drawn = pmod(xxhash64(seed, step), step + 1)
        own = struct(
            step.alias("place"), step.alias("step"), lit(False).alias("is_drawn")
        )
        return array(
            own,
            struct(
                drawn.alias("place"), step.alias("step"), lit(True).alias("is_drawn")
            ),
        )

    def with_exits(visits: Column) -> Column:
        def with_exit(visit: Column, index: Column) -> Column:
            following = get(visits, index + 1)
            return visit.withField(
                "exit", when(following.place == visit.place, following.step)
            )

        return transform(visits, with_exit)

    def moves(visits: Column) -> Column:
        onward = transform(
            F.filter(visits, lambda v: ~v.is_drawn), lambda v: coalesce(v.exit, v.place)
        )
        doublings = sequence(lit(0), ceil(log2(count)))

        def finish(ends: Column) -> Column:
            return transform(
                F.filter(visits, lambda v: v.is_drawn),
                lambda v: struct(
                    v.step.alias("arrival"),
                    coalesce(ends[v.exit], v.place).alias("place"),
                ),
            )

        return aggregate(
            doublings,
            onward,
            lambda ends, _: transform(ends, lambda end: ends[end]),
            finish,
        )

    steps = sequence(lit(0), count.cast("long") - 1)
    return _evaluate_once(
        _evaluate_once(sort_array(flatten(transform(steps, visits_of))), with_exits),
        moves,
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` bound to a variable so that it is not computed anew wherever it is mentioned."""
    return transform(array(value), use)[0]
