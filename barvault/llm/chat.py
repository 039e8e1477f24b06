"""Deduplicate cumulative chat log snapshots and render training text, using only built-in Spark functions.

A service that logs the whole conversation on every request produces one snapshot per turn, each a prefix of the next.
Each turn gets a rolling prefix hash. An anti-join drops any conversation whose final hash matches a proper prefix of
another. Only hashes are compared; text is shuffled for rendering.

Conversations are split into *parts* of ``PART_TURNS`` turns so that very long ones are distributed across tasks,
regardless of turn numbering. Only multi-part conversations need a second text shuffle, to assign part numbers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_append,
    array_join,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    max_by,
    md5,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from barvault.llm.joins import skew_safe_join
from barvault.operators.joins import task_count
from barvault.operators.ordered import Ordering
from barvault.scratch import materialize

PART_TURNS = 1024

# The 128-bit rolling hash is stored as two independent 64-bit halves.
_HASH_COLUMNS = ["left", "right"]

_TURN_KEY = ["conv_id", "key"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``before_role``, role, ``after_role``, text, ``after_text``. The default is ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    unknown_role: str = "unknown"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the maximal conversations in a DataFrame of ``conv_id, turn, role, text``.

    Returns one row per conversation and ``part`` (0 for the first ``PART_TURNS`` turns), with columns ``conv_id``,
    ``part``, ``n_turns``, ``copies`` (see ``find_maximal_conversations``), ``text`` and ``trained_spans``. Each span is
    the character range ``[start, end)`` of a text written by the trained role, including its closing marker.

    Turns are sorted by turn number; only relative order matters, and null is treated as -1. Duplicate rows are dropped.
    Distinct turns with the same number are all kept, ordered by role and then by the MD5 of their text.
    Null roles and texts are compared null-safely and rendered as the template's unknown role and an empty string,
    respectively. Text is never truncated or modified. Turns with a null ``conv_id`` are dropped and extra columns
    are ignored. Empty input produces an empty result.
    """
    turns = _split_into_parts(turns)
    # Union the maximal parts with the turns before aggregating. Joining afterwards would shuffle the text again.
    parts = (
        turns.unionByName(_find_maximal_parts(turns), allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(_collect_distinct_turns("text"), F.max("copies").alias("copies"))
        .dropna(subset=["copies"])
    )

    def render_turn(turn: Column) -> Column:
        role = coalesce(turn.role, lit(template.unknown_role))
        head = concat(lit(template.before_role), role, lit(template.after_role))
        body = concat(coalesce(turn.text, lit("")), lit(template.after_text))
        return struct(
            head.alias("head"),
            body.alias("body"),
            (turn.role == template.trained_role).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + length(turn.head)
        end = start + length(turn.body)
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            end.alias("end"),
            when(turn.trained, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    initial_acc = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return parts.withColumn("turns", transform("turns", render_turn)).select(
        "conv_id",
        "part",
        array_size("turns").alias("n_turns"),
        "copies",
        array_join(
            transform("turns", lambda turn: concat(turn.head, turn.body)), ""
        ).alias("text"),
        aggregate("turns", initial_acc, accumulate_spans).spans.alias("trained_spans"),
    )


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, part, copies`` for each part of every conversation that is not a prefix of a longer one.

    Conversations with identical roles and texts are deduplicated to the smallest ID; ``copies`` is their count.
    """
    return _find_maximal_parts(_split_into_parts(turns))


def _find_maximal_parts(turns: DataFrame) -> DataFrame:
    prefixes = materialize(_prefix_hashes(turns))
    final_hash = [max_by(name, "position").alias(name) for name in _HASH_COLUMNS]
    conversations = prefixes.groupBy("conv_id").agg(*final_hash)
    # Deduplicate both sides by hash first so that common prefixes or conversations do not skew the join.
    deduped = conversations.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    proper_prefixes = prefixes.select(
        *[col(f"{name}_before").alias(name) for name in _HASH_COLUMNS]
    ).distinct()
    maximal = materialize(
        deduped.join(proper_prefixes, _HASH_COLUMNS, "left_anti").drop(*_HASH_COLUMNS)
    )
    return skew_safe_join(
        prefixes.filter("opens_part").select("conv_id", "part"),
        maximal,
        ["conv_id"],
        "part",
        "inner",
    )


def _split_into_parts(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``key``, ``text`` and ``part`` for each turn. The key sorts and identifies turns.

    Only conversations larger than one part are assigned row numbers, using just their keys. The keys are
    range-partitioned first, which distributes them across tasks even if all turns share a turn number.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(-1))
    key = struct(turn_number.alias("turn"), "role", unhex(md5("text")).alias("digest"))
    turns = turns.dropna(subset=["conv_id"]).select("conv_id", key.alias("key"), "text")
    turns = turns.withColumn("part", lit(0).cast("long"))
    oversized = materialize(
        turns.groupBy("conv_id").count().filter(col("count") > PART_TURNS)
    )
    if oversized.isEmpty():
        return turns
    with_counts = skew_safe_join(turns, oversized, ["conv_id"], "key")
    single_part = with_counts.filter(col("count").isNull())
    multi_part = with_counts.dropna(subset=["count"])
    keys = (
        multi_part.select(*_TURN_KEY)
        .distinct()
        .repartitionByRange(task_count(turns.sparkSession), *_TURN_KEY)
    )
    # Range boundaries are sampled, so materialize the partition IDs before numbering rows.
    partitioned_keys = materialize(keys.withColumn("slice", spark_partition_id()))
    numbered_keys = Ordering(["conv_id"], ["key"], col("slice")).number(
        partitioned_keys, "position"
    )
    parts = numbered_keys.select(
        *_TURN_KEY, expr(f"(position - 1) div {PART_TURNS}").alias("part")
    )
    texts = multi_part.groupBy(*_TURN_KEY).agg(any_value("text").alias("text"))
    return single_part.drop("count").unionByName(
        materialize(texts.join(parts, _TURN_KEY))
    )


def _collect_distinct_turns(*extra_cols: str) -> Column:
    """Aggregate a part into a sorted array of distinct ``turns``, with the key fields and any ``extra_cols``."""
    turn = when(
        col("key").isNotNull(),
        struct("key.turn", "key.role", "key.digest", *extra_cols),
    )
    return sort_array(collect_set(turn)).alias("turns")


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each turn's ``position`` in its conversation and the prefix hashes including and excluding that turn.

    The prefix hash is a cumulative XOR of per-turn hashes of position, role and text. It is carried across parts
    using one aggregate row per part.
    """
    turn_hashes = (
        materialize(turns.groupBy("conv_id", "part").agg(_collect_distinct_turns()))
        .select("conv_id", "part", posexplode("turns").alias("index", "turn"))
        .withColumn("position", col("part") * PART_TURNS + col("index"))
        .withColumns(
            {
                name: xxhash64(lit(name), "position", "turn.role", "turn.digest")
                for name in _HASH_COLUMNS
            }
        )
    )
    part_hashes = turn_hashes.groupBy("conv_id", "part").agg(
        *[bit_xor(name).alias(name) for name in _HASH_COLUMNS]
    )
    prior_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = [
        coalesce(bit_xor(name).over(prior_window), lit(0)).alias(f"carried_{name}")
        for name in _HASH_COLUMNS
    ]
    running_window = Window.partitionBy("conv_id", "part").orderBy("position")
    hashes = {
        name: bit_xor(name).over(running_window).bitwiseXOR(col(f"carried_{name}"))
        for name in _HASH_COLUMNS
    }
    return turn_hashes.join(
        part_hashes.select("conv_id", "part", *carry_cols), ["conv_id", "part"]
    ).select(
        "conv_id",
        "part",
        "position",
        (col("index") == 0).alias("opens_part"),
        *[hashes[name].alias(name) for name in _HASH_COLUMNS],
        *[
            hashes[name].bitwiseXOR(col(name)).alias(f"{name}_before")
            for name in _HASH_COLUMNS
        ],
    )
