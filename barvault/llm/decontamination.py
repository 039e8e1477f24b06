"""Detect benchmark contamination in a training corpus, using spaced seeds to tolerate a few token substitutions.

A seed is the hash of the tokens selected by a fixed mask such as ``1101001111``. The masks are chosen so that
wherever the substitutions in a window fall, at least one mask placement avoids them all. The benchmark and corpus are
joined on their seeds, and the windows around each candidate match are then verified token by token.

Each seed is stored with its surrounding tokens, so the corpus is tokenised once and its text is never shuffled. A
fixed-size bitmap filter prunes seeds that occur in no benchmark item. It is only an optimisation: false positives are
dropped by the join.

Hot seeds, shared by many items as in a common instruction, are never joined to every item. Instead, the windows around
them are hashed once per combination of substitution positions and joined on those hashes, which is equally exact.

Items shorter than the window use separate masks, which are applied to the corpus only if such items exist.
"""

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    forall,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    substring,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, LongType

from barvault.llm.batches import text_slices, to_list_array
from barvault.llm.joins import skew_safe_join, row_key, join_doc_results
from barvault.llm.tokens import Tokens
from barvault.scratch import materialize

log = logging.getLogger(__name__)

_TOKEN = re.compile(r"\w+")

# The filter has 2**27 bits (16 MB). With ten million benchmark seeds it still rejects 93% of non-matching seeds.
_FILTER_BITS = 27

# Maximum item contexts per seed for direct comparison. Above this, hashing all window variants is cheaper.
_CROWD = 64


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive tokens that match an item with at most ``substitutions`` mismatches.

    Tokens are lowercased runs of letters, digits and underscores. Masks that could miss an overlap are rejected.

    An item shorter than the window must match in full, with at most one substitution, or none if it is shorter than
    every mask. Items below ``min_tokens`` are skipped to avoid false positives: an item such as "yes" would flag every
    text containing that word. The number of skipped items is logged as a warning; set ``min_tokens=1`` to match them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1101001111", "11011101001")
    min_tokens: int = 5

    def __post_init__(self) -> None:
        if self.min_tokens < 1:
            raise ValueError("an overlap takes at least one token")
        if not all(
            re.fullmatch("1([01]*1)?", mask) and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                "a mask is a row of 0 and 1 that starts and ends with 1 and fits into the window"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(
            range(self.window), min(self.substitutions, self.window)
        ):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    @property
    def lead(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    @property
    def shortest(self) -> int:
        """Minimum token count for an item to be matched. An item long enough for a mask always qualifies."""
        return min(self.min_tokens, *map(len, self.masks))

    @property
    def head(self) -> int:
        """Minimum token count for a short item to be allowed a substitution."""
        return max(self.window - self.lead, 2)

    def allowed(self, length: int) -> int:
        """Return the number of substitutions allowed in a full window or short item of ``length`` tokens."""
        if length == self.window:
            return self.substitutions
        return min(self.substitutions, 1) if length >= self.head else 0

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return masks that together detect every overlap of ``length`` tokens."""
        if length == self.window:
            return self.masks
        if not self.allowed(length):
            return ("1" * min(length, self.head),)
        # Each mask skips every fourth token at a different offset, so one of them skips the substitution.
        return tuple(
            "".join("0" if pos % 4 == gap else "1" for pos in range(self.head))
            for gap in range(4)
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Check the full ``text`` of each row in ``docs`` for overlap with a ``benchmark`` item.

    Returns ``doc_id``, ``contaminated``, ``item_id`` (the smallest matching id; null if clean) and
    ``overlap_tokens``, the number of document tokens covered by an overlap.

    Null and empty texts never match, on either side. Rows with null ids are still compared, duplicate documents get
    identical results and duplicate items count once. Other columns are ignored. With an empty benchmark all documents
    are clean, and empty ``docs`` gives an empty result.
    """
    results = docs.select(row_key()).join(
        _find_contaminated_rows(docs, benchmark, rule), "row_key", "left"
    )
    return results.select(
        "row_key.doc_id",
        col("overlap_tokens").isNotNull().alias("contaminated"),
        "item_id",
        coalesce("overlap_tokens", lit(0)).alias("overlap_tokens"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_overlaps`` does not flag, preserving all columns."""
    return (
        join_doc_results(docs, _find_contaminated_rows(docs, benchmark, rule))
        .filter(col("overlap_tokens").isNull())
        .select("doc.*")
    )


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row per contaminated ``row_key``."""
    lengths = _get_window_lengths(benchmark, rule)
    # Deduplicate seeds across items that share a passage, such as an instruction.
    item_seeds = materialize(
        _generate_seeds(benchmark.select("item_id", "text"), rule, lengths)
        .groupBy("seed", "length", col("context").alias("item_context"))
        .agg(F.min("item_id").alias("item_id"))
    )
    seed_filter = _build_seed_filter(item_seeds)
    doc_seeds = materialize(
        _generate_seeds(
            docs.select(row_key(), "text"), rule, lengths, seed_filter
        ).drop("length")
    )
    windows = (
        _find_matching_windows(doc_seeds, item_seeds, rule, lengths)
        .groupBy("row_key", "start")
        .agg(
            F.min("item_id").alias("item_id"),
            F.max(col("start") + col("length")).alias("end"),
        )
    )
    preceding_rows = (
        Window.partitionBy("row_key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )
    return materialize(
        windows.withColumn("tokens", newly_covered)
        .groupBy("row_key")
        .agg(F.min("item_id").alias("item_id"), F.sum("tokens").alias("overlap_tokens"))
    )


def _get_window_lengths(benchmark: DataFrame, rule: OverlapRule) -> list[int]:
    """Return the full window length and the lengths of shorter items. Warn about items too short to match."""

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(Tokens.of([text.as_py()], _tokenize).hashes) for text in texts],
            pa.int64(),
        )

    capped = benchmark.select(
        least(count_tokens(col("text").cast("binary")), lit(rule.window)).alias(
            "length"
        )
    )
    counts = dict(capped.groupBy("length").count().collect())
    if num_too_short := sum(
        count for length, count in counts.items() if length < rule.shortest
    ):
        log.warning(
            "%d of %d benchmark items are too short to be matched",
            num_too_short,
            sum(counts.values()),
        )
    return sorted(
        {rule.window, *(length for length in counts if length >= rule.shortest)}
    )


def _find_matching_windows(
    doc_seeds: DataFrame, item_seeds: DataFrame, rule: OverlapRule, lengths: list[int]
) -> DataFrame:
    """Return ``row_key, item_id, length, start`` for every matching document window, possibly with duplicates."""

    def join_and_verify(items: DataFrame) -> DataFrame:
        candidates = skew_safe_join(doc_seeds, items, ["seed"], "row_key", "inner")
        return candidates.select(
            "row_key",
            "item_id",
            "length",
            explode(_verified_starts(rule)).alias("start"),
        )

    hot_seeds = materialize(
        item_seeds.groupBy("seed").count().filter(col("count") > _CROWD)
    )
    if hot_seeds.isEmpty():
        return join_and_verify(item_seeds)
    items = materialize(skew_safe_join(item_seeds, hot_seeds, ["seed"], "item_context"))
    item_variants = materialize(
        _hash_window_variants(
            items.dropna(subset=["count"]), "item_context", rule, lengths
        )
        .filter(col("width") == col("length"))
        .groupBy("variant", "length")
        .agg(F.min("item_id").alias("item_id"))
    )
    doc_variants = _hash_window_variants(
        skew_safe_join(doc_seeds, hot_seeds, ["seed"], "row_key", "inner"),
        "context",
        rule,
        lengths,
    )
    start = (col("position") - rule.lead + col("shift")).alias("start")
    hot_matches = skew_safe_join(
        doc_variants, item_variants, ["variant"], "row_key", "inner"
    )
    return join_and_verify(items.filter(col("count").isNull())).union(
        hot_matches.select("row_key", "item_id", "length", start)
    )


def _hash_window_variants(
    seeds: DataFrame, context_col: str, rule: OverlapRule, lengths: list[int]
) -> DataFrame:
    """Hash each window of the given ``lengths`` in ``context_col``, once per combination of masked positions."""
    variants = [
        (width, masked)
        for width in lengths
        for masked in combinations(range(width), rule.allowed(width))
    ]
    masks = [
        "".join("0" if pos in masked else "1" for pos in range(width))
        for width, masked in variants
    ]
    selected_tokens = F.filter(
        "window", lambda _, pos: substring("mask", pos + 1, 1) == "1"
    )
    return (
        seeds.withColumn("shift", explode(sequence(lit(0), lit(rule.lead))))
        .withColumn("mask", explode(lit(masks)))
        .withColumn("width", F.length("mask"))
        .withColumn("window", F.slice(context_col, col("shift") + 1, col("width")))
        .filter(forall("window", lambda token: token.isNotNull()))
        .withColumn("variant", xxhash64("mask", selected_tokens))
    )


def _verified_starts(rule: OverlapRule) -> Column:
    """Return the start positions of the windows around a seed match that are within the substitution limit."""
    max_mismatches = get(
        lit([rule.allowed(length) for length in range(rule.window + 1)]), col("length")
    )
    # The context is null beyond either end of a text, which rules out any window that extends out of bounds.
    costs = zip_with(
        "context",
        "item_context",
        lambda a, b: coalesce((a != b).cast("int"), lit(rule.window)),
    )

    def append_prefix_sum(acc: Column, cost: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + cost)

    def find_starts(sums: Column) -> Column:
        shifts = sequence(lit(0), lit(rule.lead))
        valid_shifts = F.filter(
            shifts,
            lambda shift: sums[shift + col("length")] - sums[shift] <= max_mismatches,
        )
        return transform(
            valid_shifts, lambda shift: col("position") - rule.lead + shift
        )

    return aggregate(costs, array(lit(0)), append_prefix_sum, find_starts)


def _generate_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    lengths: list[int],
    seed_filter: Broadcast | None = None,
) -> DataFrame:
    """Generate seeds at every token position of ``texts``, keyed by its first column.

    With ``seed_filter``, texts are treated as documents: the masks for all ``lengths`` are applied and the seeds are
    filtered. Without it, texts are treated as benchmark items, and each uses only the masks for its own length.

    ``context`` holds the token hashes from ``rule.lead`` before the seed to one window after its start. ``length``
    is the text's token count, capped at the window size.
    """
    key_col = texts.columns[0]
    context_offsets = np.arange(-rule.lead, rule.window)
    lengths_by_mask = {}
    for length in lengths:
        for mask in rule.masks_for(length):
            lengths_by_mask.setdefault(mask, []).append(length)

    def generate_batch_seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = Tokens.of(batch["text"].cast(pa.binary()).to_pylist(), _tokenize)
        remaining = tokens.remaining()
        sizes = np.diff(tokens.bounds)
        for mask, target_lengths in lengths_by_mask.items():
            seeds = tokens.rolling(_mask_offsets(mask))
            if seed_filter is None:
                is_candidate = np.repeat(
                    np.isin(np.minimum(sizes, rule.window), target_lengths), sizes
                )
            else:
                is_candidate = _filter_might_contain(seed_filter.value, seeds)
            positions = np.flatnonzero((remaining >= len(mask)) & is_candidate)
            row_idx = tokens.owners(positions)
            starts = tokens.bounds[row_idx]
            ends = tokens.bounds[row_idx + 1]
            context_idx = positions[:, None] + context_offsets
            out_of_bounds = (context_idx < starts[:, None]) | (
                context_idx >= ends[:, None]
            )
            context = pa.array(
                tokens.hashes.take(context_idx.ravel(), mode="clip").view(np.int64),
                mask=out_of_bounds.ravel(),
            )
            yield pa.record_batch(
                {
                    key_col: batch[key_col].take(row_idx),
                    "seed": seeds[positions].view(np.int64),
                    "position": positions - starts,
                    "length": np.minimum(ends - starts, rule.window).astype(np.int32),
                    "context": to_list_array(
                        context, np.arange(len(positions) + 1) * len(context_offsets)
                    ),
                }
            )

    def generate_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], max_bytes=1 << 18):
                yield from generate_batch_seeds(batch[rows])

    schema = (
        texts.select(key_col)
        .schema.add("seed", "long")
        .add("position", "long")
        .add("length", "integer")
    )
    return texts.mapInArrow(
        generate_partition_seeds, schema.add("context", ArrayType(LongType()))
    )


def _build_seed_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a bitmap indexed by each seed's leading bits. Its size is independent of the benchmark."""
    slots = seeds.select(shiftrightunsigned("seed", 64 - _FILTER_BITS).alias("slot"))
    words = slots.groupBy(shiftright("slot", 6).alias("word")).agg(
        expr("bit_or(shiftleft(1L, int(slot % 64)))")
    )
    word_idx, bits = words.toArrow().columns
    bitmap = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bitmap[word_idx.to_numpy()] = bits.to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def _filter_might_contain(bitmap: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    slots = (seeds >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
    return (bitmap[slots >> 6] >> (slots & 63) & 1).astype(bool)


def _tokenize(text: bytes) -> list[bytes]:
    return " ".join(_TOKEN.findall(text.decode().lower())).encode().split()
