"""Substring deduplication using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains a full block, its anchor.
The anchor index is probed with the rolling block hash at every word in the corpus. Text without a hit cannot be part
of a duplicate and is pruned. Hits are extended in both directions to their enclosing windows. A window that also occurs
earlier is a duplicate, and overlapping duplicates are merged into maximal spans.

Hits are extended by grouping windows rather than comparing them pairwise, so the cost is linear, not quadratic, in the
number of documents sharing a passage. Documents are hash-partitioned into *parts* of a few megabytes, and hashes into
*buckets*. Each part sends each bucket one packed row of hashes, deduplicated within the part:

    parts -anchors, probes-> buckets -hits-> parts -candidate windows-> buckets -duplicates-> parts
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    least,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barvault.llm.batches import (
    sizes_to_offsets,
    filter_lists,
    flatten_list_array,
    is_in,
    to_list_array,
)
from barvault.llm.tokens import Tokens, split_into_chunks
from barvault.operators.joins import task_count
from barvault.scratch import materialize

_BLOCKS_SCHEMA = "bucket int, part int, anchors array<int>, probes array<int>"
_HITS_SCHEMA = "part int, bucket int, anchors array<int>, probes array<int>"
_WINDOWS_SCHEMA = "bucket int, part int, fingerprints array<long>, doc_ids array<long>, places array<int>, settled array<int>"
_DUPLICATES_SCHEMA = "part int, places array<int>, settled array<int>"
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)

# Results for a heavily duplicated row are expanded in batches of this many copies.
_COPIES_PER_SHARE = 10_000

# Byte lookup table that is False for word separators: tab through carriage return, and space.
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b"\t\n\v\f\r "))

# Odd multipliers with well-mixed bits, used to derive two independent hashes from the two halves of a window.
_FINGERPRINT_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
_BUCKET_MIX = np.uint64(0x165667B19E3779F9)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, part_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document. Words are split on ASCII whitespace
    and compared without normalization. Windows are bucketed by one hash and compared by a separate 64-bit fingerprint,
    giving a false positive rate below one in 10**12 at any corpus size. A task holds about ``part_bytes`` of text at a
    time, or one document if that is larger.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its whitespace, ``n_words``, ``n_removed``
    and ``spans``, the maximal removed word ranges as ``start`` and exclusive ``end``.

    Null, empty and short texts are unchanged. Rows that share an id are treated as consecutive documents ordered by
    text, so a duplicate row counts as duplicate text; null ids sort last. Such rows are also distributed across tasks,
    however skewed the ids are. Other columns are ignored, and an empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    id_size = F.sum(coalesce(length("text"), lit(0)).cast("long") + 64)
    sizes = docs.groupBy("doc_id").agg(
        id_size.alias("size"), when(count("*") > 1, id_size).alias("shared_size")
    )
    total_bytes, hot_key_bytes = (
        value or 0 for value in sizes.agg(F.sum("size"), F.max("shared_size")).first()
    )
    part_count = max(
        math.ceil(total_bytes / part_bytes),
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    return (_search_with_surrogate_ids if hot_key_bytes > part_bytes else _search)(
        docs, window, part_count
    )


def _search_with_surrogate_ids(
    docs: DataFrame, window: int, part_count: int
) -> DataFrame:
    """Run ``_search`` with increasing surrogate ids, for inputs where a skewed ``doc_id`` would overflow a part.

    All copies of a row after the first produce the same result, so at most two are searched.
    """
    sorted_docs = (
        docs.groupBy("doc_id", "text").count().orderBy(asc_nulls_last("doc_id"), "text")
    )
    extra_copies = nullif(col("count") - 1, lit(0))
    surrogate_docs = materialize(
        sorted_docs.withColumn(
            "copies", explode(array_compact(array(lit(1), extra_copies)))
        )
        .withColumn("own_id", monotonically_increasing_id())
        .drop("count")
    )
    cleaned = _search(
        surrogate_docs.select(col("own_id").alias("doc_id"), "text"), window, part_count
    )
    batch_size = lit(_COPIES_PER_SHARE)
    return (
        cleaned.withColumnRenamed("doc_id", "own_id")
        .join(surrogate_docs.drop("text").hint("merge"), "own_id")
        .withColumn("done", explode(sequence(lit(0), col("copies") - 1, batch_size)))
        .repartition(task_count(docs.sparkSession), "own_id", "done")
        .withColumn(
            "copy",
            explode(sequence(lit(1), least(col("copies") - col("done"), batch_size))),
        )
        .select(*_RESULT_SCHEMA.names)
    )


def _search(docs: DataFrame, window: int, part_count: int) -> DataFrame:
    """Run the ``remove_duplicate_substrings`` pipeline with documents hash-partitioned into parts by id."""
    num_partitions = task_count(docs.sparkSession)
    search = _AnchorSearch(window, bucket_bits=part_count.bit_length() - 1)

    def group_by_key(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(num_partitions, key).groupBy(key)

    def group_docs() -> GroupedData:
        """Group documents by part, using an identical plan each time so all three consumers reuse one shuffle."""
        return group_by_key(
            docs.select(
                pmod(xxhash64("doc_id"), part_count).cast("int").alias("part"), "*"
            ),
            "part",
        )

    def apply_cogrouped(
        matches: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup each part's documents with its matches from the buckets and apply ``func``."""
        return (
            group_docs()
            .cogroup(group_by_key(matches, "part"))
            .applyInArrow(lambda left, right: func(left, right), schema)
        )

    blocks = group_docs().applyInArrow(
        lambda part: search.post_blocks(part), _BLOCKS_SCHEMA
    )
    hits = group_by_key(blocks, "bucket").applyInArrow(_probe_anchors, _HITS_SCHEMA)
    windows = apply_cogrouped(hits, search.extend_hits, _WINDOWS_SCHEMA)
    duplicates = group_by_key(windows, "bucket").applyInArrow(
        _find_duplicate_windows, _DUPLICATES_SCHEMA
    )
    return apply_cogrouped(
        duplicates, search.cut_repeats, from_arrow_schema(_RESULT_SCHEMA).toDDL()
    )


@dataclass(frozen=True)
class _AnchorSearch:
    """The three search stages that run on the documents of a single part."""

    window: int
    bucket_bits: int

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a full block, regardless of alignment."""
        return (self.window + 1) // 2

    def post_blocks(self, docs: pa.Table) -> pa.Table:
        """Build postings for the part's distinct anchors and the distinct rolling blocks used as probes."""
        tokens = _tokenize_docs(docs)
        keys = self._keys(tokens.rolling(range(self.block)))
        is_full = tokens.remaining() >= self.block
        is_aligned = tokens.positions() % self.block == 0
        anchors, counts = np.unique(keys[is_full & is_aligned], return_counts=True)
        # To avoid self-matches, use an anchor as a probe only if it occurs more than once in the part.
        probes, _ = np.unique(
            np.concatenate([keys[is_full & ~is_aligned], anchors[counts > 1]]),
            return_counts=True,
        )
        return _build_postings(
            docs,
            anchors=(anchors.astype(np.int32), anchors >> 32),
            probes=(probes.astype(np.int32), probes >> 32),
        )

    def extend_hits(self, docs: pa.Table, hits: pa.Table) -> pa.Table:
        """Extend the part's hits to windows, posting first occurrences and marking local duplicates ``settled``."""
        docs = _sort_in_corpus_order(docs)
        tokens = _tokenize_docs(docs)
        block_hashes = tokens.rolling(range(self.block))
        hit_keys = np.concatenate(
            [_reconstruct_keys(hits, "anchors"), _reconstruct_keys(hits, "probes")]
        )
        hit_prefix_sums = sizes_to_offsets(is_in(self._keys(block_hashes), hit_keys))
        positions = np.flatnonzero(tokens.remaining() >= self.window).astype(np.int32)
        positions = positions[
            hit_prefix_sums[positions + self.block] > hit_prefix_sums[positions]
        ]

        head = block_hashes[positions]
        tail = block_hashes[positions + self.window - self.block]
        fingerprints = (head * _FINGERPRINT_MIX + tail).view(np.int64)
        buckets = self._keys(head ^ (tail * _BUCKET_MIX)) >> 32
        is_duplicate = pd.Series(fingerprints).duplicated().to_numpy()
        first_idx = np.flatnonzero(~is_duplicate)
        first_idx = first_idx[np.argsort(buckets[first_idx], kind="stable")]
        doc_ids = (
            docs["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[tokens.owners(positions[first_idx])]
        )
        # Local duplicates pass through the buckets unchanged, so assign them to random buckets to avoid skew.
        salts = np.random.default_rng(docs["part"][0].as_py()).integers(
            1 << self.bucket_bits, size=is_duplicate.sum()
        )
        return _build_postings(
            docs,
            fingerprints=(fingerprints[first_idx], buckets[first_idx]),
            doc_ids=(doc_ids, buckets[first_idx]),
            places=(positions[first_idx], buckets[first_idx]),
            settled=(positions[is_duplicate], np.sort(salts)),
        )

    def cut_repeats(self, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge each document's duplicate windows into maximal spans and remove them from the text."""
        docs = _sort_in_corpus_order(docs)
        positions = np.sort(
            np.concatenate(
                [
                    flatten_list_array(duplicates[name])[0]
                    for name in ("places", "settled")
                ]
            )
        )
        doc_ids = docs["doc_id"].to_pylist()
        texts = docs["text"].to_pylist()
        offsets = sizes_to_offsets(
            [
                sum(len(chunk.split()) for chunk in split_into_chunks(text or b""))
                for text in texts
            ]
        )
        starts_by_doc = np.split(positions, np.searchsorted(positions, offsets[1:-1]))
        rows = []
        for doc_id, text, starts, doc_start, doc_end in zip(
            doc_ids, texts, starts_by_doc, offsets, offsets[1:]
        ):
            spans = _merge_windows(starts - doc_start, self.window)
            n_removed = sum(end - start for start, end in spans)
            rows.append(
                (
                    doc_id,
                    _remove_spans(text, spans) if spans else text,
                    doc_end - doc_start,
                    n_removed,
                    spans,
                )
            )
        return pa.table(list(map(list, zip(*rows))), schema=_RESULT_SCHEMA)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return keys with a bucket id in the high bits and a 32-bit hash in the low bits.

        The bucket count scales with the corpus, so the collision rate stays constant.
        """
        return (hashes >> np.uint64(32 - self.bucket_bits)).view(np.int64)


def _build_postings(
    docs: pa.Table, **list_columns: tuple[np.ndarray, np.ndarray]
) -> pa.Table:
    """Build one row per non-empty bucket for a part. Each column is a (values, bucket ids) pair sorted by bucket."""
    buckets_per_column = [
        bucket_ids[np.diff(bucket_ids, prepend=-1) > 0]
        for _, bucket_ids in list_columns.values()
    ]
    buckets = np.unique(np.concatenate(buckets_per_column)).astype(np.int32)
    columns = {
        name: to_list_array(
            values, np.append(np.searchsorted(bucket_ids, buckets), len(values))
        )
        for name, (values, bucket_ids) in list_columns.items()
    }
    return pa.table(
        {
            "bucket": buckets,
            "part": np.full_like(buckets, docs["part"][0].as_py()),
            **columns,
        }
    )


def _probe_anchors(postings: pa.Table) -> pa.Table:
    """Probe one bucket's anchor index and return the matching anchors and probes for each part."""
    anchors, anchor_offsets = flatten_list_array(postings["anchors"])
    probes, probe_offsets = flatten_list_array(postings["probes"])
    anchor_index, counts = np.unique(anchors, return_counts=True)
    probe_hit = is_in(probes, anchor_index)
    anchor_hit = is_in(
        anchors, np.concatenate([probes[probe_hit], anchor_index[counts > 1]])
    )
    hits = postings.select(["part", "bucket"])
    hits = hits.append_column(
        "anchors", filter_lists(anchors, anchor_offsets, anchor_hit)
    )
    return hits.append_column("probes", filter_lists(probes, probe_offsets, probe_hit))


def _find_duplicate_windows(postings: pa.Table) -> pa.Table:
    """For one bucket, return each part's windows that also occur in a document with a smaller id."""
    positions, offsets = flatten_list_array(postings["places"])
    doc_order = np.argsort(flatten_list_array(postings["doc_ids"])[0])
    is_duplicate = np.empty(len(doc_order), bool)
    is_duplicate[doc_order] = pd.Series(
        flatten_list_array(postings["fingerprints"])[0][doc_order]
    ).duplicated()
    duplicates = filter_lists(positions, offsets, is_duplicate)
    return pa.table(
        {"part": postings["part"], "places": duplicates, "settled": postings["settled"]}
    )


def _sort_in_corpus_order(docs: pa.Table) -> pa.Table:
    """Sort documents deterministically so word positions are stable across stages and task retries."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _tokenize_docs(docs: pa.Table) -> Tokens:
    return Tokens.of(docs["text"].to_pylist())


def _reconstruct_keys(hits: pa.Table, column: str) -> np.ndarray:
    low_bits, offsets = flatten_list_array(hits[column])
    return np.repeat(
        hits["bucket"].to_numpy().astype(np.int64) << 32, np.diff(offsets)
    ) | low_bits.view(np.uint32)


def _merge_windows(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    if not len(starts):
        return []
    is_gap = np.diff(starts) > window
    return list(
        zip(
            starts[np.append(True, is_gap)].tolist(),
            (starts[np.append(is_gap, True)] + window).tolist(),
        )
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the words in ``spans`` and their trailing whitespace from ``text``."""
    word_boundaries = np.flatnonzero(
        np.diff(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)], prepend=False)
    )
    word_starts = np.append(word_boundaries[::2], len(text))
    slice_offsets = [0, *word_starts[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(slice_offsets[::2], slice_offsets[1::2])
    )
