"""SentencePiece encoding and decoding, using Viterbi segmentation over a unigram model with byte fallback.

Spaces are represented by the marker ``▁``, which is also prepended to each text. No other normalisation is applied.
Out-of-vocabulary characters, including a literal ``▁``, are encoded as UTF-8 byte pieces, so the round trip is
lossless. Encoding and decoding each take a single pass over the rows, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, when

from barvault.llm.batches import (
    sizes_to_offsets,
    filter_lists,
    text_slices,
    to_list_array,
)
from barvault.llm.trie import DoubleArrayTrie

MARKER = "▁"

# An out-of-vocabulary character scores this much below the rarest piece, as it does in SentencePiece.
_FALLBACK_PENALTY = 10.0

# Words up to this many bytes use the vectorised search. Longer ones are too rare to batch and are segmented one by one.
_SHORT_WORD = 96

# Approximate number of bytes segmented per chunk, regardless of text length.
_STRETCH = 2 << 20

# Byte length of a UTF-8 character, indexed by its leading byte.
_CHARACTER_BYTES = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``surfaces`` and ``scores`` map a piece id to its decoded bytes and log probability.

    ``breaks[a, b]`` is true if byte ``b`` never follows ``a`` within a piece or character. Every segmentation has a
    boundary between such bytes, so a text can be split there into *words* that are segmented independently.
    """

    surfaces: Sequence[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    fallback_score: float
    trie: DoubleArrayTrie
    breaks: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load the vocabulary from a SentencePiece model file, which must have byte fallback.

        BPE models store merge ranks instead of log probabilities, so their pieces are scored by Zipf's law:
        the piece of rank ``r`` gets a probability proportional to ``1 / r``.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            id_
            for id_ in range(len(model))
            if not any(is_special(id_) for is_special in special_checks)
        ]

        surfaces = [b""] * len(model)
        scores = [model.get_score(id_) for id_ in range(len(model))]
        surfaces[model.unk_id()] = " ⁇ ".encode()
        for byte, id_ in enumerate(byte_ids):
            surfaces[id_] = bytes([byte])
        for id_ in normal_ids:
            surfaces[id_] = model.id_to_piece(id_).replace(MARKER, " ").encode()
        if all(scores[id_].is_integer() for id_ in normal_ids):
            harmonic_sum = sum(1 / rank for rank in range(1, len(normal_ids) + 1))
            for rank, id_ in enumerate(normal_ids, 1):
                # Round to float32, like stored scores, so that sums are exact and tied paths compare equal.
                scores[id_] = float(np.float32(-math.log(rank * harmonic_sum)))

        vocab = {surfaces[id_]: id_ for id_ in normal_ids}
        breaks = np.tile(np.arange(256) & 0xC0 != 0x80, (256, 1))
        for pair in {pair for surface in vocab for pair in pairwise(surface)}:
            breaks[pair] = False
        trie = DoubleArrayTrie.of(vocab)
        fallback = min(scores) - _FALLBACK_PENALTY
        return cls(
            surfaces,
            np.array(scores),
            np.array(byte_ids, np.int32),
            model.unk_id(),
            fallback,
            trie,
            breaks,
        )

    def token_ids(self, texts: Sequence[bytes | None]) -> pa.ListArray:
        """Encode UTF-8 texts as token ids. Each distinct word is segmented only once per chunk."""
        prefixed = [b" " + text if text else b"" for text in texts]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in prefixed])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.breaks[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        split_points = np.linspace(
            0, len(data), max(round(len(data) / _STRETCH), 1) + 1, dtype=np.int64
        )
        ids = [np.empty(0, np.int32)]
        id_offsets = np.zeros_like(text_offsets)
        for start, end in pairwise(
            np.unique([pos + is_boundary[pos:].argmax() for pos in split_points])
        ):
            word_offsets = start + np.flatnonzero(is_boundary[start : end + 1])
            buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
            words = pa.Array.from_buffers(
                pa.large_binary(), len(word_offsets) - 1, buffers
            ).dictionary_encode()
            paths = self.best_paths(
                words.dictionary.to_numpy(zero_copy_only=False).tolist()
            ).take(words.indices)
            ids.append(paths.values.to_numpy())
            id_offsets += paths.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets.clip(start, end))
            ]
        return to_list_array(np.concatenate(ids), id_offsets)

    def texts(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode lists of token ids to text.

        The leading marker is stripped, other markers become spaces, and byte pieces are decoded as UTF-8. Control
        pieces are dropped, null and unknown ids decode to `` ⁇ ``, and invalid UTF-8 is replaced with U+FFFD.
        """
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
        )
        pieces = pa.array(self.surfaces, pa.binary()).take(valid_ids)
        joined = pc.binary_join(
            to_list_array(
                pieces,
                sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )
        return pa.array(
            [
                text.removeprefix(b" ").decode(errors="replace")
                for text in joined.to_pylist()
            ],
            pa.string(),
        )

    def best_paths(self, words: list[bytes]) -> pa.ListArray:
        """Compute ``best_path`` for a batch of words, with a vectorised search that advances one character per step."""
        data = np.frombuffer(b"".join(words), np.uint8)
        offsets = sizes_to_offsets(list(map(len, words)))
        is_short = np.diff(offsets) <= _SHORT_WORD
        # Viterbi state per byte: the score of the best path ending there, and the id and length of its last piece.
        best_scores = np.full(len(data), -np.inf)
        last_id = self.byte_ids[data]
        last_length = np.ones(len(data), np.uint8)

        def update_best(
            positions: np.ndarray, path_scores: np.ndarray, ids: np.ndarray, length: int
        ) -> None:
            improved = np.flatnonzero(path_scores > best_scores[positions])
            positions = positions[improved]
            best_scores[positions], last_id[positions], last_length[positions] = (
                path_scores[improved],
                ids[improved],
                length,
            )

        starts, ends = word_starts, path_ends = (
            offsets[:-1][is_short],
            offsets[1:][is_short],
        )
        prefix_scores = np.zeros(len(starts))
        while len(starts):
            for length, matched, ids in self.trie.prefixes_at(data, starts, ends):
                update_best(
                    starts[matched] + (length - 1),
                    prefix_scores[matched] + self.scores[ids],
                    ids,
                    length,
                )
            positions = starts + _CHARACTER_BYTES[data[starts]] - 1
            update_best(
                positions,
                prefix_scores + self.fallback_score,
                self.byte_ids[data[positions]],
                1,
            )
            active = np.flatnonzero(positions + 1 < ends)
            starts = positions[active] + 1
            ends = ends[active]
            prefix_scores = best_scores[positions[active]]

        on_path = np.zeros(len(data), bool)
        while len(path_ends):
            on_path[path_ends - 1] = True
            path_ends = path_ends - last_length[path_ends - 1]
            word_starts, path_ends = (
                word_starts[path_ends > word_starts],
                path_ends[path_ends > word_starts],
            )
        for word_idx in np.flatnonzero(~is_short):
            ids = self.best_path(words[word_idx])
            positions = slice(offsets[word_idx], offsets[word_idx] + len(ids))
            last_id[positions], on_path[positions] = ids, True
        return filter_lists(last_id, offsets, on_path)

    def best_path(self, text: bytes) -> list[int]:
        """Return the ids of the highest-scoring segmentation of UTF-8 ``text``. Ties favour the longer last piece."""
        scores = self.scores.data
        char_lengths = _CHARACTER_BYTES.data
        prefixes = self.trie.prefixes
        best_scores = [0.0] + [-math.inf] * len(text)
        backpointers = [None] * (len(text) + 1)
        start = 0
        while start < len(text):
            for end, id_ in prefixes(text, start):
                if (path_score := best_scores[start] + scores[id_]) > best_scores[end]:
                    best_scores[end], backpointers[end] = path_score, (start, id_)
            end = start + char_lengths[text[start]]
            if (path_score := best_scores[start] + self.fallback_score) > best_scores[
                end
            ]:
                best_scores[end], backpointers[end] = path_score, (start, None)
            start = end
        ids, end = [], len(text)
        while end:
            start, id_ = backpointers[end]
            ids += (
                [self.byte_ids[byte] for byte in reversed(text[start:end])]
                if id_ is None
                else [id_]
            )
            end = start
        return ids[::-1]


def encode(docs: DataFrame, model: PieceModel, *, verify: bool = False) -> DataFrame:
    """Tokenise the full ``text`` of each document, adding or replacing the ``token_ids`` and ``n_tokens`` columns.

    With ``verify``, the same task also decodes the ids, and ``round_trip`` records whether the result equals the input.

    Null text gives null ids and empty text an empty list, both with 0 tokens. Encoding is deterministic, including
    tie-breaking (see ``PieceModel.best_path``). Empty input gives an empty result.
    """
    output_fields = {"token_ids": "array<int>", "n_tokens": "long"} | (
        {"round_trip": "boolean"} if verify else {}
    )

    def encode_chunk(texts: pa.Array) -> pa.StructArray:
        ids = model.token_ids(texts.to_pylist())
        columns = [
            pc.if_else(texts.is_valid(), ids, pa.scalar(None, ids.type)),
            ids.value_lengths().cast(pa.int64()),
        ]
        if verify:
            columns.append(
                pc.equal(model.texts(ids).cast(pa.binary()), texts.fill_null(b""))
            )
        return pa.StructArray.from_arrays(columns, list(output_fields))

    @arrow_udf(", ".join(map(" ".join, output_fields.items())))
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts, max_bytes=_STRETCH):
                yield encode_chunk(texts[rows])

    return docs.drop(*output_fields).select(
        "*", inline(array(encode_batches(col("text").cast("binary"))))
    )


def decode(rows: DataFrame, model: PieceModel, into: str = "text") -> DataFrame:
    """Decode ``token_ids`` to text, adding or replacing the column named by ``into``.

    A null list decodes to null, and empty input gives an empty result. See ``PieceModel.texts`` for invalid ids.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), 256):
                yield model.texts(id_lists[start : start + 256])

    return rows.withColumn(
        into, when(col("token_ids").isNotNull(), decode_batches("token_ids"))
    )
