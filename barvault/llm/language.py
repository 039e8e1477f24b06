"""Language identification with hyperdimensional profiles.

Each letter is assigned a random vector of +1 and -1. An n-gram is encoded as the product of its letter vectors, each
rotated by its position, and a text's profile is the sum of its n-gram vectors. A language's prototype is the sum of its
training profiles, and a text is classified by the prototype with the highest cosine similarity. The model size is
independent of the corpus and the alphabet, and no text is ever shuffled.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, inline, posexplode

from barvault.llm.batches import sizes_to_offsets, text_slices

UNDETERMINED = "und"

# The prototypes are sent to every task; this bounds their size.
MAX_LANGUAGES = 1_000

# Chunk sizes, in characters and distinct n-grams respectively. Sums of this many terms are exact in float32.
_STRETCH = 1 << 20
_SLAB = 512

# An odd number just above the largest code point, so that n-grams of up to three letters have unique keys.
_RADIX = np.uint64(0x110001)


@dataclass(frozen=True)
class ProfileSpace:
    """Vector space for text profiles. Unrelated profiles have a cosine similarity of about ``dimensions ** -0.5``."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 8 or self.dimensions % 8 or self.ngram < 2:
            raise ValueError(
                "dimensions must be a positive multiple of 8, and an n-gram needs at least two letters"
            )

    def bundle(self, texts: Sequence[str | None], group_ids: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors of ``texts`` into one integer profile per group.

        Letters are lowercased and all other characters are treated as spaces. N-grams with two consecutive spaces
        are skipped, which also prevents n-grams from spanning adjacent texts.
        """
        padded = [f" {text or ''} " for text in texts]
        joined = "".join(padded)
        offsets = sizes_to_offsets([len(text) for text in padded])
        profiles = np.zeros((group_ids.max() + 1, self.dimensions), np.int64)
        for start in range(0, len(joined) - self.ngram + 1, _STRETCH):
            codes, ngrams = self._ngrams(
                joined[start : start + _STRETCH + self.ngram - 1]
            )
            code_group_ids = np.repeat(
                group_ids, np.diff(np.clip(offsets - start, 0, len(codes)))
            )
            profiles += self._add_up(ngrams, codes, code_group_ids, len(profiles))
        return profiles

    def _ngrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the n-grams of ``text`` into a code per position and each code's letters (0 for space)."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
        lowercase_map = np.bincount(code_points).astype(np.uint64)
        observed = np.flatnonzero(lowercase_map)
        lowercase_map[observed] = [
            ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, observed)
        ]
        windows = np.lib.stride_tricks.sliding_window_view(
            lowercase_map[code_points], self.ngram
        )
        keys = windows[:, 0].copy()
        for pos in range(1, self.ngram):
            keys *= _RADIX
            keys += windows[:, pos]
        codes, unique_keys = pd.factorize(keys, size_hint=1 << 14)
        position_by_code = np.empty(len(unique_keys), np.intp)
        position_by_code[codes] = np.arange(len(codes))
        return codes, windows[position_by_code]

    def _add_up(
        self,
        ngrams: np.ndarray,
        codes: np.ndarray,
        group_ids: np.ndarray,
        num_groups: int,
    ) -> np.ndarray:
        """Compute each distinct n-gram's vector once, then sum the vectors per group, weighted by frequency."""
        is_valid = ~((ngrams[:, 1:] == 0) & (ngrams[:, :-1] == 0)).any(axis=1)
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        vectors = np.array([self._letter_bits(letter) for letter in alphabet])
        rotated = [
            np.roll(vectors, self.ngram - 1 - pos, axis=1) for pos in range(self.ngram)
        ]

        flat_idx = np.sort((codes * num_groups + group_ids).astype(np.uint32))
        offsets = np.searchsorted(
            flat_idx,
            np.arange(0, len(ngrams) + _SLAB, _SLAB, dtype=np.uint32) * num_groups,
        )
        totals = np.zeros(num_groups)
        negative_counts = np.zeros((num_groups, self.dimensions), np.float32)
        for start, low, high in zip(range(0, len(ngrams), _SLAB), offsets, offsets[1:]):
            chunk = letter_ids[start : start + _SLAB]
            counts = np.bincount(
                flat_idx[low:high] - start * num_groups,
                minlength=len(chunk) * num_groups,
            )
            counts = (
                counts.reshape(len(chunk), -1).T * is_valid[start : start + _SLAB]
            ).astype(np.float32)
            # A set bit represents -1, so the element-wise product of vectors is the XOR of their bits.
            ngram_bits = np.bitwise_xor.reduce(
                [rotated[pos][chunk[:, pos]] for pos in range(self.ngram)]
            )
            active_groups = np.flatnonzero(counts.any(axis=1))
            negative_counts[active_groups] += counts[active_groups] @ np.unpackbits(
                ngram_bits, axis=1
            ).astype(np.float32)
            totals += counts.sum(axis=1)
        return (totals[:, None] - 2 * negative_counts).astype(np.int64)

    def _letter_bits(self, letter: int) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
                self.dimensions // 8
            ),
            np.uint8,
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """A trained model: languages in alphabetical order, each with an L2-normalised prototype."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def nearest(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """Return the nearest language for each text and its cosine similarity, clipped to [0, 1]."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        profiles = self.space.bundle(texts, np.arange(len(texts))).astype(np.float64)
        norms = np.linalg.norm(profiles, axis=1)
        # Unlike a matrix product, einsum sums in the same order regardless of the other rows in the batch.
        similarities = (
            np.einsum("td,ld->tl", profiles, self.prototypes)
            / np.maximum(norms, 1)[:, None]
        )
        matches = zip(
            norms,
            similarities.argmax(axis=1),
            similarities.max(axis=1).clip(0, 1).tolist(),
        )
        return [
            (self.languages[idx], score) if norm else (UNDETERMINED, 0.0)
            for norm, idx, score in matches
        ]


def train_language_profiles(
    examples: DataFrame, space: ProfileSpace = ProfileSpace()
) -> LanguageProfiles:
    """Train one prototype per ``lang`` from the full ``text`` of its examples.

    Each task pre-aggregates its own rows, so skew towards one language adds no cost. The sums are integers and do not
    depend on the partitioning. Rows with a null language or no letters contribute nothing, duplicate rows count each
    time, and other columns are ignored. Empty input gives a model with no languages.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for rows in text_slices(batch["text"]):
                languages, group_ids = np.unique(
                    batch["lang"][rows].to_numpy(zero_copy_only=False),
                    return_inverse=True,
                )
                for language, profile in zip(
                    languages, space.bundle(batch["text"][rows].to_pylist(), group_ids)
                ):
                    sums[language] += profile
                _check_language_count(len(sums))
        for language, profile in sums.items():
            yield pa.record_batch({"lang": [language], "profile": [profile]})

    weights = (
        examples.select(col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(aggregate_partition, "lang string, profile array<long>")
        .select("lang", posexplode("profile").alias("dimension", "weight"))
        .groupBy("lang", "dimension")
        .agg(F.sum("weight").alias("weight"))
        .limit(MAX_LANGUAGES * space.dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    languages = weights["lang"].unique().to_pylist()
    _check_language_count(len(languages))
    sums = weights["weight"].to_numpy().reshape(-1, space.dimensions).astype(np.float64)
    norms = np.linalg.norm(sums, axis=1)
    trained_languages = tuple(
        language for language, norm in zip(languages, norms) if norm
    )
    return LanguageProfiles(
        space, trained_languages, sums[norms > 0] / norms[norms > 0, None]
    )


def identify_languages(docs: DataFrame, model: LanguageProfiles) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (cosine similarity, 0 to 1) columns of ``docs``.

    Only ``text`` is read, in full but in bounded chunks; duplicate rows get identical predictions. A text that is
    null, empty or has no letters gets ``und`` and 0, as does every text if the model has no languages. Ties are
    broken alphabetically. Empty input gives an empty result.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, max_rows=192)
        predictions = [
            prediction
            for rows in slices
            for prediction in model.nearest(texts[rows].to_pylist())
        ]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    # Wrap the UDF in a generator so that it is evaluated only once, even if a downstream filter uses its output.
    return docs.drop("lang_pred", "score").select(
        "*", inline(array(predict_language("text")))
    )


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
