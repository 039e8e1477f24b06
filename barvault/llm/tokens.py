"""Token hashes for a batch of texts, stored in one flat array for vectorized window hashing."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Approximate chunk size in bytes. Texts are tokenized in chunks because a token list uses about 10x the text's memory.
_STRETCH = 1 << 16

_WHITE_SPACE = re.compile(rb"\s")


def split_into_chunks(text: bytes) -> Iterator[bytes]:
    """Split a text at ASCII whitespace into consecutive chunks of fewer than ``2 ** 16`` words."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + _STRETCH):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


@dataclass(frozen=True)
class Tokens:
    """Flattened token hashes. The tokens of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Iterable[bytes | None],
        tokenize: Callable[[bytes], list[bytes]] = bytes.split,
    ) -> Tokens:
        """Tokenize UTF-8 texts and hash each token. Tokens must not span whitespace; a null text has no tokens."""
        hash_arrays = [np.empty(0, np.uint64)]
        bounds = [0]
        for text in texts:
            bounds.append(bounds[-1])
            for tokens in map(tokenize, split_into_chunks(text or b"")):
                hash_arrays.append(
                    np.fromiter(
                        map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
                    )
                )
                bounds[-1] += len(tokens)
        return cls(np.concatenate(hash_arrays), np.array(bounds, np.int64))

    def owners(self, places: np.ndarray) -> np.ndarray:
        """Map ``places``, which are indices into ``hashes``, to the indices of the texts containing them."""
        return np.searchsorted(self.bounds, places, side="right") - 1

    def positions(self) -> np.ndarray:
        """Return each token's zero-based position within its text."""
        return np.arange(len(self.hashes)) - np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )

    def rolling(self, offsets: Sequence[int]) -> np.ndarray:
        """Hash the window at ``offsets`` from each token. Hashes of windows that cross a text boundary are invalid."""
        count = len(self.hashes)
        padded = np.concatenate([self.hashes, np.zeros(max(offsets), np.uint64)])
        hashes = np.zeros(count, np.uint64)
        for offset in offsets:
            hashes += padded[offset : offset + count]
            hashes *= _MULTIPLIER
        return hashes
