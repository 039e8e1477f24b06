"""A double-array trie: a set of byte strings in three flat arrays (Aoe, 1989)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_NONE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``. The root is state 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from keys and their values, which must be non-negative. Bases are allocated first-fit."""
        size = sum(map(len, entries)) + 512
        base = [0] * size
        check = [_NONE] * size
        value = [_NONE] * size
        occupied = bytearray(size)
        stack = [(0, 0, list(entries))]
        first_free = 256
        end = 256
        while stack:
            state, depth, keys = stack.pop()
            branches = defaultdict(list)
            for key in keys:
                if len(key) == depth:
                    value[state] = entries[key]
                else:
                    branches[key[depth]].append(key)
            if not branches:
                continue
            if len(occupied) < end + 512:
                for array, fill_value in (
                    (base, 0),
                    (check, _NONE),
                    (value, _NONE),
                    (occupied, 0),
                ):
                    array.extend([fill_value] * size)
            min_byte = min(branches)
            slot = first_free = occupied.find(0, first_free)
            while any(occupied[slot - min_byte + byte] for byte in branches):
                slot = occupied.find(0, slot + 1)
            base[state] = slot - min_byte
            end = max(end, base[state] + 256)
            for byte, child_keys in branches.items():
                child = base[state] + byte
                occupied[child], check[child] = 1, state
                stack.append((child, depth + 1, child_keys))
        return cls(np.array(base[:end]), np.array(check[:end]), np.array(value[:end]))

    def prefixes(self, text: bytes, start: int) -> list[tuple[int, int]]:
        """Return the end offset and value of every key that is a prefix of ``text[start:]``, shortest first."""
        base = self.base.data
        check = self.check.data
        value = self.value.data
        state, matches = 0, []
        for pos in range(start, len(text)):
            child = base[state] + text[pos]
            if check[child] != state:
                break
            state = child
            if value[state] != _NONE:
                matches.append((pos + 1, value[state]))
        return matches

    def prefixes_at(
        self, text: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Run a vectorized ``prefixes`` search from each start offset up to its limit.

        For each key length, shortest first, yields the length, the matching indices into ``starts`` and the values.
        """
        active = np.arange(len(starts))
        states = np.zeros(len(starts), np.intp)
        length = 0
        max_lengths = limits - starts
        while len(active):
            children = self.base[states] + text.take(
                starts[active] + length, mode="clip"
            )
            length += 1
            valid = np.flatnonzero(
                (self.check[children] == states) & (max_lengths[active] >= length)
            )
            active, states = active[valid], children[valid]
            values = self.value[states]
            terminal = np.flatnonzero(values != _NONE)
            yield length, active[terminal], values[terminal]
