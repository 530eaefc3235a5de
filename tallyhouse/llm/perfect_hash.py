"""A minimal perfect hash function, based on Limasset, Rizk, Chikhi and Peterlongo (SEA 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tallyhouse.llm import arrays


@dataclass(frozen=True)
class PerfectHash:
    """Maps a fixed set of n 64-bit keys to slots 0 to n - 1 using about four bits per key, without storing the keys.

    Keys are hashed into one bit array per level. Keys that do not collide set their bit, and the rest move on to the
    next, smaller level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    bits: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash from distinct keys."""
        if not arrays.run_starts(np.sort(keys)).all():
            raise ValueError("A perfect hash needs distinct keys")
        bitmaps = []
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)
            positions = _bit_positions(keys, len(bitmaps), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            bitmaps.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *bitmaps]),
            arrays.lengths_to_offsets([64 * len(b) for b in bitmaps]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Unknown keys get -1 or an arbitrary slot, so callers must verify the match."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.levels)):
            positions = start + _bit_positions(keys[pending], level, end - start)
            word = positions >> 6
            bit = np.uint64(1) << (positions & 63).astype(np.uint64)
            found = (self.bits[word] & bit) != 0
            word, bit = word[found], bit[found]
            slots[pending[found]] = self._bits_before[word] + np.bitwise_count(
                self.bits[word] & (bit - np.uint64(1))
            )
            pending = pending[~found]
        return slots

    @cached_property
    def _bits_before(self) -> np.ndarray:
        return arrays.lengths_to_offsets(np.bitwise_count(self.bits))


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (arrays.mix64(keys, level) % np.uint64(size)).astype(np.int64)
