"""A minimal perfect hash function based on BBHash (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into one bit array per level. Keys without a collision set their bit, and colliding keys move on to the
next, smaller level. A key's slot is its rank (the number of set bits before its own), so n keys map to 0 to n - 1.
"""

from typing import NamedTuple

import numpy as np

from cuverie.llm import batches

_BITS_PER_KEY = 2
_WORD_BITS = 64


class PerfectHash(NamedTuple):
    """``bits`` concatenates all levels at the bit offsets ``bounds``. ``ranks`` counts the set bits before each word.

    The hash alone can map an unknown key to a valid slot, so ``keys`` stores each slot's key to verify lookups.
    """

    bits: np.ndarray
    bounds: np.ndarray
    ranks: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for 64-bit integer keys. Key order and duplicates do not affect the result."""
        keys = remaining = np.unique(keys).astype(np.int64)
        levels = []
        while len(remaining):
            size = _WORD_BITS * (1 + _BITS_PER_KEY * len(remaining) // _WORD_BITS)
            positions = _places(remaining, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            remaining = remaining[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([*levels, np.zeros(0, bool)]), bitorder="little"
        ).view("<u8")
        level_sizes, popcounts = (
            np.array(sizes, np.int64)
            for sizes in (list(map(len, levels)), np.bitwise_count(bits))
        )
        perfect_hash = cls(
            bits,
            batches.counts_to_offsets(level_sizes),
            batches.counts_to_offsets(popcounts),
            np.empty_like(keys),
        )
        perfect_hash.keys[perfect_hash._unverified(keys)] = keys
        return perfect_hash

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 for unknown keys."""
        slots = self._unverified(keys)
        candidates = np.flatnonzero(slots >= 0)
        slots[candidates[self.keys[slots[candidates]] != keys[candidates]]] = -1
        return slots

    def _unverified(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        for level, (start, size) in enumerate(zip(self.bounds, np.diff(self.bounds))):
            word_index, bit_index = np.divmod(
                start + _places(keys[remaining], level, size), _WORD_BITS
            )
            bits = self.bits[word_index]
            mask = np.uint64(1) << bit_index.astype(np.uint64)
            found = bits & mask > 0
            slots[remaining[found]] = (
                self.ranks[word_index] + np.bitwise_count(bits & (mask - np.uint64(1)))
            )[found]
            remaining = remaining[~found]
        return slots


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return (
        batches.mix64(keys.astype(np.int64).view(np.uint64) + salt) % np.uint64(size)
    ).astype(np.int64)
