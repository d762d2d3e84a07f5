"""A minimal perfect hash function for 64-bit keys, using about 3.3 bits per key.

The structure is a cascade of bit arrays (Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets", 2017). Each key is assigned to the first level where it has no collision, which takes 1.6
levels on average. Its slot is the rank of its bit, i.e. the number of set bits before it.
"""

import numpy as np

from meterloom.llm.words import mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """A one-to-one mapping from the n keys it was built from to the slots 0 to n - 1."""

    def __init__(self, level_bits: np.ndarray, words: np.ndarray):
        self._level_bits, self._words = level_bits, words
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys.")
        levels: list[np.ndarray] = []
        while len(keys):
            size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            bit_indices = _bit_in_level(keys, len(levels), size)
            levels.append(np.bincount(bit_indices, minlength=size) == 1)
            keys = keys[~levels[-1][bit_indices]]
        words = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(np.array([len(level) for level in levels], "<u8"), words)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self._level_bits.tolist()):
            if not len(unresolved):
                break
            word_idx, bit_offset = np.divmod(
                level_offset + _bit_in_level(keys[unresolved], level, size), 64
            )
            bit_mask = np.uint64(1) << bit_offset.astype(np.uint64)
            is_set = self._words[word_idx] & bit_mask != 0
            rank = self._ones_before[word_idx] + np.bitwise_count(
                self._words[word_idx] & (bit_mask - np.uint64(1))
            )
            slots[unresolved[is_set]] = rank[is_set]
            unresolved = unresolved[~is_set]
            level_offset = level_offset + size
        return slots

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes in bits, and bit arrays as little-endian 64-bit words."""
        return (
            len(self._level_bits).to_bytes(8, "little")
            + self._level_bits.tobytes()
            + self._words.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))


def _bit_in_level(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(mix64(keys.view(np.uint64)) + np.uint64(level + 1)) % np.uint64(size)
    ).astype(np.int64)
