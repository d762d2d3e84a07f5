"""A size-bounded Bloom filter for dropping non-matching rows before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 3
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


class BloomFilter:
    """A broadcast Bloom filter of at most 32 MiB over a column of 64-bit hashes. ``rows`` is scanned twice.

    There are no false negatives. The false positive rate rises when the filter is over capacity, so it must
    be followed by an exact join or count. The filter affects only the cost of that step, not its result.
    """

    def __init__(self, rows: DataFrame, column: str, max_words: int = MAX_WORDS):
        n_words = min(
            1 << max(rows.count() // _KEYS_PER_WORD, 1 << 15).bit_length(), max_words
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        nonzero_words = (
            rows.select(F.col(column).alias("key"))
            .groupBy(
                F.shiftright("key", _WORD_SHIFT)
                .bitwiseAND(n_words - 1)
                .cast("int")
                .alias("word")
            )
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = rows.sparkSession.sparkContext.broadcast(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the 64-bit hashes that might be in the filter."""
        words = self._words.value
        keys = hashes.view(np.int64)
        word = words[(keys >> _WORD_SHIFT) & (len(words) - 1)]
        all_bits_set = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= word >> ((keys >> shift) & 63)
        return all_bits_set.astype(bool)
