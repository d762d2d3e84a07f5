"""MinHash signatures and a Bayesian test for early pruning of candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012), using the variant that only prunes and leaves the final decision to an exact comparison.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np

from meterloom.llm.tasks import split_by_weight
from meterloom.llm.words import RaggedArray, mix64

SIGNATURE_TYPE = np.dtype("<u2")

_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity threshold and false negative limits for the Jaccard join.

    A pair is pruned once its probability of reaching ``threshold`` falls below ``tolerance``. This is
    checked after every ``step`` of the ``hashes`` signature values. Bands are as wide as possible while a
    pair exactly at the threshold misses all of them with probability at most ``band_miss``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    band_miss: float = 1e-5
    hashes: int = 160
    step: int = 32

    @cached_property
    def band_width(self) -> int:
        for width in range(self.hashes, 0, -1):
            if (1 - self.threshold**width) ** (self.hashes // width) <= self.band_miss:
                return width
        raise ValueError(
            f"{self.hashes} hashes are too few for a threshold of {self.threshold}."
        )

    @property
    def bands(self) -> int:
        return self.hashes // self.band_width

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Map each number of compared hashes to the minimum number of matches a pair needs to avoid pruning."""
        return {
            num_compared: sum(
                posterior < self.tolerance
                for posterior in compute_posteriors(num_compared, self.threshold)[:-1]
            )
            for num_compared in (*range(self.step, self.hashes, self.step), self.hashes)
        }


def compute_posteriors(num_compared: int, threshold: float) -> list[float]:
    """Return P(similarity >= ``threshold``) under a uniform prior for each match count from 0 to ``num_compared``.

    The posterior is Beta(matches + 1, misses + 1), whose upper tail equals a binomial lower tail.
    """
    trials = num_compared + 1
    return list(
        accumulate(
            comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
            for k in range(trials)
        )
    )


def compute_signatures(shingles: RaggedArray, num_hashes: int) -> np.ndarray:
    """Return one signature per text: its minimum shingle hash under ``num_hashes`` permutations, 16 bits each."""
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    min_hashes = np.empty((num_hashes, len(shingles.offsets) - 1), np.uint32)
    for start, end in split_by_weight(shingles.lengths, _SHINGLES_PER_BATCH):
        values = shingles.values[
            shingles.offsets[start] : shingles.offsets[end]
        ].astype(np.uint32)
        text_offsets = shingles.offsets[start:end] - shingles.offsets[start]
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, min_hashes[:, start:end]):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), text_offsets, out=row
            )
    return np.ascontiguousarray(
        (min_hashes ^ (min_hashes >> np.uint32(16))).T, SIGNATURE_TYPE
    )


def prune_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, rules: JaccardConfig
) -> np.ndarray:
    """Return the indices of the (``left``, ``right``) pairs whose ``signatures`` pass the incremental Bayesian test."""
    pair_indices = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    offset = 0
    for num_compared, min_matches in rules.least_matches.items():
        chunk = np.ascontiguousarray(signatures[:, offset:num_compared])
        matches += np.count_nonzero(
            chunk.take(left[pair_indices], axis=0)
            == chunk.take(right[pair_indices], axis=0),
            axis=1,
        )
        is_candidate = matches >= min_matches
        pair_indices = pair_indices[is_candidate]
        matches = matches[is_candidate]
        offset = num_compared
    return pair_indices
