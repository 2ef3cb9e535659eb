"""MinHash signatures over word shingles, with Bayesian pruning of candidate pairs.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Two signatures match at each position with
probability equal to their Jaccard similarity. Under a uniform prior, m matches among n values give the posterior
Beta(m + 1, n - m + 1). A pair is pruned once the posterior mass at or above the threshold falls below the tolerance.
"""

import math
from collections.abc import Sequence

import numpy as np
import xxhash

# Number of signature values compared in each pruning step.
_VALUES_PER_STEP = 32
_SHINGLE_BATCH_SIZE = 512
# Multiplicative hashing constant: the odd number nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def posterior_above_threshold(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return the posterior probability that similarity >= ``threshold``, computing the Beta tail as a binomial sum."""
    trials = n_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(n_matches + 1)
    )


class MinHasher:
    """Computes and compares MinHash signatures for a given similarity threshold.

    The LSH band size is chosen so that a pair at the threshold matches in about a third of the bands, and the band
    count so that the probability of matching in none is below the tolerance. Values are truncated to 16 bits; the
    resulting collisions can only retain a pair, never prune it.
    """

    def __init__(self, shingle_words: int, threshold: float, tolerance: float):
        if shingle_words < 1 or not 0.1 <= threshold <= 1 or not 1e-12 <= tolerance < 1:
            raise ValueError(
                "Shingles need a word, the threshold lies in [0.1, 1] and the tolerance in [1e-12, 1)."
            )
        self.shingle_words = shingle_words
        capped_threshold = min(threshold, 0.95)
        self.band_values = max(1, round(math.log(1 / 3, capped_threshold)))
        self.bands = math.ceil(
            math.log(tolerance, 1 - capped_threshold**self.band_values)
        )
        n_hashes = self.bands * self.band_values
        seeds = [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(n_hashes)]
        self._multipliers = np.array(seeds, np.uint32)
        self._steps = [
            (start, min(start + _VALUES_PER_STEP, n_hashes))
            for start in range(0, n_hashes, _VALUES_PER_STEP)
        ]
        self._fewest_agreements = [
            next(
                (
                    m
                    for m in range(end)
                    if posterior_above_threshold(threshold, m, end) >= tolerance
                ),
                end,
            )
            for _, end in self._steps
        ]

    def signature(self, words: Sequence[bytes]) -> bytes | None:
        """Return the MinHash signature of the word shingles, or ``None`` if there are too few words for a shingle."""
        n_shingles = len(words) - self.shingle_words + 1
        if n_shingles < 1:
            return None
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingle_hashes = np.zeros(n_shingles, np.uint64)
        for offset in range(self.shingle_words):
            shingle_hashes = (
                shingle_hashes + word_hashes[offset : offset + n_shingles]
            ) * _MULTIPLIER
        values = (shingle_hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
            permuted = np.outer(
                values[start : start + _SHINGLE_BATCH_SIZE], self._multipliers
            )
            min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
        return (min_hashes >> 1).astype("<u2").tobytes()

    @staticmethod
    def matrix(signatures: Sequence[bytes]) -> np.ndarray:
        """Decode signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures), "<u2").reshape(len(signatures), -1)

    def prune(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidate indices that may still meet the threshold with ``row`` after all pruning steps."""
        matches = np.zeros(len(candidates), np.int64)
        for (start, end), min_matches in zip(
            self._steps, self._fewest_agreements, strict=True
        ):
            if not len(candidates):
                break
            matches += (
                signatures[candidates, start:end] == signatures[row, start:end]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def first_meet_in(
        self, band: int, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidate indices that match ``row`` in this band but in no earlier band."""
        end = (band + 1) * self.band_values
        matches = (
            (signatures[candidates, :end] == signatures[row, :end])
            .reshape(-1, band + 1, self.band_values)
            .all(axis=2)
        )
        return candidates[matches[:, -1] & ~matches[:, :-1].any(axis=1)]
