"""Compute shingle sets and their min-max hash signatures (Ji et al., 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased estimates per
permutation. They are negatively correlated, so the variance is lower than with two minima.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lakemirror.llm.arrays import sizes_to_bounds, to_list_array
from lakemirror.llm.words import TokenizedTexts, mix_hashes, compute_rolling_hashes

SIGNATURE_SCHEMA = "n_shingles long, digest binary, buckets array<long>"
SHINGLES_SCHEMA = "shingles array<long>"


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes LSH signatures from ASCII-lowercased shingles of ``shingle_words`` words.

    Each band holds the minimum and maximum of ``permutations_per_band`` permutations. With the
    defaults, the false negative rate (no band in common) is about 5 in a million at similarity 0.8,
    and negligible at 0.85.
    """

    shingle_words: int = 5
    bands: int = 40
    permutations_per_band: int = 3
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets.

        A text with fewer than ``shingle_words`` words has one shingle, and one with no words has none.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        word_hashes = words.hashes(self.seed)
        shingle_hashes = compute_rolling_hashes(word_hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            else:
                full_text_shingle = (
                    [xxh3_64_intdigest(word_hashes[start:end])] if end > start else []
                )
                sets.append(np.array(full_text_shingle, np.uint64))
        return np.concatenate([word_hashes[:0], *sets]), sizes_to_bounds(
            np.fromiter(map(len, sets), int)
        )

    def extremes(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the min and max hash of each non-empty set, with shape (permutations, 2, sets)."""
        n_perms = self.bands * self.permutations_per_band
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 2**32, (2, n_perms), np.uint32
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        min_max = np.empty((n_perms, 2, len(starts)), np.uint32)
        for multiplier, increment, (minima, maxima) in zip(
            multipliers | 1, increments, min_max
        ):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        return min_max

    def signatures(self, texts: pa.Array) -> dict:
        """Return each text's shingle count, a digest of its shingle set, and one LSH bucket per band."""
        shingles, bounds = self.shingle_sets(texts)
        non_empty = np.diff(bounds) > 0
        min_max = self.extremes(shingles, bounds[:-1][non_empty]).astype(np.uint64)
        packed = min_max[:, 0] << 32 | min_max[:, 1]
        buckets = mix_hashes(np.arange(self.bands, dtype=np.uint64))[:, None]
        for band_values in np.split(packed, self.permutations_per_band):
            buckets = mix_hashes(buckets + band_values)
        return {
            "n_shingles": np.diff(bounds),
            "digest": [
                xxh3_128_digest(shingles[start:end]) for start, end in pairwise(bounds)
            ],
            "buckets": to_list_array(
                buckets.T.ravel().view(np.int64),
                sizes_to_bounds(non_empty * self.bands),
            ),
        }

    def shingles(self, texts: pa.Array) -> dict:
        shingles, bounds = self.shingle_sets(texts)
        return {"shingles": to_list_array(shingles.view(np.int64), bounds)}
