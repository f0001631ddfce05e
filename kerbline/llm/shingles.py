"""Word shingling, and the bounds that a Jaccard threshold implies for pairs of shingle sets."""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from kerbline.llm.tasks import find_run_starts

# The minimum set size of each size band. Bands grow by a factor of about 1.5.
BAND_STARTS = (1, *(math.ceil(6 * 1.5**step) for step in range(52)))

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)


def compute_shingle_set(text: bytes, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles of `n_words` words, or all its words if fewer.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(n_words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1].copy()
    for offset in range(1, width):
        shingles *= _ODD_MULTIPLIER
        shingles ^= shingles >> _HALF_HASH_BITS
        shingles += word_hashes[offset : offset + len(shingles)]
    shingles.sort()
    return shingles[find_run_starts(shingles)]


@dataclass(frozen=True)
class JaccardThreshold:
    """A threshold in exact integer arithmetic: two sets match if `whole * intersection >= shared * union`."""

    shared: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return self.whole * overlap >= self.shared * (summed_sizes - overlap)

    def bands(self, size: int) -> range:
        """Return the bands that can contain a match of equal or smaller size. The last is the set's own band."""
        min_size = -(-size * self.shared // self.whole)
        return range(
            bisect_right(BAND_STARTS, min_size) - 1, bisect_right(BAND_STARTS, size)
        )

    def max_difference(self, smaller_size: int) -> int:
        """Return the maximum size of the symmetric difference of two matching sets."""
        return smaller_size * (self.whole - self.shared) // self.shared

    def part_keys(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return a set's join keys for pairs whose smaller set is in `band`, and how many keys can be pruned.

        The hash space is split into more partitions than two matching sets can differ in, and each key is a
        signature of the set's shingles in one partition. Under any global key order, two matching sets therefore
        still share a key after each drops its prunable keys from the end (prefix filtering). A key combines
        shingles from across the text, so unrelated texts rarely share one, even if their phrases are common.
        """
        max_size = BAND_STARTS[band + 1] - 1
        min_parts = self.max_difference(max_size) + 1
        n_parts = min_parts + min_parts // 8 + 2 * math.isqrt(min_parts) + 2
        part_ids = (
            (shingles >> _HALF_HASH_BITS) * np.uint64(n_parts)
        ) >> _HALF_HASH_BITS
        keys = (
            np.add.reduceat(shingles, find_run_starts(part_ids)).view(np.int64) ^ band
        )
        # Empty partitions are not selective, so they sort last. If some cannot be pruned, one key represents them all.
        n_prunable = len(keys) - self.max_difference(min(len(shingles), max_size)) - 1
        return (keys, n_prunable) if n_prunable >= 0 else (np.append(keys, band), 0)
