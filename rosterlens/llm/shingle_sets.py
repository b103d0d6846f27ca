"""Compute shingle sets and their signatures. Any two similar sets are guaranteed to share a signature.

Signatures follow Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015). Shingles
are hashed into more buckets than two similar sets can differ in, and each bucket's contents form a signature.
Combinations of shingles stay selective even in a corpus so large that every individual shingle is common.
"""

from typing import NamedTuple

import numpy as np
import xxhash

from rosterlens.llm.arrays import run_start_mask, splitmix64


class Signatures(NamedTuple):
    """A set's signatures for one size class. A similar set shares more than ``spare`` of them."""

    values: np.ndarray
    spare: int


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces a single shingle, and one with no words produces the empty set.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    shingles = hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + hashes[offset : offset + n_shingles]
        )
    shingles = np.sort(splitmix64(shingles))
    return shingles[run_start_mask(shingles)]


def signatures(shingles: np.ndarray, percent: int) -> list[Signatures]:
    """Return signatures for each power-of-two size class that could contain this set or a larger similar set."""
    size = len(shingles)
    if not size:
        return []
    max_match_size = size * 100 // percent
    max_differences = max_match_size - size
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    result = []
    for size_class in range(
        (size - 1).bit_length(), (max_match_size - 1).bit_length() + 1
    ):
        class_differences = (100 - percent << size_class) // percent
        n_buckets = class_differences * 3 // 2 + 1
        spare = class_differences // 6
        lower_bounds = np.arange(n_buckets, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_buckets
        )
        offsets = np.append(shingles.searchsorted(lower_bounds), size)
        bucket_hashes = (
            prefix_sums[offsets[1:]]
            - prefix_sums[offsets[:-1]]
            + lower_bounds
            + np.uint64(size_class)
        )
        # All sets rank signatures in the same order, so two sets both select their top-ranked common signatures.
        largest_buckets = np.argsort(offsets[:-1] - offsets[1:], kind="stable")[
            : max_differences + spare + 1
        ]
        result.append(Signatures(bucket_hashes[largest_buckets], spare))
    return result
