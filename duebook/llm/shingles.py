"""Executor-side word shingling, circulant MinHash signatures and exact Jaccard comparison.

Classic MinHash needs one permutation per signature coordinate. Circulant MinHash needs only two in total: the first
scatters the shingles over the 32-bit integers, and coordinate k is the minimum under the second, circularly shifted
by k positions. See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (ICML 2022).
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# Odd multipliers with good bit mixing: 2^64 divided by the golden ratio, and the MurmurHash3 finaliser constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)

# Number of shingles permuted per batch, sized to keep the working set in the CPU cache.
_SHINGLE_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent` percent. The signature has `bands` * `rows` coordinates. With the defaults, the probability that a pair
    shares no band is about one in four million at the threshold, and one in a billion at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words, bands and rows positive"
            )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes.view(np.int64)
        width = min(self.shingle_words, len(word_hashes))
        hashes = _combine_hashes(
            [
                word_hashes[offset : len(word_hashes) - width + 1 + offset]
                for offset in range(width)
            ]
        ).view(np.int64)
        hashes.sort()
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the circulant MinHash signature of a non-empty set of shingle hashes."""
        permuted = _permute_in_place(
            (hashes >> 32).astype(np.uint32) ^ np.uint32(self.seed)
        )
        shifts = np.arange(1, self.bands * self.rows + 1, dtype=np.uint32)
        min_hashes = np.full_like(shifts, np.iinfo(np.uint32).max)
        for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                _permute_in_place(
                    permuted[start : start + _SHINGLE_BATCH_SIZE, None] - shifts
                ).min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return a text's distinct shingle count, a digest of its shingle set, and one LSH bucket per band."""
        hashes = self.hashes(text)
        if not len(hashes):
            return 0, None, None
        signature_rows = self.signature(hashes).reshape(self.rows, self.bands)
        buckets = _combine_hashes(
            [np.arange(self.bands, dtype=np.uint64), *signature_rows]
        )
        return len(hashes), xxh3_128_digest(hashes.tobytes()), buckets.view(np.int64)

    def same_set(self, text: bytes, other: bytes) -> bool:
        """Return whether two texts have identical shingle sets."""
        return set(self._shingles(text)) == set(self._shingles(other))

    def links(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the near-duplicate adjacency matrix for texts that each contain at least one word.

        Jaccard similarity is computed exactly, on the shingles themselves rather than their hashes.
        """
        shingle_ids = defaultdict(count().__next__)
        shingle_sets = [
            np.fromiter(
                set(map(shingle_ids.__getitem__, self._shingles(text))), np.int64
            )
            for text in texts
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _count_intersections(
            np.repeat(np.arange(len(shingle_sets)), sizes), np.concatenate(shingle_sets)
        )
        return 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )

    def _shingles(self, text: bytes) -> zip:
        words = text.lower().split()
        return zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )


def _combine_hashes(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine `arrays` element-wise into order-dependent hashes."""
    hashes = arrays[0] * _GOLDEN_RATIO_64
    for array in arrays[1:]:
        hashes ^= hashes >> np.uint64(32)
        hashes += array
        hashes *= _GOLDEN_RATIO_64
    return hashes


def _permute_in_place(values: np.ndarray) -> np.ndarray:
    """Apply a permutation of the 32-bit integers in place. Each step is invertible, so the mapping is a bijection."""
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint32(15)
    values *= _HASH_MULTIPLIERS[1]
    return values


def _count_intersections(
    doc_indices: np.ndarray, shingle_ids: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of distinct documents, using an incidence matrix product.

    Shingles that occur in only one document are excluded from the matrix.
    """
    is_shared = np.bincount(shingle_ids) > 1
    intersections = np.zeros((doc_indices[-1] + 1,) * 2, np.int64)
    shared_mask = is_shared[shingle_ids]
    doc_indices = doc_indices[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    for start in range(0, num_columns := is_shared.sum(), _COLUMN_BATCH_SIZE):
        incidence = np.zeros(
            (len(intersections), min(_COLUMN_BATCH_SIZE, num_columns - start)),
            np.float32,
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence[doc_indices[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
