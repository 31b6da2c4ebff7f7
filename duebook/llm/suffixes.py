"""Sparse suffix arrays, built inside a task and sorted using hash comparisons.

Only suffixes at *anchor* positions are sorted. Each window of the repeat length selects its anchor from its
content alone, so identical windows have their anchors at the same offset. A window is therefore a duplicate if
and only if the backward and forward matches between its anchor and another anchor together cover the window.

Suffixes are merge-sorted. Each comparison binary-searches polynomial prefix hashes to find the longest common
extension in logarithmic time. The order and the longest common prefix (LCP) of adjacent suffixes are then verified
against the bytes, and a collision triggers a retry with another base, so correctness never depends on a hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MODULUS = 2**31 - 1

_MAX_OFFSETS = 256
_WINDOW_BATCH_SIZE = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_ATTEMPTS = 64


def count_anchor_offsets(window: int) -> int:
    """Return the number of leading offsets in a window that are candidates for its anchor.

    At least `window - num_offsets + 1` bytes from the anchor onward always lie within the window.
    """
    return min(_MAX_OFFSETS, (2 * window + 2) // 3)


def iter_anchored_chunks(text: bytes, window: int) -> Iterator[tuple[int, int, int]]:
    """Yield (start, anchor, end) for each run of consecutive windows that share an anchor."""
    num_offsets = count_anchor_offsets(window)
    for batch_start in range(0, len(text) - window + 1, _WINDOW_BATCH_SIZE):
        batch = np.frombuffer(text, np.uint8)[
            batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1
        ]
        num_windows = len(batch) - window + 1
        anchors = _sliding_argmin(
            _rolling_hashes(batch, window - num_offsets + 1), num_offsets
        )[:num_windows]
        starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        ends = np.append(starts[1:], num_windows) + window - 1
        yield from zip(
            *(
                (batch_start + positions).tolist()
                for positions in (starts, anchors[starts], ends)
            )
        )


def _rolling_hashes(data: np.ndarray, max_width: int) -> np.ndarray:
    """Return the rolling hash at each position. The width is the largest power of two up to `max_width`."""
    hashes = (data + np.uint32(1)) * _HASH_MULTIPLIER
    width = 1
    while 2 * width <= max_width:
        left = hashes[:-width]
        hashes = ((left >> np.uint32(15) ^ left) + hashes[width:]) * _HASH_MULTIPLIER
        width = 2 * width
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of hashes. Ties go to the first index."""
    packed_mins = hashes.astype(np.float64) * 2**20 + np.arange(len(hashes))
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        packed_mins = np.minimum(packed_mins[:-step], packed_mins[step:])
        width = width + step
    return packed_mins.astype(np.int64) & 2**20 - 1


class HashedSuffixes:
    """Suffixes with prefix hashes. Each is a matrix row of positive symbols, padded with at least one zero."""

    def __init__(self, symbols: np.ndarray, base: int, modulus: int):
        self._symbols = symbols
        self._longest = symbols.shape[1] - 1
        powers = np.array(
            [pow(base, exponent, modulus) for exponent in range(self._longest)],
            np.int64,
        )
        self._sums = np.zeros(symbols.shape, np.int64)
        np.multiply(symbols[:, :-1], powers, out=self._sums[:, 1:])
        np.cumsum(self._sums, axis=1, out=self._sums)
        self._modulus = modulus

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix with matching hashes for each pair of suffixes."""
        sums = self._sums.ravel()
        width = self._longest + 1
        left, right, lengths = left * width, right * width, np.zeros_like(left)
        for power in reversed(range(self._longest.bit_length())):
            probe = np.minimum(lengths + (1 << power), self._longest)
            lengths = np.where(
                (sums[left + probe] - sums[right + probe]) % self._modulus == 0,
                probe,
                lengths,
            )
        return lengths

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes pairwise: negative if `left` sorts first, zero if equal, positive if `right` does."""
        lengths = self.common_extension(left, right)
        return self._symbols[left, lengths] - self._symbols[right, lengths]

    def mergesort(self, bounds: np.ndarray) -> np.ndarray:
        """Return the indices that sort each group. Merges binary-search each suffix's rank in the other run."""
        sizes = np.diff(bounds)
        group_start = np.repeat(bounds[:-1], sizes)
        group_end = np.repeat(bounds[1:], sizes)
        positions = order = np.arange(bounds[-1])
        for run_size in (
            1 << level for level in range(int(sizes.max() - 1).bit_length())
        ):
            left = positions - (positions - group_start) % (2 * run_size)
            middle = np.minimum(left + run_size, group_end)
            right = np.minimum(left + 2 * run_size, group_end)
            in_right_run = positions >= middle
            low = np.where(in_right_run, left, middle)
            high = np.where(in_right_run, middle, right)
            while len(active := np.flatnonzero(low < high)):
                probe = (low[active] + high[active]) // 2
                is_after = (
                    self.compare(order[active], order[probe]) + in_right_run[active] > 0
                )
                low[active[is_after]] = probe[is_after] + 1
                high[active[~is_after]] = probe[~is_after]
            order = order[np.argsort(positions + low - middle, kind="stable")]
        return order


@dataclass(frozen=True)
class SuffixArray:
    """A per-group suffix array (`order`) and the LCP length of each suffix with its predecessor (`common`)."""

    order: np.ndarray
    common: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, bounds: np.ndarray, modulus: int = MODULUS
    ) -> "SuffixArray":
        """Sort using hashes, retrying with a new base until the order is verified against the bytes."""
        for base in (
            np.random.default_rng(0).integers(2, modulus, _MAX_ATTEMPTS).tolist()
        ):
            order = HashedSuffixes(symbols, base, modulus).mergesort(bounds)
            suffixes = symbols[order]
            lcp = np.r_[
                0,
                ((suffixes[1:] != suffixes[:-1]) | (suffixes[1:] == 0)).argmax(axis=1),
            ]
            positions = np.arange(len(order))
            out_of_order = suffixes[positions - 1, lcp] > suffixes[positions, lcp]
            out_of_order[bounds[:-1]] = lcp[bounds[:-1]] = 0
            if not out_of_order.any():
                return cls(order, lcp)
        raise ArithmeticError(
            f"Hashes modulo {modulus} collided for {_MAX_ATTEMPTS} bases"
        )

    def minima(self, max_group_size: int) -> np.ndarray:
        """Build a sparse table for range minimum queries. Row p holds the minima of 2^p consecutive LCP values."""
        table = np.tile(self.common, (max_group_size.bit_length(), 1))
        for power in range(1, len(table)):
            half = 1 << power - 1
            table[power, :-half] = np.minimum(
                table[power - 1, :-half], table[power - 1, half:]
            )
        return table


def compute_repeat_extents(
    data: np.ndarray,
    chunk_offsets: np.ndarray,
    anchor_offsets: np.ndarray,
    bounds: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many bytes before and after each chunk's anchor are covered by windows duplicated in its group.

    Chunk i is `data[chunk_offsets[i] : chunk_offsets[i + 1]]`, with `anchor_offsets[i]` bytes before its anchor.
    Both extents are 0 for a chunk that shares no window with another chunk of its group.

    The LCP interval tree is traversed top-down. All suffixes in an interval share a prefix as long as its depth,
    and among them a chunk's longest backward match is its neighbour in the sorted array of reversed prefixes.
    """
    anchors = chunk_offsets[:-1] + anchor_offsets
    forward = SuffixArray.build(
        _symbols(data, anchors, chunk_offsets[1:] - anchors), bounds
    )
    backward = SuffixArray.build(
        _symbols(data[::-1], len(data) - anchors, anchor_offsets), bounds
    )
    minima = backward.minima(int(np.diff(bounds).max()))
    ranks = np.argsort(backward.order)[forward.order]

    left_extents, right_extents = np.zeros((2, len(anchor_offsets)), np.int64)
    matches_prev = forward.common > 0
    while matches_prev.any():
        positions = np.flatnonzero(matches_prev | np.roll(matches_prev, -1))
        has_prev = matches_prev[positions]
        interval_ids = np.cumsum(~has_prev) - 1
        depths = np.minimum.reduceat(
            np.where(has_prev, forward.common[positions], window),
            np.flatnonzero(~has_prev),
        )[interval_ids]

        by_prefix = positions[np.lexsort((ranks[positions], interval_ids))]
        prev = by_prefix[np.roll(has_prev, -1)]
        curr = by_prefix[has_prev]
        forward_lcp = depths[has_prev]
        power = np.frexp(ranks[curr] - ranks[prev])[1] - 1
        backward_lcp = np.minimum(
            minima[power, ranks[prev] + 1],
            minima[power, ranks[curr] + 1 - (1 << power)],
        )
        covers_window = backward_lcp + forward_lcp >= window
        for side in (prev, curr):
            chunk_ids = forward.order[side[covers_window]]
            left_extents[chunk_ids] = np.maximum(
                left_extents[chunk_ids], backward_lcp[covers_window]
            )
            right_extents[chunk_ids] = forward_lcp[covers_window]
        matches_prev[positions[forward.common[positions] == depths]] = False
    return left_extents, right_extents


def _symbols(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    width = int(lengths.max()) + 1
    padded = np.concatenate((data + np.int16(1), np.zeros(width, np.int16)))
    return sliding_window_view(padded, width)[starts] * (
        np.arange(width) < lengths[:, None]
    )
