"""Random-projection spill trees, and pairwise comparison of vectors that share a leaf.

Each tree recursively splits the unit vectors with random hyperplanes, and a vector close to a hyperplane
spills to both sides. Real embeddings are anisotropic, so hyperplanes through zero would leave most of them on one
side. The hyperplanes pass through the centroid instead, which puts every split near its median. The probability that a pair
shares a leaf depends on its angle after centring, and the number of trees is derived from the target recall.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import product
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# All splits at one depth of a tree share this many directions, so tree size doesn't grow with the number of leaves.
_NUM_DIRECTIONS = 8
_MIN_DEPTH = 2
# Maximum number of rows on each side of a pairwise comparison, regardless of leaf size.
_CHUNK_SIZE = 1024
# Tolerance for float32 rounding error.
_APPROX_TOLERANCE = 1e-3
# Vectors are quantized to int8, with the largest absolute component scaled to this value.
_MAX_QUANTIZED_VALUE = 127
# A centroid too close to many vectors is shrunk towards zero until matching pairs keep this cosine after centring.
_MIN_APPROX_COSINE = 0.5
# Fraction of the vectors, those nearest the centroid, that is ignored when choosing the number of trees.
_NEAREST_FRACTION = 0.25


@dataclass(frozen=True)
class Origin:
    """The centroid for each vector dimension (zero if absent), and the minimum `cosine` of a matching pair after centring."""

    cosine: float
    centres: Mapping[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, sample: pa.Array | pa.ChunkedArray, min_cosine: float) -> "Origin":
        """Estimate centroids from a sample. A cluster of matches counts once, and a mean within sampling noise becomes zero."""
        centres, cosines = {}, [min_cosine]
        for _, unit_vectors in _iter_unit_vectors_by_dim(sample):
            weights = 1 / (unit_vectors @ unit_vectors.T >= min_cosine).sum(
                axis=1
            ).clip(min=1)
            mean = np.average(unit_vectors, axis=0, weights=weights)
            shrunk_mean = mean * (1 - 1 / max(weights.sum() * (mean @ mean), 1))
            for centre in np.linspace(shrunk_mean, 0, 11):
                # Centring preserves a pair's distance, so its angle widens as the centroid gets closer.
                distance = np.quantile(
                    np.linalg.norm(unit_vectors - centre, axis=1), _NEAREST_FRACTION
                )
                if (cosine := 1 - (1 - min_cosine) / distance**2) >= _MIN_APPROX_COSINE:
                    break
            centres[len(centre)] = centre
            cosines.append(cosine)
        return cls(min(cosines), centres)


@dataclass(frozen=True)
class Trees:
    """A forest of `count` trees of equal `depth`. `spill` is half the overlap at a split, in standard deviations."""

    count: int
    depth: int
    spill: float
    seed: tuple[int, ...]
    origin: Origin

    @classmethod
    def to_find(
        cls,
        origin: Origin,
        recall: float,
        num_partitions: float,
        spill: float,
        seed: tuple[int, ...],
    ) -> "Trees":
        """Size a forest so that each leaf holds about 1 / `num_partitions` of the vectors and matches are found with `recall`."""
        normal, cosine = NormalDist(), origin.cosine
        depth = max(
            _MIN_DEPTH,
            math.ceil(math.log(max(num_partitions, 1)) / -math.log(normal.cdf(spill))),
        )
        # A split separates a pair if one projection is above the overlap and the other, correlated one is below it.
        upper_projections = np.linspace(spill, 8, 8000)
        separation_density = [
            normal.pdf(x) * normal.cdf((-spill - cosine * x) / math.sqrt(1 - cosine**2))
            for x in upper_projections
        ]
        miss_probability = (
            1 - (1 - 2 * np.trapezoid(separation_density, upper_projections)) ** depth
        )
        return cls(
            (
                math.ceil(math.log(1 - recall, miss_probability))
                if miss_probability > 0
                else 1
            ),
            depth,
            spill,
            seed,
            origin,
        )

    @property
    def leaf_share(self) -> float:
        """The expected fraction of all vectors in one leaf."""
        return NormalDist().cdf(self.spill) ** self.depth

    def leaves(self, vectors: pa.Array) -> pa.Array:
        """Return the leaf ids of each vector. Vectors of different dimensions never share a leaf."""
        assignments = []
        for row_indices, unit_vectors in _iter_unit_vectors_by_dim(vectors):
            unit_vectors -= self.origin.centres.get(unit_vectors.shape[1], 0)
            unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
            for tree_index in range(self.count):
                rows, paths = self._descend(unit_vectors, tree_index)
                assignments.append((row_indices[rows], paths))
        rows, leaves = np.hstack(assignments)
        offsets = np.r_[0, np.cumsum(np.bincount(rows))].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, leaves[np.argsort(rows, kind="stable")]
        )

    def _descend(
        self, unit_vectors: np.ndarray, tree_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng([*self.seed, tree_index])
        dimension = unit_vectors.shape[1]
        rows = np.arange(len(unit_vectors))
        paths = np.full(len(unit_vectors), dimension * self.count + tree_index)
        for _ in range(self.depth):
            projections = (
                unit_vectors @ rng.standard_normal((dimension, _NUM_DIRECTIONS))
            )[rows, paths % _NUM_DIRECTIONS]
            in_left = projections < self.spill
            in_right = projections > -self.spill
            rows = np.r_[rows[in_left], rows[in_right]]
            paths = np.r_[2 * paths[in_left], 2 * paths[in_right] + 1]
        return rows, paths


def to_codes(vectors: pa.Array) -> pa.Array:
    """Quantize each vector's direction to one signed byte per component."""
    codes = {}
    for row_indices, matrix in _iter_scaled_vectors_by_dim(vectors):
        codes.update(
            zip(row_indices.tolist(), map(bytes, _quantize_int8(matrix)), strict=True)
        )
    return pa.array([codes[row] for row in range(len(vectors))], pa.binary())


def screen_tile(tile: pa.Table, crowns: Trees, min_cosine: float) -> pa.Table:
    """Return the `node` and `branch` of each row that may have a match in the tile, based on its quantized `code`.

    Quantization changes each component by at most 0.5, which bounds the angle between a vector and its code. The
    angle threshold is widened by that bound for both vectors, so every row that `compare_tile` would match is returned.
    """
    tile = tile.sort_by("clique")
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.int8).reshape(
        len(tile), -1
    )
    norms = np.linalg.norm(codes, axis=1)
    unit_vectors = (codes / norms[:, None]).astype(np.float32)
    is_candidate = np.zeros(len(tile), bool)
    angle_errors = np.arcsin(np.minimum(math.sqrt(codes.shape[1]) / 2 / norms, 1))
    max_angle = math.acos(min_cosine)

    for _, a, b in _iter_chunk_pairs(tile, crowns.leaves(_to_list_array(codes))):
        widened_angle = min(
            max_angle + angle_errors[a].max() + angle_errors[b].max(), math.pi
        )
        for rows in _find_candidate_rows(unit_vectors, a, b, math.cos(widened_angle)):
            is_candidate[rows] = True
    return tile.select(["node", "branch"]).filter(is_candidate)


def compare_tile(tile: pa.Table, crowns: Trees, min_cosine: float) -> pa.Table:
    """Return each matched `node` in a tile with its count of matching rows (`links`) and minimum connected node (`leader`).

    A pair is counted once, in the first leaf of the `crowns` forest that contains both. Pairs in the same `clique` or
    with a common `earlier` branch are skipped. Leaves are assigned from the quantized vectors, as in `screen_tile`.
    """
    tile = tile.sort_by("clique")
    nodes, copy_counts, cliques = (
        tile[name].to_numpy() for name in ("node", "copies", "clique")
    )
    vectors = _rescale_vectors(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    leaves = crowns.leaves(_to_list_array(_quantize_int8(vectors)))
    unit_vectors = (vectors / norms[:, None]).astype(np.float32)
    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))

    for leaf, a, b in _iter_chunk_pairs(tile, leaves):
        is_same_chunk = a[0] == b[0]
        a, b = _find_candidate_rows(unit_vectors, a, b, min_cosine)
        if len(a):
            is_match = (
                vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b]) >= min_cosine
            )
            is_match &= (cliques[a, None] != cliques[b]) | (cliques[b] < 0)
            is_match &= ~_share(tile["earlier"], a, b) & ~_share(
                leaves, a, b, below=leaf
            )
            if is_same_chunk:
                is_match &= a[:, None] < b
            match_counts[a] += is_match @ copy_counts[b]
            match_counts[b] += copy_counts[a] @ is_match
            a_indices, b_indices = np.nonzero(is_match & (roots[a, None] != roots[b]))
            _union_sets(roots, a[a_indices], b[b_indices])

    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return pa.table(
        {"node": nodes, "links": match_counts, "leader": min_nodes[roots]}
    ).filter(match_counts > 0)


def _find_candidate_rows(
    unit_vectors: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows of `a` and of `b` that may meet the cosine threshold with a different row on the other side."""
    is_candidate = unit_vectors[a] @ unit_vectors[b].T >= threshold - _APPROX_TOLERANCE
    if a[0] == b[0]:
        np.fill_diagonal(is_candidate, False)
    return a[is_candidate.any(axis=1)], b[is_candidate.any(axis=0)]


def _iter_chunk_pairs(
    tile: pa.Table, leaves: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (leaf, low-block chunk, high-block chunk) once per chunk pair, skipping pairs entirely within one clique."""
    cliques = tile["clique"].to_numpy()
    blocks = tile["block"].to_numpy()
    is_low, is_high = (blocks == tile[side].to_numpy() for side in ("low", "high"))
    leaf_ids = pc.list_flatten(leaves).to_numpy()
    is_diagonal_tile = np.array_equal(is_low, is_high)
    order = np.argsort(leaf_ids, kind="stable")
    unique_leaves, starts = np.unique(leaf_ids[order], return_index=True)
    rows_by_leaf = np.split(
        pc.list_parent_indices(leaves).to_numpy()[order], starts[1:]
    )
    for leaf, rows in zip(unique_leaves, rows_by_leaf, strict=True):
        for a, b in product(
            _split_into_chunks(rows[is_low[rows]]),
            _split_into_chunks(rows[is_high[rows]]),
        ):
            boundary_cliques = cliques[[a[0], a[-1], b[0], b[-1]]]
            if (
                not (is_diagonal_tile and a[0] > b[0])
                and not boundary_cliques.max() == boundary_cliques.min() >= 0
            ):
                yield leaf, a, b


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _CHUNK_SIZE] for start in range(0, len(rows), _CHUNK_SIZE)
    ]


def _share(
    lists: pa.Array | pa.ChunkedArray,
    a: np.ndarray,
    b: np.ndarray,
    below: float = math.inf,
) -> np.ndarray:
    """Return a boolean matrix of whether each pair of rows from `a` and `b` shares a list value less than `below`."""
    selected_lists = lists.take(np.r_[a, b])
    values = pc.list_flatten(selected_lists).to_numpy()
    rows = pc.list_parent_indices(selected_lists).to_numpy()
    unique_values, columns = np.unique(values[values < below], return_inverse=True)
    incidence = np.zeros((len(selected_lists), len(unique_values)), np.float32)
    incidence[rows[values < below], columns] = 1
    return incidence[: len(a)] @ incidence[len(a) :].T > 0


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of rows `a` and `b` pairwise, in place. `roots` maps each row to the lowest row index in its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _iter_unit_vectors_by_dim(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and matrix of unit vectors."""
    for row_indices, matrix in _iter_scaled_vectors_by_dim(vectors):
        yield row_indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_scaled_vectors_by_dim(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        yield row_indices, _rescale_vectors(vectors.take(row_indices))


def _quantize_int8(matrix: np.ndarray) -> np.ndarray:
    return np.rint(
        matrix * (_MAX_QUANTIZED_VALUE / np.abs(matrix).max(axis=1, keepdims=True))
    ).astype(np.int8)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as a matrix, each scaled by a power of two so its largest magnitude is near 1. Cosines are unchanged."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
