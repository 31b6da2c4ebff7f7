from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import jobs
from duebook.llm.forest import RandomProjectionForest, find_near_duplicate_vectors
from duebook.llm.projections import Origin, Trees, compare_tile, screen_tile, to_codes
from tests.building import make_df, rows
from tests.llm import brute_force
from tests.llm.building import add_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def deduplicate_brute_force(vectors: np.ndarray) -> list[tuple]:
    adjacency = brute_force.build_adjacency_matrix(vectors)
    component_ids = brute_force.find_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize(
    "layout",
    [
        {"leaf_size": 30},
        {"copies_per_turn": 4},
        {"leaf_size": 30, "branch_values": 1000, "copies_per_turn": 4},
        {"leaf_size": 30, "branch_values": 1000, "copies_per_turn": 7, "spill": 0.3},
    ],
)
def test_counts_each_edge_once_for_any_cluster_size(spark, layout):
    rng = np.random.default_rng(1)
    clusters = [(200, 0.05), (150, 0.33), (40, 0), *[(3, 0.3)] * 60]
    vectors = np.vstack(
        [
            rng.normal(size=16) + noise * rng.normal(size=(size, 16))
            for size, noise in clusters
        ]
    )
    vectors = rng.permutation(
        np.vstack([vectors, vectors[::50], 4 * vectors[::70]])
    ).astype(np.float32)
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))
    ).repartition(3)
    result_df = find_near_duplicate_vectors(
        vectors_df, RandomProjectionForest(recall=1 - 1e-7, **layout)
    )
    assert rows(result_df, *RESULT_COLUMNS) == deduplicate_brute_force(vectors)


def test_large_non_clique_cluster_is_compared_in_chunks(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=32) + 0.3 * rng.normal(size=(1500, 32))).astype(
        np.float32
    )
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))),
        RandomProjectionForest(recall=1 - 1e-8),
    )
    assert rows(result_df, *RESULT_COLUMNS) == deduplicate_brute_force(vectors)


@pytest.mark.parametrize("vectors", [10**5, 10**8, 10**11])
def test_branch_and_leaf_sizes_stay_bounded_as_row_count_grows(vectors):
    forest = RandomProjectionForest()
    upper_trees, lower_trees = forest.shape(
        vectors, 64 * vectors, Origin(forest.min_cosine)
    )
    assert 0.5 < 64 * vectors * upper_trees.leaf_share / forest.branch_values <= 1
    assert (
        0.5
        < vectors * upper_trees.leaf_share * lower_trees.leaf_share / forest.leaf_size
        <= 1
    )


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rng, n_pairs = np.random.default_rng(2), 3000
    bases = np.linalg.qr(rng.normal(size=(n_pairs, 64, 2))).Q
    cosines = np.where(np.arange(n_pairs) % 3, 0.90001, 0.89999)[:, None]
    vectors = np.vstack(
        [
            bases[..., 0],
            cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1],
        ]
    )
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))),
        RandomProjectionForest(leaf_size=64),
    )
    degrees = np.array(rows(result_df, "vec_id", "n_links"))[:, 1]
    exact_degrees = brute_force.build_adjacency_matrix(vectors.astype(np.float32)).sum(
        axis=1
    )
    assert (degrees <= exact_degrees).all() and exact_degrees.sum() == 4000
    assert degrees.sum() / exact_degrees.sum() >= 0.98


def generate_near_threshold_pairs(n_pairs: int, mean_cosine: float) -> np.ndarray:
    """Generate unit vectors around a common direction, followed by a neighbor for each just above the cosine threshold."""
    bases = np.linalg.qr(np.random.default_rng(4).normal(size=(n_pairs, 63, 2))).Q
    bases *= np.random.default_rng(5).choice([-1, 1], (n_pairs, 1, 2))
    shared_cosine = mean_cosine + np.random.default_rng(6).uniform(
        -0.06, 0.06, (n_pairs, 1)
    )
    residual_cosine = (0.90001 - shared_cosine) / (1 - shared_cosine)
    residuals = (
        bases[..., 0],
        residual_cosine * bases[..., 0]
        + np.sqrt(1 - residual_cosine**2) * bases[..., 1],
    )
    return np.vstack(
        [
            np.hstack([np.sqrt(shared_cosine), np.sqrt(1 - shared_cosine) * residual])
            for residual in residuals
        ]
    ).astype(np.float32)


@pytest.mark.parametrize("mean_cosine", [0.5, 0.75])
def test_anisotropic_vectors_get_balanced_leaves_and_target_recall(spark, mean_cosine):
    forest = RandomProjectionForest()
    arrow_vectors = pa.array(list(generate_near_threshold_pairs(50_000, mean_cosine)))
    trees = forest.scouts(
        len(arrow_vectors),
        Origin.fit(arrow_vectors[: forest.sample_size], forest.min_cosine),
    )
    leaf_sizes = np.unique(
        replace(trees, count=3).leaves(arrow_vectors).values, return_counts=True
    )[1]
    assert leaf_sizes.max() < 3 * forest.leaf_size

    vectors = generate_near_threshold_pairs(2_000, mean_cosine)
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    degrees = np.array(
        rows(
            find_near_duplicate_vectors(
                vectors_df, RandomProjectionForest(leaf_size=64, copies_per_turn=9)
            ),
            "vec_id",
            "n_links",
        )
    )[:, 1]
    exact_degrees = brute_force.build_adjacency_matrix(vectors).sum(axis=1)
    assert (
        (degrees <= exact_degrees).all()
        and exact_degrees.all()
        and degrees.sum() / exact_degrees.sum() >= 0.97
    )


@pytest.mark.parametrize(("length", "spike"), [(8, 1), (64, 1), (768, 1), (768, 300)])
def test_quantized_prefilter_keeps_all_full_precision_matches(length, spike):
    # One large component leaves few quantization levels for the others, which is the worst case for rounding.
    rng, n_pairs = np.random.default_rng(7), 300
    bases = np.linalg.qr(
        rng.normal(size=(n_pairs, length, 2))
        * np.r_[spike, np.ones(length - 1)][:, None]
    ).Q
    bases = np.array(
        [np.roll(basis, shift, axis=0) for shift, basis in enumerate(bases)]
    )
    cosines = np.where(np.arange(n_pairs) % 2, 0.900001, 0.5)[:, None]
    vectors = np.vstack(
        [
            bases[..., 0],
            cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1],
        ]
    )
    constants = {
        "copies": 1,
        "clique": -1,
        "branch": 0,
        "block": 0,
        "low": 0,
        "high": 0,
        "earlier": np.zeros(0, int),
    }
    columns = {
        "node": np.arange(2 * n_pairs),
        "vector": list(vectors),
        "code": to_codes(pa.array(list(vectors))),
    }
    tile = pa.table(
        columns | {name: [value] * len(vectors) for name, value in constants.items()}
    )
    trees = Trees(count=4, depth=3, spill=0.1, seed=(0,), origin=Origin(0.9))

    candidates = screen_tile(tile, trees, 0.9)["node"]
    matches = compare_tile(tile, trees, 0.9)
    assert len(matches) > 0.9 * n_pairs and compare_tile(
        tile.take(candidates), trees, 0.9
    ).equals(matches)
    assert len(candidates) < 1.2 * len(matches)


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ] * 2
    edge_cases = [
        (20, [1, 0]),
        (20, [1, 0]),
        (None, [1e30, -0.0]),
        (21, [1e-30, 1e-31]),
        (22, [1, 0, 0]),
        (23, [-1, 0]),
    ]
    threshold_pair = [(30, [1, 0, 0, 0]), (31, [9, 3, 3, 1])]
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(
            make_df(
                spark,
                VECTORS_SCHEMA,
                [*enumerate(invalid_vectors), *edge_cases, *threshold_pair],
            )
        )
    )
    assert rows(result_df, *RESULT_COLUMNS) == [
        (None, 3, 20, False),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])).isEmpty()


def test_sample_with_injected_near_duplicates_matches_brute_force(
    spark, sample, tmp_path
):
    vectors = np.array([row["embedding"] for row in sample("embeddings")], np.float32)
    vectors = np.vstack([vectors, vectors[:40] + 0.1 * vectors[40:80]])
    make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist()))).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = rows(jobs.near_duplicate_vectors(spark, str(tmp_path)))
    assert (
        actual == deduplicate_brute_force(vectors)
        and sum(not kept for *_, kept in actual) == 40
    )
