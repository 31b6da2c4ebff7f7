"""Near-duplicate detection for embeddings using a random-projection forest with spill (see `projections`).

Vectors are compared within leaves in single precision and verified in double precision, and the matches are merged
into connected components. Each tree has two levels: a top-level tree (*trunk*) partitions the vectors into *branches*
that fit in a task, and the task builds a subtree (*crown*) on its branch. Every trunk is combined with every crown,
so one shuffle serves many trees.

Pairs are never materialised. A pair is counted in the first leaf that contains both vectors, and a task returns one
count and one edge per vector. Identical vectors are deduplicated into one *node*. In an oversized leaf, the nodes
within half the threshold angle of a pivot form a *clique*: by the triangle inequality they all match each other, so
they are counted without pairwise comparison.

Block assignment and result joins use ids only. Each branch is first filtered on quantised *codes* (one byte per
component), with a margin that rules out false negatives. A full vector is then shuffled only to the branches where its
code was close to another. Both passes process the branches in batches to bound disk usage.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size

from duebook.llm.columns import join_results
from duebook.llm.projections import Origin, Trees, compare_tile, screen_tile, to_codes
from duebook.llm.tasks import (
    iter_group_slices,
    materialise_with_cleanup,
    limit_arrow_batch_size,
    map_groups,
)
from duebook.llm.tiles import assign_blocks, explode_tiles
from duebook.operators.components import connected_components
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import follow, lookup
from duebook.sources.scratch import materialise

# Tolerance for double-precision rounding error.
_CLIQUE_TOLERANCE = 1e-9
# Crowns need no shuffle, so they get only this fraction of the forest's false-negative budget.
_CROWN_MISS_RATE = 0.25
# Number of quantised codes that fit in the space of one single-precision vector.
_CODES_PER_VECTOR = 4

_VECTOR_KEY = (
    "struct(vec_id AS id, xxhash64(embedding, array_size(embedding)) AS content)"
)
# Vectors with the same 128-bit digest are treated as identical.
_EMBEDDING_DIGEST = (
    "struct(xxhash64(1, embedding) AS draw, xxhash64(2, embedding) AS rest)"
)
_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
)


@dataclass(frozen=True)
class RandomProjectionForest:
    """Settings for finding pairs with cosine similarity >= `min_cosine`, each with probability about `recall` or more.

    Tree depth is chosen so that leaves hold about `leaf_size` vectors, and trunk depth so that branches hold about
    `branch_values` vector components in total. `spill` is the half-width of the overlap at a split, in standard
    deviations of the projection. The shuffle files for one batch of branches hold about `copies_per_turn` copies
    of the vectors; higher values use more disk and fewer scans without changing the result. Splits are centred on
    a sample of `sample_size` distinct vectors, and every vector is then routed through the trees.
    """

    min_cosine: float = 0.9
    recall: float = 0.99
    leaf_size: int = 512
    spill: float = 0.1
    seed: int = 0
    branch_values: int = 2**20
    copies_per_turn: int = 1
    sample_size: int = 2048

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1 and 0 < self.spill < 1):
            raise ValueError("min_cosine, recall and spill must lie between 0 and 1")
        if (
            min(
                self.leaf_size,
                self.branch_values,
                self.copies_per_turn,
                self.sample_size,
            )
            <= 0
        ):
            raise ValueError(
                "leaf_size, branch_values, copies_per_turn and sample_size must be positive"
            )

    def shape(
        self, num_vectors: int, num_values: int, origin: Origin
    ) -> tuple[Trees, Trees]:
        """Return the trunks and crowns for `num_vectors` distinct vectors with `num_values` components in total."""
        crown_recall = 1 - _CROWN_MISS_RATE * (1 - self.recall)
        trunks = self._trees(
            origin, self.recall / crown_recall, num_values / self.branch_values, salt=1
        )
        return trunks, self._trees(
            origin,
            crown_recall,
            num_vectors * trunks.leaf_share / self.leaf_size,
            salt=2,
        )

    def scouts(self, num_vectors: int, origin: Origin) -> Trees:
        """Return full-depth trees that are used only to detect oversized leaves."""
        return self._trees(origin, self.recall, num_vectors / self.leaf_size, salt=3)

    def _trees(
        self, origin: Origin, recall: float, num_partitions: float, salt: int
    ) -> Trees:
        return Trees.to_find(
            origin, recall, num_partitions, self.spill, (self.seed, salt)
        )


def find_near_duplicate_vectors(
    vectors_df: DataFrame, forest: RandomProjectionForest = RandomProjectionForest()
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to each (`vec_id`, `embedding`) row.

    `n_links` counts the other rows found that meet the cosine threshold, including identical vectors and duplicate
    rows. `component_id` is the smallest id in the row's connected component (nulls last), and `kept` flags the row
    with that id. Vectors that are null, empty or zero, or have a null or non-finite component, match nothing.
    Any dimension is supported, but vectors of different dimensions never match. Empty input gives empty output.
    """
    return join_results(
        vectors_df,
        _VECTOR_KEY,
        materialise_with_cleanup(
            vectors_df.sparkSession,
            lambda: _compute_dedup_decisions(vectors_df, forest),
        ),
    )


def _compute_dedup_decisions(
    vectors_df: DataFrame, forest: RandomProjectionForest
) -> DataFrame:
    keyed_df = project(
        vectors_df,
        "embedding",
        key=_VECTOR_KEY,
        digest=f"IF({_IS_VALID_EMBEDDING}, {_EMBEDDING_DIGEST}, NULL)",
    )
    distinct_df = summarise(
        keyed_df.filter("digest IS NOT NULL"),
        ["digest"],
        vector="any_value(embedding)",
        holder="min(struct(key.id IS NULL AS unnamed, key))",
        copies="count(*)",
    )
    nodes_df = materialise(
        with_columns(distinct_df, node="monotonically_increasing_id()")
    )
    stats = summarise(
        nodes_df, [], vectors="count(*)", values="coalesce(sum(size(vector)), 0)"
    ).first()
    sample = (
        nodes_df.orderBy("digest.draw")
        .limit(forest.sample_size)
        .select("vector")
        .toArrow()
    )
    origin = Origin.fit(sample["vector"], forest.min_cosine)
    trunks, crowns = forest.shape(*stats, origin)
    routed_df = materialise(
        _descend(nodes_df, leaves=forest.scouts(stats.vectors, origin), branches=trunks)
    )
    cliques_df = materialise(_find_cliques(nodes_df, routed_df, forest))
    filtered_df = _filter_candidates(
        materialise(_assign_branch_blocks(routed_df, cliques_df, forest)),
        crowns,
        forest,
        stats.vectors,
    )
    candidates_df = materialise(
        follow(
            nodes_df.select("node", "copies", "vector"),
            materialise(filtered_df),
            ["node"],
        )
    )
    verified_links_df = _verify_candidates(candidates_df, crowns, forest, stats.vectors)

    clique_totals_df = summarise(
        cliques_df, ["clique"], in_clique="sum(copies)", leader="min(node)"
    )
    clique_links_df = project(
        follow(cliques_df, clique_totals_df, ["clique"], salted=True),
        "node",
        "leader",
        links="in_clique - copies",
    )
    links_df = verified_links_df.unionByName(clique_links_df)
    components_df = connected_components(project(links_df, a="node", b="leader"))
    members_df = materialise(
        follow(components_df, nodes_df.select("node", "holder"), ["node"])
    )
    representatives_df = follow(
        members_df,
        summarise(members_df, ["component"], first_linked="min(holder)"),
        ["component"],
        salted=True,
    )
    results_df = (
        nodes_df.select("node", "digest", "holder", "copies")
        .join(representatives_df.select("node", "first_linked"), "node", "left")
        .join(summarise(links_df, ["node"], links="sum(links)"), "node", "left")
    )
    representative_key = "coalesce(first_linked.key, holder.key, key)"
    return summarise(
        lookup(
            materialise(keyed_df.drop("embedding")), results_df, ["digest"], salted=True
        ),
        ["key"],
        n_links="max(coalesce(copies, 1) - 1 + coalesce(links, 0))",
        component_id=f"min({representative_key}.id)",
        kept=f"every({representative_key} = key)",
    )


def _descend(nodes_df: DataFrame, **forests: Trees) -> DataFrame:
    """Return each `node` with its `draw`, `length` and `code`, plus a column of leaf ids for each named forest."""

    def leaf_ids_column(trees: Trees) -> Column:
        def find_leaves(vectors: pa.Array) -> pa.Array:
            return trees.leaves(vectors)

        return arrow_udf(find_leaves, "ARRAY<BIGINT>")("vector")

    limit_arrow_batch_size(nodes_df.sparkSession)
    leaf_columns = (
        leaf_ids_column(trees).alias(name) for name, trees in forests.items()
    )
    code_column = arrow_udf(to_codes, "BINARY")("vector").alias("code")
    return nodes_df.select(
        "node",
        "digest.draw",
        size("vector").alias("length"),
        code_column,
        *leaf_columns,
    )


def _find_cliques(
    nodes_df: DataFrame, routed_df: DataFrame, forest: RandomProjectionForest
) -> DataFrame:
    """Return the nodes close to the pivot of one of their oversized leaves, with the first such pivot as `clique`."""
    node_leaves_df = project(routed_df, "node", "draw", leaf="explode(leaves)")
    leaves_df = summarise(
        node_leaves_df, ["leaf"], pivot="min_by(node, draw)", size="count(*)"
    )
    oversized_leaves_df = materialise(
        leaves_df.filter(f"size > {2 * forest.leaf_size}").drop("size")
    )
    node_pivots_df = (
        follow(node_leaves_df, oversized_leaves_df, ["leaf"])
        .select("node", "pivot")
        .distinct()
    )
    pivots_df = project(
        nodes_df, pivot="node", pivot_draw="digest.draw", pivot_vector="vector"
    )
    pairs_df = follow(
        follow(node_pivots_df, pivots_df, ["pivot"]),
        nodes_df.select("node", "copies", "vector"),
        ["node"],
    )
    dot = "aggregate(zip_with({}, {}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)".format
    norm_product = (
        f"sqrt({dot('vector', 'vector')} * {dot('pivot_vector', 'pivot_vector')})"
    )
    half_angle_cosine = math.sqrt((1 + forest.min_cosine) / 2) + _CLIQUE_TOLERANCE
    close_pairs_df = pairs_df.filter(
        f"try_divide({dot('vector', 'pivot_vector')}, {norm_product}) BETWEEN {half_angle_cosine!r}D AND 2"
    )
    return summarise(
        close_pairs_df, ["node", "copies"], clique="min_by(pivot, pivot_draw)"
    )


def _assign_branch_blocks(
    routed_df: DataFrame, cliques_df: DataFrame, forest: RandomProjectionForest
) -> DataFrame:
    """Return the nodes that need comparing, with their `code` and one block assignment per branch in `seats`."""
    with_cliques_df = lookup(routed_df, cliques_df.drop("copies"), ["node"])
    members_df = project(
        with_cliques_df, "node", "clique", "length", branch="explode(branches)"
    )
    blocks_df = assign_blocks(
        members_df, "branch", "clique", f"length / {2 * forest.branch_values}D"
    )
    assignments_df = summarise(
        blocks_df,
        ["node", "clique"],
        seats="collect_list(struct(branch, block, meets))",
    )
    return follow(
        routed_df.select("node", "code"), assignments_df.fillna(-1, "clique"), ["node"]
    )


def _filter_candidates(
    assignments_df: DataFrame,
    crowns: Trees,
    forest: RandomProjectionForest,
    num_vectors: int,
) -> DataFrame:
    """Return the nodes whose code is close to another node's, with `seats` filtered to the branches where it is."""
    screen_fn = partial(screen_tile, crowns=crowns, min_cosine=forest.min_cosine)
    batch_results = []
    for batch_df in _iter_branch_batches(
        assignments_df, num_vectors * forest.copies_per_turn * _CODES_PER_VECTOR
    ):
        blocks_df = batch_df.select("node", "clique", "code", "seat.*")
        batch_results.append(
            _map_tiles(blocks_df, screen_fn, "node BIGINT, branch BIGINT")
        )
    candidates_df = summarise(
        reduce(DataFrame.union, batch_results), ["node"], branches="collect_set(branch)"
    )
    candidate_assignments = "filter(seats, own -> array_contains(branches, own.branch))"
    return project(
        follow(assignments_df, candidates_df, ["node"]),
        "node",
        "clique",
        seats=candidate_assignments,
    )


def _verify_candidates(
    candidates_df: DataFrame,
    crowns: Trees,
    forest: RandomProjectionForest,
    num_vectors: int,
) -> DataFrame:
    """Per tile and matched `node`, return the count of newly matched rows (`links`) and a representative (`leader`)."""
    compare_fn = partial(compare_tile, crowns=crowns, min_cosine=forest.min_cosine)
    batch_results = []
    earlier_branches = "filter(seats.branch, own -> own < seat.branch)"
    for batch_df in _iter_branch_batches(
        candidates_df, num_vectors * forest.copies_per_turn
    ):
        blocks_df = project(
            batch_df,
            "node",
            "copies",
            "clique",
            "vector",
            "seat.*",
            earlier=earlier_branches,
        )
        batch_results.append(
            _map_tiles(
                blocks_df, compare_fn, "node BIGINT, links BIGINT, leader BIGINT"
            )
        )
    return reduce(DataFrame.union, batch_results)


def _iter_branch_batches(
    assignments_df: DataFrame, batch_size: int
) -> Iterator[DataFrame]:
    """Yield batches with one row per block assignment (`seat`), never splitting a branch across batches."""
    num_assignments = assignments_df.selectExpr("sum(size(seats.branch))").first()[0]
    num_batches = math.ceil(num_assignments / batch_size) if num_assignments else 1
    for batch_index in range(num_batches):
        yield with_columns(
            assignments_df,
            seat=f"explode(filter(seats, own -> pmod(xxhash64(own.branch), {num_batches}) = {batch_index}))",
        )


def _map_tiles(
    blocks_df: DataFrame, tile_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def apply_to_tiles(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        return pa.concat_tables(
            tile_fn(table[tile_slice]) for tile_slice in iter_group_slices(bounds)
        )

    return materialise(
        map_groups(
            explode_tiles(blocks_df), ["branch", "low", "high"], apply_to_tiles, schema
        )
    )
