"""Pairwise comparison within groups of any size using bounded tiles, keeping only edges that merge clusters.

Each group is split into blocks, and a tile is a pair of blocks that one task compares in memory. Members
already known to belong together form a *cluster*. Tiles that would lie entirely within a group's largest
cluster are skipped, so a huge group of duplicates with a few outliers is processed in linear time.
"""

import numpy as np
from pyspark.sql import DataFrame

from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import follow


def assign_blocks(
    members: DataFrame, group_col: str, cluster_col: str, load_expr: str
) -> DataFrame:
    """Add each member's `block` and `meets`, the number of the group's leading blocks it is compared with.

    Each row is a `node` in the group given by `group_col`. `cluster_col` may be null, and `load_expr` is the
    fraction of a block that the row fills. Single-cluster groups need no comparisons and are dropped.
    """
    cluster_loads = summarise(
        members, [group_col, cluster_col], load=f"sum({load_expr})"
    )
    clustered_load = f"IF({cluster_col} IS NULL, 0, load)"
    group_stats = summarise(
        cluster_loads,
        [group_col],
        inner_circle=f"max_by({cluster_col}, {clustered_load})",
        inner_blocks=f"bigint(ceil(max({clustered_load})))",
        outer_blocks=f"bigint(ceil(sum(load) - max({clustered_load})))",
    )
    in_largest_cluster = f"{cluster_col} = inner_circle"
    node_hash = f"xxhash64({group_col}, node)"
    return project(
        follow(members, group_stats.filter("outer_blocks > 0"), [group_col]),
        *members.columns,
        block=f"IF({in_largest_cluster}, outer_blocks + pmod({node_hash}, inner_blocks), pmod({node_hash}, outer_blocks))",
        meets=f"outer_blocks + IF({in_largest_cluster}, 0, inner_blocks)",
    )


def explode_tiles(members: DataFrame) -> DataFrame:
    """Explode the output of `assign_blocks` to one row per member and tile, keyed by blocks `low` and `high`.

    Two members of a group that do not share a cluster are paired as `low` and `high` in exactly one tile.
    """
    exploded = with_columns(members, other="explode(sequence(0, meets - 1))")
    return with_columns(
        exploded, low="least(block, other)", high="greatest(block, other)"
    ).drop("meets", "other")


def propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each node's connected component, given a symmetric adjacency matrix."""
    min_labels = labels.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        reached = np.zeros_like(unvisited)
        frontier = [unvisited.argmax()]
        while len(frontier):
            reached[frontier] = True
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~reached)
        min_labels[reached] = labels[reached].min()
        unvisited &= ~reached
    return min_labels
