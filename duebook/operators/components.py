"""Connected components by randomised contraction.

In each iteration, every node selects as its leader the node with the smallest hash among itself and its
neighbours, and the edges are rewritten to connect the leaders. The graph shrinks by a constant factor in
expectation, so even a long chain takes a logarithmic number of iterations, and completed components drop out.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).

Each node ordering is used for two iterations. The first merges a hub into its smallest neighbour and the
second merges all the hub's other neighbours into that node, so a star of any size converges in two.
"""

from pyspark.sql import DataFrame

from duebook.operators.frames import project, summarise
from duebook.operators.joins import follow, lookup
from duebook.sources.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (`a`, `b`), return each connected `node` and its `component`, a representative node."""
    leader_mappings: list[DataFrame] = []
    edges = materialise(_normalize_edges(edges))
    while not (leader_mappings and edges.isEmpty()):
        leader_mappings.append(
            materialise(_elect_leaders(edges, seed=len(leader_mappings) // 2))
        )
        edges = materialise(_contract_edges(edges, leader_mappings[-1]))

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = lookup(
            leaders,
            project(components, "node", final="leader"),
            {"node": "leader"},
            salted=True,
        )
        components = project(joined, "node", leader="coalesce(final, leader)")
    return components.withColumnRenamed("leader", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return project(
        edges.filter("a <> b"), a="least(a, b)", b="greatest(a, b)"
    ).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader. Seed 0 orders by node id, so a star centred on its lowest node converges at once."""
    sort_key = f"xxhash64({seed}, {{0}})" if seed else "{0}"
    endpoints = project(
        edges,
        node="explode(array(a, b))",
        best=f"IF({sort_key.format('a')} <= {sort_key.format('b')}, a, b)",
    )
    return summarise(
        endpoints, ["node"], leader=f"min_by(best, {sort_key.format('best')})"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    partly_relabelled = project(follow(edges, leaders, {"node": "a"}), "b", a="leader")
    return _normalize_edges(
        project(follow(partly_relabelled, leaders, {"node": "b"}), "a", b="leader")
    )
