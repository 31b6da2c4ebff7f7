"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further work. They are
   grouped by digest, then verified against the node's representative (`holder`), its first document.
2. The smallest set in each band's bucket is its *pivot*, and buckets with the same pivot are verified together.
   Groups too large for one task are hash-partitioned into blocks, with the pivot replicated to each block.
3. If a pivot's members still span several components, cross-block edges may be missing. An exact
   prefix filter finds the few members that could have such an edge, and they are compared in tiles.

Bucket sizes are not capped and candidate pairs are never materialised: a task emits at most one edge per compared text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.llm.columns import DOCUMENT_KEY, join_results, pack_rows
from duebook.llm.shingles import MinHash
from duebook.llm.tasks import (
    iter_group_slices,
    materialise_with_cleanup,
    map_groups,
    apply_text_udf,
    texts_to_bytes,
)
from duebook.llm.tiles import assign_blocks, explode_tiles, propagate_min_labels
from duebook.operators.aggregates import top_k_per_key
from duebook.operators.components import connected_components
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import follow, lookup, restrict
from duebook.operators.merges import update_matched
from duebook.sources.scratch import materialise

# Approximate block size limits, in texts and in shingles. Whichever is reached first applies.
TEXTS_PER_BLOCK = 250
SHINGLES_PER_BLOCK = 100_000


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the minimum `doc_id` in the connected component) and `kept` to each document.

    Word comparison is case-insensitive for A to Z only. A text shorter than the shingle size forms one shingle,
    and null texts or texts without words match nothing. `kept` flags the document with the minimum id in
    each component. Null ids sort last, rows with the same id are distinguished by their text, and duplicate
    rows get the same result. Texts are never truncated, and empty input gives empty output. `texts_per_block`
    only affects how the work is partitioned.
    """
    return join_results(
        docs,
        DOCUMENT_KEY,
        materialise_with_cleanup(
            docs.sparkSession,
            lambda: _compute_dedup_decisions(docs, minhash, texts_per_block),
        ),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_near_duplicates` flags as `kept`, deduplicated by id and text."""
    kept_keys = materialise_with_cleanup(
        docs.sparkSession,
        lambda: _compute_dedup_decisions(docs, minhash, TEXTS_PER_BLOCK)
        .filter("kept")
        .select("key"),
    )
    unique_docs = top_k_per_key(
        pack_rows(docs, key=DOCUMENT_KEY), ["key"], "xxhash64(string(row))", 1
    )
    return unique_docs.join(kept_keys, "key", "left_semi").select("row.*")


def _compute_dedup_decisions(
    docs: DataFrame, minhash: MinHash, texts_per_block: int
) -> DataFrame:
    keyed_docs = project(docs, "text", key=DOCUMENT_KEY)
    sketch = apply_text_udf(
        keyed_docs,
        minhash.sketch,
        "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>",
    )
    sketches = materialise(
        keyed_docs.select("key", sketch.alias("sketch")).select("key", "sketch.*")
    )
    while True:
        nodes = materialise(_build_nodes(sketches))
        members = materialise(_assign_bucket_pivots(nodes))
        candidate_texts = materialise(
            _fetch_candidate_texts(keyed_docs, sketches, nodes, members)
        )
        texts = candidate_texts.filter("is_holder").select("node", "text")
        if (
            collisions := materialise(
                _find_digest_collisions(
                    candidate_texts.filter("NOT is_holder"), texts, minhash
                )
            )
        ).isEmpty():
            break
        # Digest collision: give documents whose set differs from the representative's a new digest, then regroup.
        sketches = materialise(
            update_matched(
                sketches, collisions, ["key"], {"digest": "concat(digest, X'00')"}
            )
        )

    load_expr = f"least(greatest(n_shingles / {SHINGLES_PER_BLOCK}.0, 1 / {texts_per_block}.0), 1)"
    components = materialise(_compute_components(members, texts, minhash, load_expr))

    labelled_nodes = follow(
        nodes.select("node", "digest", "holder"), components, ["node"]
    )
    component_representatives = summarise(
        labelled_nodes, ["component"], first_linked="min(holder)"
    )
    canonical_keys = project(
        lookup(
            nodes,
            follow(components, component_representatives, ["component"], salted=True),
            ["node"],
        ),
        "digest",
        keeper="coalesce(first_linked, holder).key",
    )
    return project(
        lookup(sketches.drop("buckets"), canonical_keys, ["digest"], salted=True),
        "key",
        "n_shingles",
        component_id="coalesce(keeper, key).id",
        kept="coalesce(keeper, key) = key",
    ).distinct()


def _build_nodes(sketches: DataFrame) -> DataFrame:
    distinct_sets = summarise(
        sketches.filter("n_shingles > 0"),
        ["digest"],
        holder="min(struct(key.id IS NULL AS unnamed, key))",
        has_copies="count(*) > 1",
        **{name: f"any_value({name})" for name in ("n_shingles", "buckets")},
    )
    return with_columns(distinct_sets, node="monotonically_increasing_id()")


def _fetch_candidate_texts(
    keyed_docs: DataFrame, sketches: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the `text` and `is_holder` flag of each document whose node has duplicates or shares a bucket."""
    candidate_nodes = (
        members.select("node")
        .union(nodes.filter("has_copies").select("node"))
        .distinct()
    )
    representatives = restrict(nodes, candidate_nodes, ["node"]).select(
        "digest", "node", "holder"
    )
    candidate_docs = follow(
        sketches.select("key", "digest"), representatives, ["digest"], salted=True
    )
    flagged_keys = project(
        candidate_docs, "key", "node", is_holder="key = holder.key"
    ).distinct()
    return follow(keyed_docs, flagged_keys, ["key"]).dropDuplicates(["key"])


def _find_digest_collisions(
    duplicates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the `key` of each document whose shingle set differs from that of its node's representative."""
    pairs = follow(
        duplicates,
        project(texts, "node", original="binary(text)"),
        ["node"],
        salted=True,
    )
    mismatched = pairs.filter("binary(text) <> original")
    return mismatched.filter(
        ~apply_text_udf(mismatched, minhash.same_set, "BOOLEAN", "original")
    ).select("key")


def _assign_bucket_pivots(nodes: DataFrame) -> DataFrame:
    """Pair each node with the `pivot` of every bucket it shares with another node."""
    bands = project(nodes, "node", "n_shingles", bucket="explode(buckets)")
    pivot_expr = "min_by(node, shiftleft(n_shingles, 32) + hash(node))"
    shared_buckets = summarise(
        bands, ["bucket"], pivot=pivot_expr, size="count(*)"
    ).filter("size > 1")
    return (
        follow(bands, shared_buckets.drop("size"), ["bucket"], salted=True)
        .select("pivot", "node", "n_shingles")
        .distinct()
    )


def _compute_components(
    members: DataFrame, texts: DataFrame, minhash: MinHash, load_expr: str
) -> DataFrame:
    """Label each `node` in `texts` with its connected `component`."""
    block_counts = summarise(
        members, ["pivot"], blocks=f"bigint(ceil(sum({load_expr})))"
    )
    members_with_counts = follow(members, block_counts, ["pivot"], salted=True)
    block_ids_expr = "IF(node = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(pivot, node), blocks)))"
    block_members = project(
        members_with_counts,
        "pivot",
        "node",
        component="node",
        block=f"explode({block_ids_expr})",
    )
    singletons = project(texts, "node", component="node")
    components = materialise(
        _merge_components(
            singletons,
            _find_verified_edges(block_members, ["pivot", "block"], texts, minhash),
        )
    )

    multi_block_members = materialise(
        follow(members_with_counts.filter("blocks > 1"), components, ["node"])
    )
    unresolved_pivots = summarise(
        multi_block_members, ["pivot"], is_mixed="min(component) < max(component)"
    ).filter("is_mixed")
    unresolved_nodes = materialise(
        restrict(multi_block_members, unresolved_pivots, ["pivot"], salted=True)
        .drop("pivot", "blocks")
        .distinct()
    )
    if unresolved_nodes.isEmpty():
        return components
    tiles = explode_tiles(
        assign_blocks(
            materialise(_assign_prefix_buckets(unresolved_nodes, texts, minhash)),
            "venue",
            "component",
            load_expr,
        )
    )
    return _merge_components(
        components,
        _find_verified_edges(tiles, ["venue", "low", "high"], texts, minhash),
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel the nodes after merging the components connected by `edges`."""
    label_mapping = project(
        connected_components(edges), component="node", merged="component"
    )
    return project(
        lookup(components, label_mapping, ["component"]),
        "node",
        component="coalesce(merged, component)",
    )


def _find_verified_edges(
    members: DataFrame, group_cols: list[str], texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough edges (`a`, `b`) between components to connect all near-duplicates within each group."""

    def verify_groups(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        text_bytes = texts_to_bytes(table["text"])
        labels = table["component"].to_numpy()
        min_labels = [
            propagate_min_labels(minhash.links(text_bytes[rows]), labels[rows])
            for rows in iter_group_slices(bounds)
        ]
        return pa.table({"a": labels, "b": np.concatenate(min_labels)})

    with_texts = follow(members, texts, ["node"]).select(
        *group_cols, "component", "text"
    )
    return map_groups(with_texts, group_cols, verify_groups, "a BIGINT, b BIGINT")


def _assign_prefix_buckets(
    unresolved_nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign nodes to buckets (`venue`) so that any two near-duplicates in different components share at least one.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the length of either suffix
    starting at their first common shingle. This gives an upper bound (`reach`) on the size of a set first matched
    at that shingle. Boilerplate shared by many texts sorts last, where the bound excludes all candidates. See Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008).
    """
    with_texts = follow(unresolved_nodes, texts, ["node"])
    hashes = apply_text_udf(with_texts, minhash.hashes, "ARRAY<BIGINT>").alias("hashes")
    shingle_sets = materialise(with_texts.select(*unresolved_nodes.columns, hashes))
    node_shingles = project(
        shingle_sets, *unresolved_nodes.columns, shingle="explode(hashes)"
    )
    shared_shingles = follow(
        node_shingles,
        summarise(node_shingles, ["shingle"], holders="count(*)").filter("holders > 1"),
        ["shingle"],
    )
    ranked = with_columns(
        shared_shingles,
        remaining="bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle))",
    )
    prefixes = ranked.filter(f"100 * remaining >= {minhash.percent} * n_shingles")
    max_match_size_expr = (
        f"{100 + minhash.percent} * remaining DIV {minhash.percent} - n_shingles"
    )
    prefixes = materialise(
        project(prefixes, *node_shingles.columns, reach=max_match_size_expr)
    )

    shingle_stats = summarise(
        prefixes,
        ["shingle"],
        venue="min(component)",
        rival="max(component)",
        smallest="min(n_shingles)",
        widest="max(reach)",
    )
    cross_component_prefixes = follow(
        prefixes, shingle_stats.filter("venue < rival"), ["shingle"]
    )
    return (
        cross_component_prefixes.filter("reach >= smallest AND n_shingles <= widest")
        .select("venue", *unresolved_nodes.columns)
        .distinct()
    )
