"""Filter overlap audit: what each filter would remove at every step of every possible filter order.

The result depends only on each document's *mask*, a bitmask of the filters it fails. The corpus is therefore read once
and pre-aggregated, before the shuffle, to weighted counts per group (`part`) and mask. A task then processes the few
counts of each group:

- The mask matrix holds 0 where a mask fails a filter and infinity where it passes.
- The position matrix holds the step of each filter in each order, i.e. the inverse permutations.
- Their min-plus product gives the step at which each order removes each mask, and is used to scatter-add the counts.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.llm.columns import split_words
from duebook.operators.frames import with_columns, project, quoted, summarise
from duebook.operators.joins import lookup
from duebook.sources.scratch import materialise

# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7

COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def evaluate_filters(
    docs_df: DataFrame,
    fail_conditions: Mapping[str, str],
    dedup_filter: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each document's `doc_id`, its `keep` columns and one boolean column per filter, true if it fails.

    `fail_conditions` are SQL predicates on the full `text` (empty if null) and on its `words` array. A document
    fails `dedup_filter` if one with a smaller id has the same text SHA-256, regardless of the other filters.
    A null id is neither smaller nor greater than any other, and duplicate rows get the same results. All other
    columns are ignored, and the text is never shuffled.
    """
    passthrough_columns = [*map(quoted, keep)]
    texts_df = project(
        docs_df,
        "doc_id",
        own=f"struct({', '.join(['doc_id', *passthrough_columns])})",
        text="coalesce(text, '')",
    )
    flags_expr = f"array({', '.join(['false', *(f'({condition}) IS TRUE' for condition in fail_conditions.values())])})"
    evaluated_df = project(
        with_columns(texts_df, words=split_words("text")),
        "own",
        verdicts=flags_expr,
        digest="unhex(sha2(text, 256))",
    )
    flag_columns = {
        name: f"verdicts[{index}]" for index, name in enumerate(fail_conditions, 1)
    }
    if dedup_filter is None:
        return project(evaluated_df, "own.*", **flag_columns)

    evaluated_df = materialise(evaluated_df)
    digest_groups_df = summarise(
        evaluated_df, ["digest"], first_id="min(own.doc_id)", last_id="max(own.doc_id)"
    )
    joined_df = lookup(
        evaluated_df,
        digest_groups_df.filter("first_id < last_id").drop("last_id"),
        ["digest"],
        salted=True,
    )
    return project(
        joined_df,
        "own.*",
        **flag_columns,
        **{dedup_filter: "(own.doc_id > first_id) IS TRUE"},
    )


def audit_filter_orders(
    flags_df: DataFrame,
    filters: Sequence[str],
    group_expr: str = "''",
    losses: Mapping[str, str] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, with the step's `filter`, including zero counts.

    `filters` are boolean columns: true where a document fails, otherwise false or null. `part` is the value of
    `group_expr`, with null mapped to the empty string. Metrics are computed per group and include duplicate rows:

    - `kept`: documents remaining after this step; `removed`: documents removed by it;
    - `redundant`: fail this filter but were removed earlier; `unique_fails`: fail only this filter;
    - each of `losses`: the sum of that integer or boolean expression (null as 0) over the documents removed here;
    - `shapley`: this filter's removals summed over all orders. Divide by the number of orders for its Shapley value.

    Empty input has no groups, so it gives empty output.
    """
    if not 0 < len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(f"There must be from 1 to {MAX_FILTERS} different filters")
    losses = losses or {}
    mask_expr = " + ".join(
        f"IF({quoted(name)}, {1 << bit}, 0)" for bit, name in enumerate(filters)
    )
    weight_sums = ", ".join(
        f"coalesce(sum(bigint({weight})), 0)" for weight in ("1", *losses.values())
    )
    group_keys = [f"coalesce(string({group_expr}), '') AS part", f"{mask_expr} AS mask"]

    def audit_group(mask_counts: pa.Table) -> pa.Table:
        orders = np.array(list(permutations(range(len(filters)))))
        metrics = _aggregate_step_metrics(
            mask_counts["mask"].to_numpy(),
            np.array(mask_counts["weights"].to_pylist(), np.int64),
            orders,
        )
        filter_names = np.array(filters, object)[orders]
        columns = {
            "part": pa.repeat(mask_counts["part"][0], orders.size),
            "filter_order": np.repeat(
                list(map(separator.join, filter_names)), len(filters)
            ),
            "step": np.tile(
                np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)
            ),
            **{
                name: metric.ravel()
                for name, metric in zip(
                    (*COUNT_COLUMNS, *losses, "shapley"), metrics, strict=True
                )
            },
            "filter": filter_names.ravel(),
        }
        return pa.table(columns)

    metric_fields = ", ".join(
        f"{quoted(name)} BIGINT" for name in (*COUNT_COLUMNS, *losses, "shapley")
    )
    schema = (
        f"part STRING, filter_order STRING, step INT, {metric_fields}, filter STRING"
    )
    return (
        summarise(flags_df, group_keys, weights=f"array({weight_sums})")
        .groupBy("part")
        .applyInArrow(audit_group, schema)
    )


def compute_removal_steps(fail_flags: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the 0-based step that removes a document, per mask and order, or the number of steps if none does."""
    mask_matrix = np.where(fail_flags, 0, np.inf)
    return (
        (mask_matrix[:, None, :] + positions)
        .min(axis=2, initial=fail_flags.shape[1])
        .astype(np.intp)
    )


def _aggregate_step_metrics(
    masks: np.ndarray, weights: np.ndarray, orders: np.ndarray
) -> list[np.ndarray]:
    """Return the `COUNT_COLUMNS`, losses and Shapley sums by order and step. `weights[:, 0]` holds document counts."""
    steps = np.arange(orders.shape[1])
    order_indices = np.arange(len(orders))
    fail_flags = masks[:, None] >> steps & 1 == 1
    positions = np.argsort(orders, axis=1)
    removal_steps = compute_removal_steps(fail_flags, positions)
    doc_counts = weights[:, 0]

    step_totals = np.zeros((len(orders), len(steps) + 1, weights.shape[1]), np.int64)
    np.add.at(step_totals, (order_indices, removal_steps), weights[:, None, :])
    removed, *losses = np.moveaxis(step_totals[:, :-1], 2, 0)
    redundant = np.tensordot(
        doc_counts, fail_flags[:, orders] & (removal_steps[..., None] < steps), 1
    )
    unique_fails = doc_counts @ (masks[:, None] == 1 << steps)
    shapley = np.take_along_axis(removed, positions, axis=1).sum(axis=0)
    return [
        doc_counts.sum() - removed.cumsum(axis=1),
        removed,
        redundant,
        unique_fails[orders],
        *losses,
        shapley[orders],
    ]
