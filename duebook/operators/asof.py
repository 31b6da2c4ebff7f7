"""As-of joins and point-in-time aggregates that tolerate key skew on either side.

No row pairs are generated. The *anchors* (left side) and *facts* (right side) are unioned into one ordered sequence
per key, and each anchor takes the running aggregates of the facts before or after it. The `running` module splits
large keys into slices. Rows with the same key and time are also distributed by row hash, so only exact duplicates
must be processed by the same task. A single shuffle serves any number of aggregates in both directions.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from duebook.operators.aggregates import Tally, aggregate_by_key
from duebook.operators.frames import project, quoted
from duebook.operators.joins import JoinKeys, normalize_join_keys
from duebook.operators.running import SLICE_ROWS, with_running_aggregates
from duebook.operators.skew import row_hash_expr

# Whether facts with the same time as an anchor sort before it (-1) or after it (1).
_TIE_ORDER_BY_OPERATOR = {"<": 1, "<=": -1, ">=": 1, ">": -1}


class Look(NamedTuple):
    """An as-of lookup: aggregates `measure` over the facts whose time is `<`, `<=`, `>=` or `>` the anchor's."""

    comparison: str
    measure: Tally

    @classmethod
    def nearest(cls, comparison: str, time_col: str, *fields: str) -> "Look":
        """Look up the nearest matching fact as a struct. Ties take the greatest `fields` backward, the least forward."""
        return cls(
            comparison,
            Tally(
                "max" if "<" in comparison else "min",
                f"struct({', '.join([time_col, *fields])})",
            ),
        )


def asof_aggregate(
    anchors: DataFrame,
    facts: DataFrame,
    on: JoinKeys,
    anchor_time: str,
    fact_time: str,
    lookups: Mapping[str, Look],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add one column per lookup, aggregating the facts with the anchor's key by comparing `fact_time` to `anchor_time`.

    Times may be of any orderable type. Null keys and times never match. Every anchor, including duplicates, yields
    one row. Both inputs are scanned up to three times, so materialise them first unless they are cheap to compute.
    """
    if (
        unknown := {lookup.comparison for lookup in lookups.values()}
        - _TIE_ORDER_BY_OPERATOR.keys()
    ):
        raise ValueError(
            f"Unknown comparisons {sorted(unknown)}; choose from {list(_TIE_ORDER_BY_OPERATOR)}"
        )
    join_keys = normalize_join_keys(on)
    valid_facts = facts.dropna(subset=list(join_keys)).filter(
        f"{fact_time} IS NOT NULL"
    )
    merged = _union_and_aggregate(
        anchors,
        [*join_keys.values(), anchor_time],
        valid_facts,
        [*join_keys, fact_time],
        len(join_keys),
        [*lookups.values()],
        slice_rows,
    )
    result_exprs = {
        name: lookup.measure.only_if(
            f"place_{len(join_keys)} IS NOT NULL", f"answer_{i}"
        )
        for i, (name, lookup) in enumerate(lookups.items())
    }
    return project(merged, "anchor.*", **result_exprs)


def asof_join(
    anchors: DataFrame,
    events: DataFrame,
    on: JoinKeys,
    anchor_time: str,
    event_time: str,
    comparisons: Mapping[str, str],
    ties: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Join each anchor to the nearest events with its key, each as a struct of the non-key columns (null if none).

    `comparisons` maps each output column to the operator comparing `event_time` with `anchor_time`, for example
    `{"current": "<=", "next": ">"}`. Events with equal times are ordered by `ties` and then by all other columns,
    nulls first. Backward matches take the last and forward matches the first. See `asof_aggregate` for details.
    """
    fields = [
        *ties,
        *(
            quoted(name)
            for name in events.columns
            if name not in (*on, event_time, *ties)
        ),
    ]
    lookups = {
        name: Look.nearest(comparison, event_time, *fields)
        for name, comparison in comparisons.items()
    }
    return asof_aggregate(
        anchors, events, on, anchor_time, event_time, lookups, slice_rows
    )


def with_running_range_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Tally],
    descending: bool = False,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add each aggregate over the frame `RANGE UNBOUNDED PRECEDING`, so rows tied on `order_by` get the same result.

    As in Spark window functions, null is a valid key and the smallest value of an order column. Peer rows are
    pre-aggregated before the shuffle and then merged back, so neither a key nor a peer group must fit in one task.
    """
    sort_cols = [*keys, *order_by]
    partials = {f"part_{i}": agg for i, agg in enumerate(aggregates.values())}
    lookups = [
        Look(">=" if descending else "<=", Tally(agg.function, name))
        for name, agg in partials.items()
    ]
    merged = _union_and_aggregate(
        df,
        sort_cols,
        aggregate_by_key(df, sort_cols, partials),
        sort_cols,
        len(keys),
        lookups,
        slice_rows,
    )
    return project(
        merged, "anchor.*", **{name: f"answer_{i}" for i, name in enumerate(aggregates)}
    )


def _union_and_aggregate(
    anchors: DataFrame,
    anchor_sort_cols: Sequence[str],
    facts: DataFrame,
    fact_sort_cols: Sequence[str],
    key_count: int,
    lookups: Sequence[Look],
    slice_rows: int,
) -> DataFrame:
    """Return each `anchor` as a struct, with its keys and times as `place_<n>` and lookup results as `answer_<n>`."""
    sort_cols = [f"place_{i}" for i in range(len(fact_sort_cols))]
    anchor_rows = project(
        anchors,
        **dict(zip(sort_cols, anchor_sort_cols)),
        side="0",
        tie=row_hash_expr(anchors),
        anchor="struct(*)",
    )
    value_exprs = {
        f"value_{i}": agg.only_if(agg.where, agg.value)
        for i, (_, agg) in enumerate(lookups)
    }
    side_expr = f"explode(array({', '.join(sorted({str(_TIE_ORDER_BY_OPERATOR[lookup.comparison]) for lookup in lookups}))}))"
    fact_rows = project(
        facts,
        **dict(zip(sort_cols, fact_sort_cols)),
        side=side_expr,
        tie=row_hash_expr(facts),
        **value_exprs,
    )

    backward_aggs, forward_aggs = {}, {}
    for i, (comparison, agg) in enumerate(lookups):
        running_agg = Tally(
            agg.function, f"value_{i}", f"side = {_TIE_ORDER_BY_OPERATOR[comparison]}"
        )
        (backward_aggs if "<" in comparison else forward_aggs)[
            f"answer_{i}"
        ] = running_agg
    unioned = anchor_rows.unionByName(fact_rows, allowMissingColumns=True)
    order_by = [*sort_cols[key_count:], "side", "tie"]
    return with_running_aggregates(
        unioned,
        sort_cols[:key_count],
        order_by,
        backward_aggs,
        slice_rows,
        remaining=forward_aggs,
    ).filter("side = 0")
