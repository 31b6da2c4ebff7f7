"""Aggregation over arbitrarily long or overlapping periods, using a binned range join.

Facts are pre-aggregated into bins of 1, 2, 4, ... ticks, up to the length of the longest period. Any period
decomposes exactly into such bins, with at most two of each width. Each period is therefore equi-joined to a few
dozen partial aggregates instead of the raw facts, so the cost does not depend on how many facts a period
contains or how many periods contain a fact.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from duebook.operators.aggregates import Tally, aggregate_by_key
from duebook.operators.frames import with_columns, project, quoted
from duebook.operators.joins import JoinKeys, follow, normalize_join_keys, lookup
from duebook.sources.scratch import materialise

# SQL templates that convert each supported type to ticks, an integer count of the type's smallest unit.
_TICK_EXPR_BY_TYPE = {
    "date": "bigint(unix_date({}))",
    "timestamp": "unix_micros({})",
    "timestamp_ntz": "((({}) - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND)",
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), "bigint({})"),
}


def aggregate_by_period(
    periods_df: DataFrame,
    facts_df: DataFrame,
    on: JoinKeys,
    start: str,
    end: str,
    event_time: str,
    aggregates: Mapping[str, Tally],
) -> DataFrame:
    """Add to each period the `aggregates` over its key's facts with `event_time` from `start` to `end`, inclusive.

    The three expressions must all be dates, all timestamps or all integers. A fact counts in full towards every
    period that contains it. Null keys, times and bounds match nothing, nor does a period that ends before it
    starts. The result has one row per period. `periods_df` is scanned several times, so materialise it unless
    it is cheap to compute.
    """
    join_keys = normalize_join_keys(on)
    keys = {
        f"key_{index}": expression
        for index, expression in enumerate(join_keys.values())
    }
    to_ticks = _get_tick_converter(
        project(periods_df, first=start, last=end), project(facts_df, time=event_time)
    )
    range_exprs = keys | {"low": to_ticks(start), "high": f"{to_ticks(end)} + 1"}
    ranges_df = materialise(
        project(periods_df, **range_exprs).dropna().filter("low < high").distinct()
    )
    num_levels = (ranges_df.selectExpr("max(high - low)").first()[0] or 1).bit_length()
    level_expr = f"explode(sequence(0, {num_levels - 1}))"

    partial_aggs = {
        f"period_total_{index}": agg for index, agg in enumerate(aggregates.values())
    }
    merge_aggs = {name: Tally(agg.function, name) for name, agg in partial_aggs.items()}
    tick_keys = [
        *(f"{column} AS {key}" for column, key in zip(join_keys, keys)),
        f"{to_ticks(event_time)} AS tick",
    ]
    ticks_df = aggregate_by_key(facts_df, tick_keys, partial_aggs).dropna(
        subset=[*keys, "tick"]
    )
    bins_df = aggregate_by_key(
        with_columns(ticks_df, level=level_expr),
        [*keys, "level", "shiftright(tick, level) AS bin"],
        merge_aggs,
    )

    matched_df = follow(
        _decompose_into_bins(with_columns(ranges_df, level=level_expr)),
        bins_df,
        [*keys, "level", "bin"],
        salted=True,
    )
    joined_df = lookup(
        periods_df,
        aggregate_by_key(matched_df, [*range_exprs], merge_aggs),
        range_exprs,
        salted=True,
    )
    total_exprs = {
        name: aggregates[name].only_if(f"{partial_col} IS NOT NULL", partial_col)
        for name, partial_col in zip(aggregates, partial_aggs)
    }
    return project(joined_df, *map(quoted, periods_df.columns), **total_exprs)


def _get_tick_converter(*time_dfs: DataFrame) -> Callable[[str], str]:
    dtypes = [dtype for df in time_dfs for _, dtype in df.dtypes]
    templates = {_TICK_EXPR_BY_TYPE.get(dtype) for dtype in dtypes}
    if len(templates) > 1 or None in templates:
        raise TypeError(
            f"Bounds and times must all be dates, timestamps or integers, not {', '.join(dtypes)}"
        )
    return templates.pop().format


def _decompose_into_bins(ranges_df: DataFrame) -> DataFrame:
    """Return each `bin` at a row's `level` that fits in the tick range [low, high) while its parent bin does not."""
    bounds_df = with_columns(
        ranges_df,
        lowest="-shiftright(-low, level)",
        highest="shiftright(high, level) - 1",
    )
    edge_bins = (
        "array(IF(lowest % 2 <> 0, lowest, NULL), IF(highest % 2 = 0, highest, NULL))"
    )
    return project(
        bounds_df.filter("lowest <= highest"),
        *ranges_df.columns,
        bin=f"explode({edge_bins})",
    ).filter("bin IS NOT NULL")
