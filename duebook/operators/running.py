"""Running aggregates and row numbers that tolerate key skew.

A plain window sends all rows of a key to one task. Here a large key is range-partitioned into slices of
consecutive rows. The window is evaluated per slice, then combined with the aggregate of the preceding
slices. Slice boundaries come from a sample, which affects only the partitioning, never the result.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from duebook.functions.text import literal
from duebook.operators.aggregates import Tally, aggregate_by_key
from duebook.operators.frames import with_columns, project
from duebook.operators.series import SeriesWindow

SLICE_ROWS = 20_000
SLICES_PER_PARTITION = 16
MAX_SLICE_BOUNDARIES = 16_384

# The key and ordering values of a row, each cast to string by Spark.
_SliceBoundary = tuple[str | None, ...]


def with_running_aggregates(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Tally],
    rows_per_slice: int = SLICE_ROWS,
    remaining: Mapping[str, Tally] | None = None,
) -> DataFrame:
    """Add per-key running `aggregates` up to the current row, and `remaining` ones from the current row to the last.

    Rows are sorted by `order_by`, ascending with nulls first. Tied rows stay in one slice, in arbitrary order;
    use `duebook.operators.asof.with_running_range_aggregates` to give them the same result. `df` is scanned up
    to three times, so materialise it first unless it is cheap to compute.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs_by_direction = {"ASC": aggregates, "DESC": remaining or {}}
    boundaries = _sample_slice_boundaries(df, keys, order_by, rows_per_slice)
    if not boundaries:
        return _with_window_aggregates(df, keys, order_by, aggs_by_direction)

    is_sliced = _key_in_predicate(
        df, keys, [boundary[: len(keys)] for boundary in boundaries]
    )
    sliced_df = with_columns(
        df,
        slice=f"IF({is_sliced}, {_slice_index_expr(df, [*keys, *order_by], boundaries)}, -1)",
    )
    all_aggs = {**aggregates, **aggs_by_direction["DESC"]}
    slice_key = f"struct({', '.join(keys)}, slice)"
    # Safe to broadcast: one row per boundary plus one per sliced key is always under 2 * MAX_SLICE_BOUNDARIES.
    offsets_df = project(
        aggregate_by_key(sliced_df.filter(is_sliced), [*keys, "slice"], all_aggs),
        carried_to=slice_key,
        **{
            f"{name}_carried": SeriesWindow(keys, f"slice {direction}").before(
                agg.of_parts(name)
            )
            for direction, aggs in aggs_by_direction.items()
            for name, agg in aggs.items()
        },
    )
    windowed_df = _with_window_aggregates(
        sliced_df, [*keys, "slice"], order_by, aggs_by_direction
    )
    joined_df = windowed_df.join(
        broadcast(offsets_df), expr(f"{slice_key} = carried_to"), "left"
    )
    total_exprs = {
        name: agg.of_pair(name, f"{name}_carried") for name, agg in all_aggs.items()
    }
    return project(joined_df, *df.columns, **total_exprs)


def with_row_number(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    rows_per_slice: int = SLICE_ROWS,
) -> DataFrame:
    """Add a 1-based bigint row number per key, ordered as in `with_running_aggregates`."""
    return with_running_aggregates(
        df, key, order_by, {output_col: Tally("sum", "1")}, rows_per_slice
    )


def _with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs_by_direction: Mapping[str, Mapping[str, Tally]],
) -> DataFrame:
    window_exprs = {}
    for direction, aggs in aggs_by_direction.items():
        window = SeriesWindow(
            keys, ", ".join(f"{column} {direction}" for column in order_by)
        )
        window_exprs |= {
            name: window.to_date(agg.of_rows()) for name, agg in aggs.items()
        }
    return with_columns(df, **window_exprs)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> list[_SliceBoundary]:
    """Sample about one boundary per `rows_per_slice` rows. Keys sampled only once are small and are not sliced."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    string_casts = ", ".join(f"string({name})" for name in (*keys, *order_by))
    sample_df = (
        project(df, cut=f"array({string_casts})", draw="rand(0)")
        .filter(f"draw * {rows_per_slice} < 1")
        .orderBy("draw")
    )
    boundaries = [
        tuple(row.cut)
        for row in sample_df.take(
            min(num_partitions * SLICES_PER_PARTITION, MAX_SLICE_BOUNDARIES)
        )
    ]
    samples_per_key = Counter(boundary[: len(keys)] for boundary in boundaries)
    return [
        boundary
        for boundary in dict.fromkeys(boundaries)
        if samples_per_key[boundary[: len(keys)]] > 1
    ]


def _to_struct_literals(
    df: DataFrame, columns: Sequence[str], values: Iterable[_SliceBoundary]
) -> list[str]:
    struct_type = df.select(*columns).schema.simpleString()
    return [
        f"CAST(struct({', '.join(map(literal, fields))}) AS {struct_type})"
        for fields in dict.fromkeys(values)
    ]


def _key_in_predicate(
    df: DataFrame, keys: Sequence[str], values: Sequence[_SliceBoundary]
) -> str:
    """Build a null-safe IN predicate on the keys. The extra check on the first column allows predicate pushdown."""
    structs = _to_struct_literals(df, keys, values)
    first_key_values = ", ".join(f"({struct}).{keys[0]}" for struct in structs)
    return f"(({keys[0]} IN ({first_key_values}) OR {keys[0]} IS NULL) AND struct({', '.join(keys)}) IN ({', '.join(structs)}))"


def _slice_index_expr(
    df: DataFrame, sort_cols: Sequence[str], boundaries: Sequence[_SliceBoundary]
) -> str:
    """Build an expression that counts the boundaries at or before a row, using binary search."""
    sorted_boundaries = f"sort_array(array({', '.join(_to_struct_literals(df, sort_cols, boundaries))}))"
    steps = ", ".join(
        str(2**power) for power in reversed(range(len(boundaries).bit_length()))
    )
    is_at_or_before_row = (
        f"get({sorted_boundaries}, passed + step - 1) <= struct({', '.join(sort_cols)})"
    )
    return f"aggregate(array({steps}), 0, (passed, step) -> IF({is_at_or_before_row}, passed + step, passed))"
