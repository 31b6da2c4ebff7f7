"""Joins that tolerate key skew in the left table.

Nothing here forces a broadcast. Spark broadcasts a side whose size is under its threshold, and
otherwise shuffles both. There are two ways to keep a hot key from overloading a single task:

- Every join is structured so that adaptive query execution (AQE) can split a skewed partition. This adds
  no cost, but only applies above Spark's size thresholds.
- With `salted`, hot keys are detected first (see `skew`). Their rows are spread across salt buckets, and only
  the matching right-side rows are replicated to each bucket. The left table is scanned two more times and all
  its columns are hashed, so it should be materialised or cheap to compute, and pruned to the required columns.

By default, a batch join is salted only when AQE skew join handling is disabled in the session,
so no job depends on that setting to handle a hot join key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.skew import find_hot_keys, salt_expr, is_aqe_skew_join_enabled

# Key column names shared by both tables, or a mapping from right-side key column to left-side expression.
JoinKeys = Sequence[str] | Mapping[str, str]


def normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    """Return the join keys as a mapping from right-side column to left-side expression."""
    return on if isinstance(on, Mapping) else {name: name for name in on}


def _skew_aware_join(
    df: DataFrame, right_df: DataFrame, on: JoinKeys, how: str, salted: bool | None
) -> DataFrame:
    """Equi-join two DataFrames and drop the right-side key columns. Null keys never match.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A join on plain columns often
    fails both conditions, because it shares its partitioning with an aggregation on the same key.
    Joining on a struct of the keys prevents that reuse.
    """
    join_keys = normalize_join_keys(on)
    value_cols = [name for name in right_df.columns if name not in join_keys]
    keyed_df = project(
        right_df.dropna(subset=list(join_keys)),
        *value_cols,
        join_key=f"struct({', '.join(join_keys)})",
    )
    left_key = f"struct({', '.join(f'{expression} AS {name}' for name, expression in join_keys.items())})"
    if salted is None:
        salted = not (is_aqe_skew_join_enabled(df.sparkSession) or df.isStreaming)
    if salted and (hot_keys := find_hot_keys(df, left_key)):
        salted_df = with_columns(df, own_piece=salt_expr(df, hot_keys.pieces(left_key)))
        replicated_df = with_columns(
            keyed_df,
            join_piece=f"explode(sequence(0, {hot_keys.pieces('join_key')} - 1))",
        )
        if how == "inner":
            replicated_df = _repartition_replicated_rows(
                replicated_df, project(df, join_key=left_key)
            )
        join_condition = expr(f"{left_key} = join_key AND own_piece = join_piece")
        return salted_df.join(replicated_df, join_condition, how).drop(
            "join_key", "own_piece", "join_piece"
        )
    return df.join(keyed_df, expr(f"{left_key} = join_key"), how).drop("join_key")


def _repartition_replicated_rows(
    replicated_df: DataFrame, left_keys_df: DataFrame
) -> DataFrame:
    """Repartition the replicated right-side rows by join key and salt.

    Otherwise, if Spark broadcasts the left side of an inner join, all replicas of a hot key stay in one task.
    The key is cast to the common type of both sides so that a shuffle join can reuse this exchange.
    """
    key_type = (
        left_keys_df.union(replicated_df.select("join_key")).schema["join_key"].dataType
    )
    return replicated_df.withColumn(
        "join_key", col("join_key").cast(key_type)
    ).repartition("join_key", "join_piece")


def lookup(
    df: DataFrame, table: DataFrame, on: JoinKeys, salted: bool | None = None
) -> DataFrame:
    """Left join to `table`, which must have one row per key."""
    return _skew_aware_join(df, table, on, "left", salted)


def follow(
    df: DataFrame, table: DataFrame, on: JoinKeys, salted: bool | None = None
) -> DataFrame:
    """Inner join to `table`, which should have at most a few rows per key."""
    return _skew_aware_join(df, table, on, "inner", salted)


def restrict(
    df: DataFrame, keys: DataFrame | None, on: JoinKeys, salted: bool | None = None
) -> DataFrame:
    """Left semi join to the distinct `keys`. Return all rows if `keys` is None."""
    return (
        df
        if keys is None
        else _skew_aware_join(df, keys.select(*on), on, "left_semi", salted)
    )


def missing_from(
    df: DataFrame, keys: DataFrame | None, on: JoinKeys, salted: bool | None = None
) -> DataFrame:
    """Left anti join to the distinct `keys`. Return all rows if `keys` is None."""
    return (
        df
        if keys is None
        else _skew_aware_join(df, keys.select(*on), on, "left_anti", salted)
    )


def with_next_event_time(
    anchors_df: DataFrame,
    events_df: DataFrame,
    key_col: str,
    time_col: str,
    after_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` to each anchor row: its key's earliest event time strictly after `after_col`, or null.

    A key may have any number of events but only a few anchors, and each anchor's `after_col` must equal
    the time of one of those events. That event guarantees the anchor survives an inner join, which,
    unlike an outer join, lets Spark split skewed partitions on the events side.
    """
    joined_df = follow(
        events_df.select(key_col, time_col), anchors_df, [key_col]
    ).filter(f"{time_col} >= {after_col}")
    return summarise(
        joined_df,
        anchors_df.columns,
        **{output_col: f"min(IF({time_col} > {after_col}, {time_col}, NULL))"},
    )
