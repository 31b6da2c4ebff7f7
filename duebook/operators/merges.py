"""Merge operations (insert, update and replace) that return the new state of a target table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from duebook.operators.frames import with_columns, project
from duebook.operators.joins import JoinKeys, lookup, missing_from


def insert_missing(
    target_df: DataFrame | None, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert source rows with new keys, keeping the target row on conflict. Both inputs must be unique by key."""
    return (
        source_df
        if target_df is None
        else target_df.unionByName(missing_from(source_df, target_df, keys))
    )


def update_matched(
    target_df: DataFrame,
    source_df: DataFrame,
    on: JoinKeys,
    assignments: Mapping[str, str],
    condition: str = "true",
) -> DataFrame:
    """Apply `assignments` to the target rows that have a match in `source_df` and satisfy `condition`.

    `source_df` must have one row per key. Expressions may reference columns of both tables, and are all
    evaluated against the pre-update values.
    """
    joined_df = lookup(target_df, with_columns(source_df, matched="true"), on)
    update_exprs = {
        name: f"IF(matched AND ({condition}), {value}, {name})"
        for name, value in assignments.items()
    }
    return project(
        joined_df, **{name: update_exprs.get(name, name) for name in target_df.columns}
    )


def replace_by_key(
    target_df: DataFrame, source_df: DataFrame | None, keys_df: DataFrame | None
) -> DataFrame:
    """Delete target rows whose key is in `keys_df`, then append `source_df`. Keys with no new rows are removed."""
    retained_df = (
        target_df
        if keys_df is None
        else missing_from(target_df, keys_df, keys_df.columns)
    )
    return retained_df if source_df is None else retained_df.unionByName(source_df)
