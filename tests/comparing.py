"""Helpers for comparing a job's output with the result of its reference SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.plain_sql import load_sql
from duebook.sources.schemas import SCHEMAS


def run_sql(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the extract's tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(query).arrow())


def assert_matches_sql(result_df: DataFrame, input_dir: str, query_name: str) -> None:
    """Assert that `result_df` matches the result of the named reference query, ignoring column order."""
    actual = result_df.toArrow()
    expected = run_sql(input_dir, load_sql(query_name))
    assert_same_rows(
        actual.select(sorted(actual.column_names)),
        expected.select(sorted(expected.column_names)),
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    type_mismatches = [
        (actual_field.name, actual_field.type, expected_field.type)
        for actual_field, expected_field in zip(actual.schema, expected.schema)
        if actual_field.type != expected_field.type
    ]
    assert not type_mismatches, type_mismatches
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.name not in float_columns and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, atol=1e-12
        )

    actual, expected = actual.drop_columns(float_columns), expected.drop_columns(
        float_columns
    )
    if actual.columns != expected.columns:
        actual_row, expected_row = next(
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        )
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if actual_row[name] != expected_row[name]
        }
        raise AssertionError(
            f"(actual, expected) {differences} in the row {actual_row}"
        )
