"""Helpers for word splitting and for attaching operator results to DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from duebook.functions.text import literal
from duebook.operators.frames import project
from duebook.operators.joins import lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes documents even if their ids are null or duplicated. The struct is never null.
DOCUMENT_KEY = "struct(doc_id AS id, xxhash64(text) AS content)"


def split_words(text: str) -> str:
    """Split text on ASCII whitespace. Returns an empty array for null."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(WORD_PATTERN)}, 0)"


def let(body: str, /, **bindings: str) -> str:
    """Evaluate `body` with each name bound to its expression. Later bindings may reference earlier ones.

    Each binding is evaluated once per row. With a regular column, the optimiser may inline the expression
    at every reference, which inside a lambda means re-evaluating it for each array element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def named_struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def pack_rows(df: DataFrame, **columns: str) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions, and add the named expressions as columns."""
    return project(df, row="struct(*)", **columns)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting existing columns with the same names."""
    return unpack_rows(
        df.select(struct("*").alias("row"), struct_col.alias("added")), col("added")
    )


def join_results(df: DataFrame, key: str, results_df: DataFrame) -> DataFrame:
    """Join `results_df`, which must have one row per `key`, overwriting existing columns with the same names."""
    joined_df = lookup(pack_rows(df, key=key), results_df, ["key"])
    return unpack_rows(
        joined_df, struct(*(name for name in results_df.columns if name != "key"))
    )


def unpack_rows(packed_df: DataFrame, struct_col: Column) -> DataFrame:
    """Reverse `pack_rows` and add the fields of `struct_col`, overwriting existing columns with the same names."""
    tmp_col = "_" * (1 + max(map(len, packed_df.schema["row"].dataType.names)))
    df = packed_df.select("row.*", struct_col.alias(tmp_col))
    return df.withColumns(
        {name: df[tmp_col][name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)
