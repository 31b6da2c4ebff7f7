"""`select` and `groupBy` helpers that take named SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it is safe to use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {quoted(name)}" for name, expression in columns.items()]


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the `kept` columns, followed by the named expressions."""
    return df.selectExpr(*kept, *_alias_expressions(columns))


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add the named expressions as new columns."""
    return project(df, "*", **columns)


def summarise(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys`, which may be aliased expressions, and compute the named aggregates."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, _alias_expressions(aggregates)))
