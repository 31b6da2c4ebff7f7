"""Aggregation and row selection. All operators reduce each key's rows before the shuffle, so hot keys are cheap."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.operators.frames import with_columns, summarise

_COMBINE_TEMPLATES = {
    "sum": "({} + coalesce({}, 0))",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


@dataclass(frozen=True)
class Tally:
    """A `sum`, `min` or `max` aggregate of `value` over the rows matching `where`.

    All three support partial aggregation, e.g. by day and then by month, or by slice and then by key.
    An empty sum is 0. A `min` or `max` of a struct whose first field is an id selects a whole row.
    """

    function: str
    value: str
    where: str = "true"

    @classmethod
    def sum_of(cls, sums: Iterable["Tally"]) -> "Tally":
        """Combine several sums into one. A row that matches two conditions is counted twice."""
        return cls("sum", " + ".join(agg.only_if(agg.where, agg.value) for agg in sums))

    @property
    def picks_row(self) -> bool:
        """Whether the value is a struct, which forces Spark to use sort-based aggregation."""
        return self.value.startswith("struct(")

    def of_rows(self) -> str:
        """Return the SQL expression that aggregates source rows."""
        return f"{self.function}({self.only_if(self.where, self.value)})"

    def of_parts(self, column: str) -> str:
        """Return the SQL expression that aggregates a column of partial results."""
        return f"{self.function}({column})"

    def of_pair(self, left: str, right: str) -> str:
        """Return the SQL expression that merges two partial results. `right` may be null."""
        return _COMBINE_TEMPLATES[self.function].format(left, right)

    def only_if(self, condition: str, value: str) -> str:
        """Return SQL that evaluates to `value` if `condition` holds, else to the aggregate's identity value."""
        return f"IF({condition}, {value}, {0 if self.function == 'sum' else 'NULL'})"


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Tally]
) -> DataFrame:
    """Compute all `aggregates` in a single pass over `df`, returning one row per key."""
    return summarise(
        df, keys, **{name: agg.of_rows() for name, agg in aggregates.items()}
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool = False
) -> DataFrame:
    """Keep the first row per key by `order_by`, or the last if `last` is set. The other columns break ties."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    row_expr = (
        f"{'max' if last else 'min'}(struct({', '.join([*order_by, *other_cols])}))"
    )
    return (
        summarise(df, keys, picked=row_expr)
        .select(*keys, "picked.*")
        .select(*df.columns)
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first `k` rows per key by the SQL ordering `order_by`, with their row number in `rank_col`.

    Spark keeps only `k` rows per key on each side of the shuffle, as long as `k` is within
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return with_columns(df, **{rank_col: row_number_expr}).filter(f"{rank_col} <= {k}")


def limit_ordered(
    df: DataFrame, order_by: Sequence[str], limit: int | None
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, or `df` unchanged if `limit` is None."""
    return df if limit is None else df.orderBy(*order_by).limit(limit)
