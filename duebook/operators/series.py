"""Operators for time series: DataFrames with at most one row per key and day, or per key and month.

The date range bounds the rows per key regardless of source volume, so a plain window partitioned by
the key is safe from skew. For windows over source rows, use `duebook.operators.running`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.functions.dates import month_key, epoch_month
from duebook.operators.aggregates import Tally, aggregate_by_key
from duebook.operators.frames import with_columns, project, summarise


@dataclass(frozen=True)
class SeriesWindow:
    """Builds SQL window expressions partitioned by `keys` and sorted by `order`, which must have no ties."""

    keys: Sequence[str]
    order: str

    def over(self, function: str, frame: str = "") -> str:
        """Apply a window function, with an optional frame clause."""
        return f"{function} OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.order} {frame})"

    def to_date(self, aggregate: str) -> str:
        """Aggregate over all rows up to and including the current row."""
        return self.over(aggregate, "ROWS UNBOUNDED PRECEDING")

    def before(self, aggregate: str) -> str:
        """Aggregate over all rows before the current row."""
        return self.over(aggregate, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    def overall(self, aggregate: str) -> str:
        """Aggregate over the whole window partition."""
        return self.over(
            aggregate, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )

    def total(self, value: str) -> str:
        """Return the running sum of `value`."""
        return self.to_date(f"sum({value})")

    def previous(self, value: str, default: str = "NULL") -> str:
        """Return the previous row's `value`, or `default` for the first row."""
        return self.over(f"lag({value}, 1, {default})")

    def following(self, value: str) -> str:
        """Return the next row's `value`, or null for the last row."""
        return self.over(f"lead({value})")


def explode_months(df: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Repeat each row for every month from `start_date` through `end_date`, with the month start as `obs_start`."""
    exploded_df = with_columns(
        df,
        month_step=f"explode(sequence(0, {epoch_month(end_date)} - {epoch_month(start_date)}))",
    )
    return project(
        exploded_df,
        *df.columns,
        obs_start=f"add_months(trunc({start_date}, 'MM'), month_step)",
    )


def build_month_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per month from the earliest `date_col` through the latest, or no rows if `df` is empty."""
    date_range_df = summarise(
        df, [], first_day=f"min({date_col})", last_day=f"max({date_col})"
    )
    months_df = explode_months(date_range_df, "first_day", "last_day")
    return project(
        months_df,
        obs_month=month_key("obs_start"),
        obs_start="obs_start",
        obs_end="last_day(obs_start)",
    )


def compute_cumulative_totals(
    facts_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    aggregates: Mapping[str, Tally],
) -> DataFrame:
    """Return one row per key and date that has facts, with the cumulative `aggregates` through that date."""
    window = SeriesWindow(keys, date_col)
    total_exprs = {
        name: window.to_date(agg.of_parts(name)) for name, agg in aggregates.items()
    }
    return project(
        aggregate_by_key(facts_df, [*keys, date_col], aggregates),
        *keys,
        date_col,
        **total_exprs,
    )


def month_totals(
    facts_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    end_date: str,
    aggregates: Mapping[str, Tally],
) -> DataFrame:
    """Aggregate by key and month (`obs_start`), filling gaps from each key's first fact through `end_date`."""
    monthly_df = aggregate_by_key(
        facts_df.filter(f"{date_col} <= {end_date}"),
        [*keys, f"trunc({date_col}, 'MM') AS filled"],
        aggregates,
    )
    ranges_df = with_columns(
        monthly_df,
        until=f"coalesce({SeriesWindow(keys, 'filled').following('filled')} - 1, {end_date})",
    )
    dense_df = explode_months(ranges_df, "filled", "until")
    total_exprs = {
        name: agg.only_if("obs_start = filled", name)
        for name, agg in aggregates.items()
    }
    return project(dense_df, *keys, "obs_start", **total_exprs)


def with_asof_max(
    df: DataFrame, keys: Sequence[str], offer: str, level: str, limit: str, name: str
) -> DataFrame:
    """Add column `name`: the maximum `offer` among the key's rows whose `level` is at most the current row's `limit`.

    This is an as-of self-join on an amount instead of a time. Levels and limits are sorted together
    in one window, which avoids generating row pairs. A row with a null `level` contributes no value,
    and a row with a null `limit` gets null.
    """
    exploded_df = with_columns(
        df, asking=f"explode(IF({level} IS NULL, array(true), array(false, true)))"
    )
    amount_window = SeriesWindow(keys, f"IF(asking, {limit}, {level}), asking")
    matched_df = with_columns(
        exploded_df, **{name: amount_window.to_date(f"max(IF(asking, NULL, {offer}))")}
    )
    return matched_df.filter("asking").drop("asking")
