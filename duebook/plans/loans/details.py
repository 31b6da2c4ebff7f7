"""Daily loan facts that need more than a sum or a date, computed in a single pass over the ledger.

Picking one row or collecting a set forces Spark into a sort-based aggregate. Only some legs contribute to
these facts, so they are aggregated separately here and the sums over all legs remain a hash aggregate.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.operators.aggregates import Tally
from duebook.operators.frames import with_columns, summarise


@dataclass(frozen=True)
class Detail:
    """Specification of a two-stage aggregation that produces daily facts.

    Attributes:
        where: SQL predicate selecting the relevant legs.
        by: Columns to group those legs by within a loan.
        totals: First-stage aggregates over the legs in each group.
        facts: Second-stage aggregates over the groups that apply to each day.
        days: SQL expression for the array of dates a group applies to.
    """

    where: str
    by: Sequence[str]
    totals: Mapping[str, str]
    facts: Mapping[str, str]
    days: str = "array(entry_date)"

    @classmethod
    def of_tallies(cls, measures: Mapping[str, Tally]) -> "Detail":
        """Create a `Detail` that aggregates `measures` by entry date."""
        return cls(
            where=" OR ".join(f"({measure.where})" for measure in measures.values()),
            by=["entry_date"],
            totals={name: measure.of_rows() for name, measure in measures.items()},
            facts={name: measure.of_parts(name) for name, measure in measures.items()},
        )


def aggregate_daily_details(legs: DataFrame, details: Sequence[Detail]) -> DataFrame:
    """Compute the facts of all `details`, with one row per `entry_date` and `sublan_id` that has any."""
    kind_exprs = ", ".join(
        f"IF({detail.where}, {kind}, NULL)" for kind, detail in enumerate(details)
    )
    tagged_legs = with_columns(legs, kind=f"explode(array({kind_exprs}))").filter(
        "kind IS NOT NULL"
    )
    group_keys = {
        key: _case_by_kind(key if key in detail.by else "NULL" for detail in details)
        for key in (key for detail in details for key in detail.by)
    }
    group_totals = summarise(
        tagged_legs,
        [
            *(f"{expr} AS {key}" for key, expr in group_keys.items()),
            "sublan_id",
            "kind",
        ],
        **_filter_aggregates_by_kind(detail.totals for detail in details),
    )
    daily_groups = with_columns(
        group_totals,
        counts_on=f"explode({_case_by_kind(detail.days for detail in details)})",
    )
    fact_exprs = _filter_aggregates_by_kind(detail.facts for detail in details)
    return summarise(
        daily_groups, ["counts_on AS entry_date", "sublan_id"], **fact_exprs
    )


def _case_by_kind(exprs: Iterable[str]) -> str:
    return f"CASE kind {' '.join(f'WHEN {kind} THEN {expr}' for kind, expr in enumerate(exprs))} END"


def _filter_aggregates_by_kind(
    aggregates_by_kind: Iterable[Mapping[str, str]],
) -> dict[str, str]:
    return {
        name: f"{aggregate} FILTER (WHERE kind = {kind})"
        for kind, aggregates in enumerate(aggregates_by_kind)
        for name, aggregate in aggregates.items()
    }
