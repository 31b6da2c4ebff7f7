"""Build daily and monthly loan timelines from ledger legs.

A loan is observed from its first leg to its *horizon*: its last closure date, or the as-of date if it has none.

1. Aggregate legs by loan and day. Partial aggregation runs before the shuffle and reduces even the
   busiest credit line to roughly one row per day. The few legs that require sorting, such as those
   with a status or a schedule, are processed in a separate pass (see `details`).
2. Repartition by loan. All later operations are windows or aggregations within a loan, so no
   further shuffle is needed. The partition count scales with the size of the portfolio.
3. Split the timeline into *intervals* (also called stretches). An interval starts on a posting day or
   on the first of a month and runs until the next such day. Nothing is posted in between, so dues are
   computed per interval, and only the daily tables need a row for every day.
4. Aggregate intervals to months.

`Section` objects declare the columns computed at each stage. The four stages run once per table,
regardless of how many sections it has.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.dates import month_key, epoch_month
from duebook.functions.text import literal
from duebook.operators.aggregates import Tally, aggregate_by_key
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.series import SeriesWindow, explode_months
from duebook.plans.loans.details import Detail, aggregate_daily_details
from duebook.plans.loans.legs import (
    STANDARD_DUES,
    DuesRules,
    match_labels,
    prepare_loan_legs,
)

DAY_WINDOW = SeriesWindow(["sublan_id"], "obs_date")
MONTH_WINDOW = SeriesWindow(["sublan_id"], "obs_start")

# The date comes first because it resolves sort comparisons faster than loan IDs, which share a prefix.
LOAN_DAY_KEYS = ["entry_date", "sublan_id"]

# Spark cannot prune columns packed into a struct, so packing only benefits wide tables.
_MIN_COLUMNS_TO_PACK = 20

# For the widest table, a task's sorts use about 5 kB per interval in total.
STRETCHES_PER_TASK = 125_000

_POSTING_DAY_WINDOW = SeriesWindow(["sublan_id"], "entry_date")
_CLOSED_ON = Tally("max", "entry_date", match_labels(account="Closed"))

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class Section:
    """A group of related loan columns. Fields are listed in the order they are applied.

    Amounts are in cents until `columns` converts them.

    Attributes:
        needs: Sections this one depends on. Their `columns` are not included in the output.
        tallies: Aggregates over the legs, available per interval and per month.
        detail: Additional daily columns derived from a subset of the legs.
        split_by: Extra grouping keys for the partial daily aggregates, with low cardinality within a loan.
        day_totals: Aggregates that merge those partial results into one row per day.
        loan_table: Transform that derives additional columns per `sublan_id` from the legs.
        lifetime: Aggregates over the loan's daily `tallies`, including days after its horizon.
        day_step: Transform that adds columns to the intervals.
        month_windows: Window aggregates over a month's intervals, added to each interval for use in `month_totals`.
        month_totals: Aggregates over a month's intervals.
        month_step: Transform that adds columns to the monthly rows.
        columns: The section's monthly output columns.
    """

    needs: Sequence["Section"] = ()
    tallies: Mapping[str, Tally] = field(default_factory=dict)
    detail: Detail | None = None
    split_by: Sequence[str] = ()
    day_totals: Mapping[str, str] = field(default_factory=dict)
    loan_table: Step | None = None
    lifetime: Mapping[str, str] = field(default_factory=dict)
    day_step: Step | None = None
    month_windows: Mapping[str, str] = field(default_factory=dict)
    month_totals: Mapping[str, str] = field(default_factory=dict)
    month_step: Step | None = None
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class LoanTasks:
    """The partition count for shuffles by loan, or None to let Spark decide."""

    count: int | None

    @classmethod
    def sized_for(
        cls, entries: DataFrame, as_of: date, at_least: int | None = None
    ) -> "LoanTasks":
        """Derive the partition count from the ledger's estimated interval count. Scans two columns of `entries`.

        Spark would use the compressed size of the daily sums, which are mostly zeros and omit months without legs.
        """
        first_month = epoch_month("min(entry_date)")
        last_month = epoch_month(f"greatest(max(entry_date), {literal(as_of)})")
        loans = summarise(
            entries.select(*LOAN_DAY_KEYS).distinct(),
            ["sublan_id"],
            stretches=f"count(*) + {last_month} - {first_month}",
        )
        (interval_count,) = loans.selectExpr("coalesce(sum(stretches), 0)").first()
        return cls.sharing(entries.sparkSession, interval_count, at_least)

    @classmethod
    def sharing(
        cls, spark: SparkSession, rows: int, at_least: int | None = None
    ) -> "LoanTasks":
        """Target `STRETCHES_PER_TASK` intervals or months per task, rounding up to a multiple of the core count."""
        if rows <= STRETCHES_PER_TASK:
            return cls(at_least)
        cores = spark.sparkContext.defaultParallelism
        return cls(
            max(math.ceil(rows / STRETCHES_PER_TASK / cores) * cores, at_least or 1)
        )

    def deal(self, table: DataFrame) -> DataFrame:
        """Repartition `table` by loan if a partition count is set.

        In a join, mismatched partitioning could make Spark reshuffle the wide side into larger partitions.
        """
        return table.repartition(self.count, "sublan_id") if self.count else table


# The loan's parent account and the date range of each observation month.
PERIOD = Section(
    tallies={"first_id": Tally("min", "id")},
    split_by=["lan_id"],
    day_totals={
        "first_leg": "min(IF(first_id IS NULL, NULL, struct(first_id, lan_id)))"
    },
    lifetime={"opening_leg": "min(first_leg)"},
    columns={
        "lan_id": "opening_leg.lan_id",
        "obs_start": "obs_start",
        "obs_end": "obs_end",
    },
)


def build_loan_intervals(
    entries: DataFrame,
    as_of: date,
    sections: Iterable[Section],
    rules: DuesRules = STANDARD_DUES,
    tasks: LoanTasks | None = None,
) -> DataFrame:
    """Return one row per loan and interval, from `obs_date` through `last_day`, within `obs_start` to `obs_end`."""
    sections = _resolve_dependencies(sections)
    tallies = {
        name: measure
        for section in sections
        for name, measure in section.tallies.items()
    }
    lifetime = {
        name: aggregate
        for section in sections
        for name, aggregate in section.lifetime.items()
    }
    legs = prepare_loan_legs(entries, rules)
    tasks = tasks or LoanTasks.sized_for(entries, as_of)

    days = _aggregate_posting_days(
        legs, {**tallies, "closed_on": _CLOSED_ON}, sections, tasks.count
    )
    daily_columns = [name for name in days.columns if name not in LOAN_DAY_KEYS]
    for section in sections:
        if section.loan_table:
            days = days.join(tasks.deal(section.loan_table(legs)), "sublan_id", "left")

    intervals = _split_spans_by_month(
        _build_date_spans(days, as_of, lifetime), daily_columns, tallies
    )
    step_sections = [section for section in sections if section.day_step]
    used_columns = {name for section in step_sections for name in section.tallies}
    unused_columns = [
        name for name in daily_columns if name not in (*used_columns, "closed_on")
    ]
    return _apply_steps(
        intervals,
        [section.day_step for section in step_sections],
        set_aside=unused_columns,
    )


def build_loan_month_facts(
    entries: DataFrame,
    as_of: date,
    sections: Sequence[Section],
    rules: DuesRules = STANDARD_DUES,
    tasks: LoanTasks | None = None,
) -> DataFrame:
    """Return one row per loan and month (`obs_start`), including months without legs. Amounts remain in cents."""
    totals, windows = {}, {}
    for section in _resolve_dependencies(sections):
        totals |= {
            name: measure.of_parts(name) for name, measure in section.tallies.items()
        }
        totals |= {name: f"max({name})" for name in section.lifetime}
        totals |= section.month_totals
        windows |= section.month_windows
    window_exprs = {
        name: f"{aggregate} OVER (PARTITION BY sublan_id, obs_start)"
        for name, aggregate in windows.items()
    }
    months = summarise(
        with_columns(
            build_loan_intervals(entries, as_of, sections, rules, tasks), **window_exprs
        ),
        ["sublan_id", "obs_start"],
        obs_end="max(obs_end)",
        horizon="max(horizon)",
        is_closed="max(is_closed)",
        **totals,
    )
    step_sections = _resolve_dependencies(
        section for section in _resolve_dependencies(sections) if section.month_step
    )
    used_columns = {
        name
        for section in step_sections
        for name in (*section.tallies, *section.month_totals)
    }
    steps = [section.month_step for section in step_sections if section.month_step]
    return _apply_steps(
        months, steps, set_aside=[name for name in totals if name not in used_columns]
    )


def build_monthly_table(
    entries: DataFrame,
    as_of: date,
    sections: Sequence[Section],
    rules: DuesRules = STANDARD_DUES,
    latest_only: bool = False,
    tasks: LoanTasks | None = None,
) -> DataFrame:
    """Return the sections' columns per `sublan_id` and `obs_month`, optionally for each loan's latest month only."""
    months = build_loan_month_facts(entries, as_of, sections, rules, tasks)
    columns = {
        name: expression
        for section in sections
        for name, expression in section.columns.items()
    }
    table = project(
        months,
        "sublan_id",
        obs_month=month_key("obs_start"),
        is_latest="obs_end = horizon",
        **columns,
    )
    return (table.filter("is_latest") if latest_only else table).drop("is_latest")


def _aggregate_posting_days(
    legs: DataFrame,
    tallies: Mapping[str, Tally],
    sections: Sequence[Section],
    num_partitions: int | None,
) -> DataFrame:
    """Aggregate legs by `LOAN_DAY_KEYS`. Merging partial results reuses the shuffle and sort that the windows require."""
    row_selectors = {
        name: measure for name, measure in tallies.items() if measure.picks_row
    }
    simple_aggregates = {
        name: measure for name, measure in tallies.items() if name not in row_selectors
    }
    details = [Detail.of_tallies(row_selectors)] if row_selectors else []
    details += [section.detail for section in sections if section.detail]
    split_keys = [column for section in sections for column in section.split_by]

    partials = aggregate_by_key(legs, [*LOAN_DAY_KEYS, *split_keys], simple_aggregates)
    if details:
        partials = partials.unionByName(
            aggregate_daily_details(legs, details), allowMissingColumns=True
        )
    if num_partitions:
        partials = partials.repartition(num_partitions, "sublan_id")
    if not details and not split_keys:
        return partials
    return summarise(
        partials if num_partitions else partials.repartition("sublan_id"),
        ["sublan_id", "entry_date"],
        **{name: measure.of_parts(name) for name, measure in simple_aggregates.items()},
        **{
            name: f"any_value({name}, true)"
            for detail in details
            for name in detail.facts
        },
        **{
            name: aggregate
            for section in sections
            for name, aggregate in section.day_totals.items()
        },
    )


def _build_date_spans(
    days: DataFrame, as_of: date, lifetime: Mapping[str, str]
) -> DataFrame:
    """Return posting days up to `horizon`, with `until` set to the day before the next posting, capped at `horizon`."""
    closed_on = _POSTING_DAY_WINDOW.overall("max(closed_on)")
    horizon = f"coalesce({closed_on}, {literal(as_of)})"
    return with_columns(
        days,
        is_closed=f"{closed_on} IS NOT NULL",
        horizon=horizon,
        until=f"least({_POSTING_DAY_WINDOW.following('entry_date')} - 1, {horizon})",
        **{
            name: _POSTING_DAY_WINDOW.overall(aggregate)
            for name, aggregate in lifetime.items()
        },
    ).filter("entry_date <= horizon")


def _split_spans_by_month(
    spans: DataFrame, daily_columns: Sequence[str], tallies: Mapping[str, Tally]
) -> DataFrame:
    """Split spans at month boundaries. Only a span's first interval keeps the values from its posting day."""
    has_legs = "obs_start <= entry_date"
    return project(
        explode_months(spans, "entry_date", "until"),
        *(
            name
            for name in spans.columns
            if name not in (*daily_columns, "entry_date", "until")
        ),
        "obs_start",
        obs_end="least(last_day(obs_start), horizon)",
        obs_date="greatest(entry_date, obs_start)",
        last_day="least(until, last_day(obs_start))",
        **{
            name: (
                tallies[name].only_if(has_legs, name)
                if name in tallies
                else f"IF({has_legs}, {name}, NULL)"
            )
            for name in daily_columns
        },
    )


def _apply_steps(
    df: DataFrame, steps: Sequence[Step], set_aside: Sequence[str]
) -> DataFrame:
    """Apply the steps in order.

    Each window copies rows field by field, so on wide tables the unused `set_aside` columns are packed into one struct.
    """
    should_pack = len(steps) > 1 and len(set_aside) >= _MIN_COLUMNS_TO_PACK
    if should_pack:
        df = with_columns(df, packed=f"array(struct({', '.join(set_aside)}))").drop(
            *set_aside
        )
    for step in steps:
        df = step(df)
    return df.selectExpr("* EXCEPT (packed)", "inline(packed)") if should_pack else df


def _resolve_dependencies(sections: Iterable[Section]) -> list[Section]:
    """Return the sections and their transitive dependencies, deduplicated and in topological order."""
    ordered: dict[Section, None] = {}
    for section in sections:
        ordered |= dict.fromkeys([*_resolve_dependencies(section.needs), section])
    return list(ordered)
