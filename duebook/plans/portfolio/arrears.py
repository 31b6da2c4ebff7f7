"""Portfolio delinquency reports: bucket distribution, roll rates, projections, vintage curves and spells."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.functions.dates import month_key, epoch_month
from duebook.functions.numbers import from_cents, safe_divide
from duebook.functions.text import literal
from duebook.operators.aggregates import Tally
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.series import SeriesWindow, month_totals
from duebook.plans.loans.delinquency import (
    DPD_BUCKETS,
    DELINQUENCY,
    GRACE,
    GRACE_ADJUSTED_AMOUNTS,
)
from duebook.plans.loans.dues import LAST_DAY_OFFSET, OVERDUE, closing_value_at_offset
from duebook.plans.loans.legs import first_date
from duebook.plans.loans.timeline import (
    DAY_WINDOW,
    MONTH_WINDOW,
    Section,
    build_loan_month_facts,
    build_loan_intervals,
)

CLOSED = "Closed"

# Days-past-due thresholds above which a loan counts towards a vintage curve.
VINTAGE_THRESHOLDS = (30, 90)


def build_bucketed_months(entries: DataFrame, as_of: date) -> DataFrame:
    """Return one row per loan and month with its delinquency bucket, and principal and overdue amounts in cents."""
    months = build_loan_month_facts(entries, as_of, [DELINQUENCY])
    return project(
        months, "sublan_id", "obs_start", *GRACE_ADJUSTED_AMOUNTS, **DELINQUENCY.columns
    )


def compute_delinquency_mix(months: DataFrame) -> DataFrame:
    """Aggregate loan counts, principal and overdue amounts by month, delinquency bucket and movement.

    Expects the output of `build_bucketed_months`.
    """
    return summarise(
        months,
        [f"{month_key('obs_start')} AS obs_month", "dpd", "dpd_movement"],
        loans="count(*)",
        principal=from_cents("sum(closing_principal)"),
        overdue=from_cents("sum(closing_instalment)"),
        overdue_principal=from_cents("sum(closing_instalment_principal)"),
        overdue_interest=from_cents("sum(closing_instalment_interest)"),
    )


def compute_roll_rates(months: DataFrame) -> DataFrame:
    """Compute monthly transitions between delinquency buckets, by loan count and prior-month principal.

    Expects the output of `build_bucketed_months`.
    """
    months = with_columns(months, rolled=MONTH_WINDOW.previous("closing_principal"))
    transitions = summarise(
        months.filter("previous_dpd <> ''"),
        ["obs_start", "previous_dpd", "dpd"],
        loans="count(*)",
        rolled="sum(rolled)",
    )
    from_bucket_window = SeriesWindow(["obs_start", "previous_dpd"], "dpd")
    return project(
        transitions,
        f"{month_key('obs_start')} AS obs_month",
        "previous_dpd",
        "dpd",
        "loans",
        principal=from_cents("rolled"),
        loan_share=safe_divide("loans", from_bucket_window.overall("sum(loans)")),
        principal_share=safe_divide(
            "rolled", from_bucket_window.overall("sum(rolled)")
        ),
    )


def project_delinquency_mix(
    entries: DataFrame, as_of: date, months_ahead: int
) -> DataFrame:
    """Forecast the number of currently open loans in each state, using a Markov chain of historical transitions.

    Spark counts the transitions between the 13 states. Only those counts, at most 169, are collected to the driver.
    """
    states = [*DPD_BUCKETS, CLOSED]
    closed_index = states.index(CLOSED)
    current_month = literal(as_of.replace(day=1))
    transitions = summarise(
        build_loan_month_facts(entries, as_of, [DELINQUENCY]).filter(
            f"obs_start <= {current_month}"
        ),
        [
            "previous_bucket",
            f"IF(is_closed AND obs_end = horizon, {closed_index}, bucket) AS state",
        ],
        loans="count(*)",
        current=f"count_if(obs_start = {current_month})",
    )

    transition_counts = np.zeros((len(states), len(states)))
    current_mix = np.zeros(len(states))
    for row in transitions.collect():
        current_mix[row.state] += row.current
        if row.previous_bucket is not None:
            transition_counts[row.previous_bucket, row.state] = row.loans
    current_mix[closed_index] = 0
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    steps = np.arange(months_ahead + 1, dtype=np.int32)
    projection = {
        "months_ahead": steps.repeat(len(states)),
        "state": states * len(steps),
        "expected_loans": np.concatenate(
            [
                current_mix @ np.linalg.matrix_power(transition_matrix, step)
                for step in steps
            ]
        ),
    }
    return entries.sparkSession.createDataFrame(pa.table(projection))


def compute_vintage_curves(entries: DataFrame, as_of: date) -> DataFrame:
    """Count the loans that have ever exceeded each DPD threshold, by first-disbursal month and months on book."""
    disbursal = Section(tallies={"disbursed_on": first_date(account="Loan Disbursed")})
    loans = summarise(
        build_loan_month_facts(entries, as_of, [GRACE, disbursal]),
        ["sublan_id"],
        disbursed_on="min(disbursed_on)",
        **{
            f"past_{days}": f"min(IF(dpd_days > {days}, obs_start, NULL))"
            for days in VINTAGE_THRESHOLDS
        },
    ).filter(f"disbursed_on <= {literal(as_of)}")

    # Count each loan once per metric: at disbursal for cohort size, and at the first breach for each threshold.
    event_months = {"loans": "cohort"} | {
        f"ever_{days}": f"IF(past_{days} < cohort, cohort, past_{days})"
        for days in VINTAGE_THRESHOLDS
    }
    stack_args = ", ".join(
        f"'{metric}', {month}" for metric, month in event_months.items()
    )
    metric_events = with_columns(loans, cohort="trunc(disbursed_on, 'MM')").selectExpr(
        "cohort",
        f"stack({len(event_months)}, {stack_args}) AS (counted_in, entered_in)",
    )
    tallies = {
        metric: Tally("sum", "1", f"counted_in = '{metric}'") for metric in event_months
    }
    cohort_window = SeriesWindow(["cohort"], "obs_start")
    curves = project(
        month_totals(
            metric_events, cohort_window.keys, "entered_in", literal(as_of), tallies
        ),
        cohort_month=month_key("cohort"),
        months_on_book=f"{epoch_month('obs_start')} - {epoch_month('cohort')}",
        **{metric: cohort_window.total(metric) for metric in event_months},
    )
    return with_columns(
        curves,
        **{
            f"rate_{days}": safe_divide(f"ever_{days}", "loans")
            for days in VINTAGE_THRESHOLDS
        },
    )


def _number_spells(stretches: DataFrame) -> DataFrame:
    with_start_flag = with_columns(
        stretches,
        starts_spell=f"closing_instalment > 0 AND {DAY_WINDOW.previous('closing_instalment', '0')} = 0",
    )
    return with_columns(
        with_start_flag, spell_no=f"int({DAY_WINDOW.total('int(starts_spell)')})"
    )


def find_delinquency_spells(entries: DataFrame, as_of: date) -> DataFrame:
    """Return one row per loan and delinquency spell (a run of consecutive days with overdue instalments)."""
    # Number the spells before the overdue split, while the intervals are still sorted by date.
    spell_numbering = Section(needs=OVERDUE.needs, day_step=_number_spells)
    return summarise(
        build_loan_intervals(entries, as_of, [spell_numbering, OVERDUE]).filter(
            "closing_instalment > 0"
        ),
        ["sublan_id", "spell_no"],
        start_date="min(obs_date)",
        end_date="max(last_day)",
        spell_days="datediff(max(last_day), min(obs_date)) + 1",
        peak_overdue=from_cents("max(closing_instalment)"),
        peak_dpd_days=f"max({closing_value_at_offset('dpd_days', LAST_DAY_OFFSET)})",
        cured="max(last_day) < max(horizon)",
    )
