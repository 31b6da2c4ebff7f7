"""Point-in-time loan history at each month end: milestones, status, closure, schedule and payment holidays."""

from pyspark.sql import DataFrame

from duebook.functions.dates import day_key, month_key, year_first_date
from duebook.functions.numbers import leading_decimal, leading_integer, from_cents
from duebook.functions.text import first_match
from duebook.operators.aggregates import Tally
from duebook.operators.documents import with_json_fields
from duebook.operators.frames import with_columns, project, summarise
from duebook.plans.loans.legs import (
    LAST_STATUS,
    PRINCIPAL_ACCOUNT,
    first_date,
    first_posted,
    last_posted,
    match_labels,
)
from duebook.plans.loans.timeline import MONTH_WINDOW, Section


def _running_min(column: str) -> str:
    return f"({MONTH_WINDOW.to_date(f'min({column})')})"


def _running_max(column: str) -> str:
    return f"({MONTH_WINDOW.to_date(f'max({column})')})"


MILESTONES = Section(
    tallies={
        "sanctioned_on": first_date(account="Loan Sanction"),
        "disbursed_on": first_date(account="Loan Disbursed"),
        "received_on": Tally(
            "max", "entry_date", f"{match_labels(head='Bank')} AND debit > 0"
        ),
        "billed_on": first_date(txn_set="Monthly Instalment"),
    },
    columns={
        "sanction_date": day_key(_running_min("sanctioned_on")),
        "first_loan_line_utilization_date": day_key(_running_min("disbursed_on")),
        "last_bank_receipt_date": _running_max("received_on"),
        "instalment_start_date": _running_min("billed_on"),
        "first_instalment_month": month_key(_running_min("billed_on")),
    },
)

_CLOSURE_MODE = first_match(
    {
        "Principal Transfer": match_labels(account="Principal Transfer"),
        "Transfer within": match_labels(account="Transfer within Limit"),
    },
    otherwise="Bank",
)

STATUS = Section(
    tallies={
        "status_leg": LAST_STATUS,
        "closed_leg": first_posted("entry_date", account="Closed"),
        "repaid_leg": first_posted(
            "credit", entry_set="Close", account=PRINCIPAL_ACCOUNT
        ),
        "closing_leg": first_posted(f"{_CLOSURE_MODE} AS mode", entry_set="Close"),
    },
    lifetime={"final_status_leg": "max(status_leg)"},
    columns={
        "loan_status": f"{_running_max('status_leg')}.stored_account",
        "final_loan_status": "final_status_leg.stored_account",
        "loan_closed_date": f"{_running_min('closed_leg')}.entry_date",
        "closure_amount": from_cents(
            f"coalesce({_running_min('repaid_leg')}.credit, 0)"
        ),
        "closure_mode": f"{_running_min('closing_leg')}.mode",
    },
)

# Schedule column -> (JSON path, parser).
_SCHEDULE_FIELDS = {
    "loan_tenure": ("tenure", leading_integer),
    "interest_rate": ("interest_rate", leading_decimal),
    "instalment_end_date": ("end_date", year_first_date),
    "next_instalment_date": ("next_instalment_date", year_first_date),
    "next_instalment_due_date": ("next_instalment_due_date", year_first_date),
    "next_instalment_amount": ("next_instalment_amount", leading_decimal),
    "instalments_left": ("instalments_left", leading_integer),
    "instalments_total": ("instalments_total", leading_integer),
}


def _with_effective_schedule(months: DataFrame) -> DataFrame:
    """Parse only each month's latest schedule JSON, then carry forward the schedule with the highest id."""
    json_paths = {f"{path}_text": path for path, _ in _SCHEDULE_FIELDS.values()}
    extracted = with_json_fields(months, "schedule_leg.current_meta", json_paths)
    field_exprs = ", ".join(
        f"{parse(f'{path}_text')} AS {name}"
        for name, (path, parse) in _SCHEDULE_FIELDS.items()
    )
    schedule_expr = (
        f"IF(schedule_leg IS NULL, NULL, struct(schedule_leg.id, {field_exprs}))"
    )
    return project(extracted, *months.columns, schedule=_running_max(schedule_expr))


SCHEDULE = Section(
    tallies={"schedule_leg": last_posted("current_meta", account="Current Meta")},
    month_step=_with_effective_schedule,
    columns={name: f"schedule.{name}" for name in _SCHEDULE_FIELDS},
)


def _collect_holiday_dates(legs: DataFrame) -> DataFrame:
    """Collect each loan's distinct payment holiday dates, used to flag moratorium months.

    An end-of-month moratorium is booked on a different day from the instalment it defers, so its
    due date is used instead of its entry date.
    """
    interest_deferred = match_labels(subgroup="moratorium", head="Interest Income")
    instalment_deferred = match_labels(
        subgroup="eom_moratorium", txn_set="EOM Moratorium"
    )
    return summarise(
        legs.filter(
            f"stored_subgroup IS NOT NULL AND ({interest_deferred} OR {instalment_deferred})"
        ),
        ["sublan_id"],
        holiday_dates=f"collect_set(IF({interest_deferred}, entry_date, due_date))",
    )


def _flag_holiday_months(stretches: DataFrame) -> DataFrame:
    has_holiday = (
        "exists(holiday_dates, marked -> marked BETWEEN obs_start AND obs_end)"
    )
    return with_columns(stretches, moratorium_month=f"IF({has_holiday}, 1, 0)").drop(
        "holiday_dates"
    )


HOLIDAYS = Section(
    loan_table=_collect_holiday_dates,
    day_step=_flag_holiday_months,
    month_totals={"moratorium_month": "max(moratorium_month)"},
    columns={
        "moratorium_month": "moratorium_month",
        "moratorium": MONTH_WINDOW.overall("max(moratorium_month)"),
    },
)
