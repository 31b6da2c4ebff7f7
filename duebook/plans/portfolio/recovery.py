"""Collections reports: collection efficiency, customer exposure and top overdue loans."""

from datetime import date

from pyspark.sql import DataFrame

from duebook.functions.dates import month_key
from duebook.functions.numbers import from_cents, safe_divide
from duebook.functions.text import group_label, is_blank
from duebook.operators.aggregates import top_k_per_key
from duebook.operators.frames import with_columns, project, summarise
from duebook.plans.loans.debits import BOUNCE_LEGS
from duebook.plans.loans.delinquency import MONTH_END, value_on_last_day
from duebook.plans.loans.dues import WATERFALL
from duebook.plans.loans.history import MILESTONES
from duebook.plans.loans.legs import net_credit
from duebook.plans.loans.measures import BALANCES
from duebook.plans.loans.terms import extract_base_terms, with_customer
from duebook.plans.loans.timeline import MONTH_WINDOW, Section, build_loan_month_facts

LOANS_PER_CITY = 10

_COLLECTION = Section(
    needs=[WATERFALL],
    tallies={
        "collected": net_credit(
            entry_set="Receipt", account="Loan Account Instalment Dues"
        ),
        "bounce_legs": BOUNCE_LEGS,
    },
    month_totals={"overdue": value_on_last_day("closing_instalment")},
)


def compute_collection_efficiency(entries: DataFrame, as_of: date) -> DataFrame:
    """Compute opening overdue, billed and collected amounts and collection efficiency for each month."""
    months = with_columns(
        build_loan_month_facts(entries, as_of, [_COLLECTION]),
        opening=MONTH_WINDOW.previous("overdue", "0"),
    )
    return summarise(
        months,
        [f"{month_key('obs_start')} AS obs_month"],
        loans_billed="count_if(billed > 0)",
        loans_bounced="count_if(bounce_legs > 0)",
        opening_overdue=from_cents("sum(opening)"),
        billed=from_cents("sum(billed)"),
        collected=from_cents("sum(collected)"),
        efficiency=safe_divide(
            "sum(collected)", "greatest(sum(opening) + sum(billed), 0)"
        ),
    )


def compute_loan_positions(
    entries: DataFrame, sublan: DataFrame, lapp_meta: DataFrame, as_of: date
) -> DataFrame:
    """Return each loan's position at its horizon, in cents, with its customer and city.

    No grace period applies because no days after the horizon are observed.
    """
    closing_columns = (
        "closing_principal",
        "closing_all_dues",
        "closing_instalment",
        "dpd_days",
    )
    positions = summarise(
        build_loan_month_facts(entries, as_of, [BALANCES, MILESTONES, MONTH_END]),
        ["sublan_id"],
        is_open="NOT max(is_closed)",
        sanctioned="sum(sanctioned)",
        last_bank_receipt_date="max(received_on)",
        **{name: f"max_by(eom_{name}, obs_start)" for name in closing_columns},
    )
    loan_customers = with_customer(
        extract_base_terms(sublan), sublan, lapp_meta
    ).select("sublan_id", "customer_id", "loan_city_label")
    return positions.join(loan_customers, "sublan_id", "left")


def compute_customer_exposure(positions: DataFrame) -> DataFrame:
    """Compute each customer's total exposure and worst delinquency across their open loans.

    Expects the output of `compute_loan_positions`.
    """
    worst_open_loan = "min(IF(is_open, struct(-dpd_days AS rank, sublan_id), NULL))"
    return summarise(
        positions.filter(f"NOT {is_blank('customer_id')}"),
        ["customer_id"],
        loans="count(*)",
        open_loans="count_if(is_open)",
        sanctioned=from_cents("sum(IF(is_open, sanctioned, 0))"),
        principal=from_cents("sum(IF(is_open, closing_principal, 0))"),
        dues=from_cents("sum(IF(is_open, closing_all_dues, 0))"),
        worst_dpd_days=f"-{worst_open_loan}.rank",
        worst_loan=f"{worst_open_loan}.sublan_id",
    )


def get_top_overdue_loans(
    positions: DataFrame, per_city: int = LOANS_PER_CITY
) -> DataFrame:
    """Return the top `per_city` open, past-due loans in each city, ranked by overdue instalment amount.

    Expects the output of `compute_loan_positions`.
    """
    overdue_loans = project(
        positions.filter("is_open AND dpd_days > 0"),
        "sublan_id",
        "dpd_days",
        "last_bank_receipt_date",
        city=group_label("loan_city_label"),
        overdue=from_cents("closing_instalment"),
    )
    ranked = top_k_per_key(
        overdue_loans, ["city"], "overdue DESC, dpd_days DESC, sublan_id", per_city
    )
    return ranked.select(
        "city", "place", "sublan_id", "overdue", "dpd_days", "last_bank_receipt_date"
    )
