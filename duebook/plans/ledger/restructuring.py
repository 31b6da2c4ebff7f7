"""Identify restructuring candidates and compute the amounts they owe."""

from datetime import date

from pyspark.sql import DataFrame

from duebook.functions.numbers import from_cents, columns_from_cents, sum_money
from duebook.operators.aggregates import aggregate_by_key
from duebook.operators.frames import project, summarise
from duebook.plans.loans.delinquency import MONTH_END
from duebook.plans.loans.legs import (
    PRINCIPAL_CHANGE,
    prepare_loan_legs,
    net_credit,
    net_debit,
)
from duebook.plans.loans.timeline import build_loan_month_facts

# Open loans more than this many days past due are restructuring candidates.
DPD_THRESHOLD = 90

_BALANCE_MEASURES = {
    "principal": PRINCIPAL_CHANGE,
    "instalment_dues": net_debit(account="Loan Account Instalment Dues"),
    "dues": net_debit(account="Loan Account Dues"),
    "excess": net_credit(account="Loan Account Excess"),
}


def compute_current_arrears(entries: DataFrame, as_of: date) -> DataFrame:
    """Return each loan's `is_closed` flag and its `dpd_days` on its last observed day, with no grace period."""
    latest_months = build_loan_month_facts(entries, as_of, [MONTH_END]).filter(
        "obs_end = horizon"
    )
    return project(latest_months, "sublan_id", "is_closed", dpd_days="eom_dpd_days")


def compute_amounts_owed(
    entries: DataFrame, arrears: DataFrame, summary: DataFrame, unpaid: DataFrame
) -> DataFrame:
    """Return the final balances of each loan in `entries`, with its receipt and `unpaid` instalment totals."""
    unpaid_totals = summarise(
        unpaid,
        ["sublan_id"],
        left_amount=sum_money("left_amount"),
        oldest_due_date="min(due_date)",
    )
    loans = aggregate_by_key(
        prepare_loan_legs(entries), ["sublan_id"], _BALANCE_MEASURES
    )
    for loan_facts in (arrears, summary, unpaid_totals):
        loans = loans.join(loan_facts, "sublan_id", "left")
    return project(
        loans,
        "sublan_id",
        "dpd_days",
        **columns_from_cents(*_BALANCE_MEASURES),
        net_owed=from_cents("principal + instalment_dues + dues - excess"),
        total_receipt="total_receipt",
        open_instalments="open_instalments",
        left_amount="coalesce(left_amount, 0)",
        oldest_due_date="oldest_due_date",
    )
