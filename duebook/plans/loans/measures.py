"""Monthly ledger aggregates: balances, charges, income and instalments."""

from pyspark.sql import DataFrame

from duebook.functions.numbers import from_cents, columns_from_cents
from duebook.operators.aggregates import Tally
from duebook.operators.frames import with_columns
from duebook.plans.loans.legs import (
    BANK_RECEIPTS,
    DISBURSED,
    PRINCIPAL_ACCOUNT,
    PRINCIPAL_CHANGE,
    net_credit,
    net_debit,
)
from duebook.plans.loans.timeline import MONTH_WINDOW, Section

# Entry sets that bill or reverse an instalment.
INSTALMENT_SETS = (
    "Monthly Instalment",
    "Instalment",
    "Advance EMI",
    "Advance Instalments",
    "Advance Credit",
)

# One interest account per instalment calculation method.
MONTHLY_INTEREST_ACCOUNTS = (
    "Monthly Interest(EMI)",
    "Monthly Interest(Interest Only)",
    "Monthly Interest(Flat)",
    "Monthly Interest(ADB)",
)

# The lender's share of insurance fees.
INSURANCE_COMMISSION_RATE = "0.15"


def _cumulative_amount(cents_expr: str) -> str:
    return from_cents(MONTH_WINDOW.total(cents_expr))


def _fee_with_tax(fee_name: str) -> Tally:
    return net_debit(
        account=f"Loan Account {fee_name}", entry_set=(fee_name, f"GST {fee_name}")
    )


BALANCES = Section(
    tallies={
        "sanctioned": net_debit(account="Loan Sanction"),
        "disbursed": DISBURSED,
        "line_change": net_credit(account="Loan Line"),
        "pending_change": net_credit(
            account="Loan Account Pending Disbursement", head="Loan Account"
        ),
        "received": BANK_RECEIPTS,
        "excess_change": net_credit(account="Loan Account Excess", head="Loan Account"),
        "principal_change": PRINCIPAL_CHANGE,
    },
    columns={
        "loan_amount": _cumulative_amount("sanctioned"),
        "loan_line_utilized": from_cents("disbursed"),
        "cum_loan_line_utilized": _cumulative_amount("disbursed"),
        "loan_line_available": _cumulative_amount("line_change"),
        "pending_disbursal": _cumulative_amount("pending_change"),
        "bank_receipts": from_cents("received"),
        "cum_bank_receipts": _cumulative_amount("received"),
        "cum_excess_amount": _cumulative_amount("excess_change"),
        "opening_principal": from_cents(
            f"{MONTH_WINDOW.total('principal_change')} - principal_change"
        ),
    },
)

CHARGE_TALLIES = {
    "processing_fees": _fee_with_tax("Processing Fees"),
    "foreclosure_fees": _fee_with_tax("Foreclosure Fees"),
    "late_payment_fees": _fee_with_tax("Late Payment Fees"),
    "bpi": net_credit(account="Broken Period Interest"),
    "other_interest": net_credit(account="Days Interest"),
    "penalty_interest": net_credit(account="Penalty Interest"),
    "insurance_fees": net_credit(head="Insurance Dealer"),
}

_PENALTIES = "penalty_interest + late_payment_fees"

CHARGES = Section(
    tallies=CHARGE_TALLIES,
    columns={
        "processing_fees": from_cents("processing_fees"),
        **{f"cum_{charge}": _cumulative_amount(charge) for charge in CHARGE_TALLIES},
        "cum_penalty_dues": _cumulative_amount(_PENALTIES),
        # Month-over-month change, so it is 0 in the loan's first month.
        "penalty_dues": from_cents(
            f"IF({MONTH_WINDOW.previous('obs_start')} IS NULL, 0, {_PENALTIES})"
        ),
    },
)

INTEREST_INCOME = {
    "interest_income_dealer": net_credit(
        account="Dealer Interest", head="Interest Income"
    ),
    "interest_income_bpi": net_credit(
        account="Broken Period Interest", head="Interest Income"
    ),
    "interest_income_days": net_credit(account="Days Interest", head="Interest Income"),
    "interest_income_monthly_interest": net_credit(
        account=MONTHLY_INTEREST_ACCOUNTS, head="Interest Income"
    ),
}
FEE_INCOME = {
    "fees_income_pf": net_credit(account="Processing Fees", head="Fee Income"),
    "fees_income_foreclosure": net_credit(
        account="Foreclosure Fees", head="Fee Income"
    ),
}

INCOME = Section(
    tallies=INTEREST_INCOME | FEE_INCOME,
    columns=columns_from_cents(*INTEREST_INCOME, *FEE_INCOME),
)

INSURANCE_INCOME = Section(
    tallies={"insurance_sold": net_credit(account="Insurance Fees", head="Fee Income")},
    columns={
        "fees_income_insurance": from_cents(
            f"{MONTH_WINDOW.total('insurance_sold')} * {INSURANCE_COMMISSION_RATE}"
        )
    },
)

BILLING_TALLIES = {
    "billed": net_debit(
        account="Loan Account Monthly Instalment", entry_set=INSTALMENT_SETS
    ),
    "billed_interest": net_credit(entry_set=INSTALMENT_SETS, head="Interest Income"),
    "billed_principal": net_credit(
        account=PRINCIPAL_ACCOUNT, entry_set=INSTALMENT_SETS
    ),
}


def _split_instalments(months: DataFrame) -> DataFrame:
    """Add instalment interest and principal, set to 0 if nothing was billed, as can happen in a payment holiday."""
    return with_columns(
        months,
        instalment_interest="IF(billed = 0, 0, billed_interest)",
        instalment_principal="IF(billed = 0, 0, billed_principal)",
    )


INSTALMENTS = Section(
    tallies=BILLING_TALLIES,
    month_step=_split_instalments,
    columns={
        "instalment": from_cents("billed"),
        "instalment_interest": from_cents("instalment_interest"),
        "instalment_principal": from_cents("instalment_principal"),
        "previous_instalment": from_cents(MONTH_WINDOW.previous("billed")),
        "cum_instalment": _cumulative_amount("billed"),
        "cum_instalment_interest": _cumulative_amount("instalment_interest"),
        "cum_instalment_principal": _cumulative_amount("instalment_principal"),
    },
)
