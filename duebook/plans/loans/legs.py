"""Normalised ledger legs for the loan jobs, with helpers for filtering and aggregating them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.functions.numbers import to_cents
from duebook.functions.text import (
    collate_label,
    matches_label,
    is_in,
    label,
    normalize_labels,
)
from duebook.operators.aggregates import Tally
from duebook.operators.frames import with_columns, project

# Placeholder `sublan_id` for account-level postings, which belong to no single loan.
ACCOUNT_PLACEHOLDER = "LAN"

PRINCIPAL_ACCOUNT = "Loan Account Principal"
DIRECT_DEBIT = "NACH Update"

# SQL type of a single leg's amount.
LEG_AMOUNT_TYPE = "DECIMAL(12,2)"

_LABEL_COLUMNS = ("txn_set", "entry_set", "account", "head", "subgroup", "reason")
_PASSTHROUGH_COLUMNS = (
    "id",
    "lan_id",
    "sublan_id",
    "entry_date",
    "entry_timestamp",
    "due_date",
    "txn_set_id",
    "entry_set_id",
    "success_ref",
    "current_meta",
)

# Ledger columns required by `prepare_loan_legs`.
LEG_COLUMNS = (*_PASSTHROUGH_COLUMNS, *_LABEL_COLUMNS, "debit", "credit")


@dataclass(frozen=True)
class DuesRules:
    """Configures which accounts count towards a loan's dues, and whether waivers reduce its penalties."""

    accounts: tuple[str, ...]
    waivers: bool


NARROW_DUES = DuesRules(
    accounts=(
        "Loan Account Dues",
        "Loan Account Instalment Dues",
        "Loan Account Future Dues",
    ),
    waivers=False,
)
STANDARD_DUES = DuesRules(
    accounts=(
        *NARROW_DUES.accounts,
        "Loan Account Monthly Instalment",
        "Loan Account Prepayment",
    ),
    waivers=True,
)


def is_loan(key_column: str) -> str:
    """Return a SQL predicate that excludes the account-level placeholder key."""
    return f"NOT {matches_label(key_column, ACCOUNT_PLACEHOLDER)}"


def prepare_loan_legs(
    entries: DataFrame, rules: DuesRules = STANDARD_DUES
) -> DataFrame:
    """Return the legs of all loans, with labels normalised for comparison and amounts in cents.

    Each label's raw value is kept in `stored_<label>`. Spark prunes the columns a job does not use.
    """
    legs = project(
        entries.filter(is_loan("sublan_id")),
        *_PASSTHROUGH_COLUMNS,
        **{f"stored_{name}": name for name in _LABEL_COLUMNS},
        # Nearly every predicate tests `account`; the other labels are mostly evaluated only after it matches.
        **{
            name: label(name) if name == "account" else collate_label(name)
            for name in _LABEL_COLUMNS
        },
        debit=to_cents("debit"),
        credit=to_cents("credit"),
    )
    waiver_condition = (
        match_labels(account="Penalty Waiver", entry_set="Receipt")
        if rules.waivers
        else "false"
    )
    return with_columns(
        legs, is_dues=match_labels(account=rules.accounts), is_waiver=waiver_condition
    )


def match_labels(**labels: str | Sequence[str]) -> str:
    """Return a SQL predicate on prepared legs that each column matches one of its labels, tested in argument order."""
    allowed_labels = {
        column: [value] if isinstance(value, str) else value
        for column, value in labels.items()
    }
    return (
        "("
        + " AND ".join(
            is_in(column, normalize_labels(*allowed_labels[column]))
            for column in allowed_labels
        )
        + ")"
    )


def net_debit(**labels: str | Sequence[str]) -> Tally:
    """Return an aggregate that sums debits minus credits over the matching legs."""
    return Tally("sum", "debit - credit", match_labels(**labels))


def net_credit(**labels: str | Sequence[str]) -> Tally:
    """Return an aggregate that sums credits minus debits over the matching legs."""
    return Tally("sum", "credit - debit", match_labels(**labels))


def first_date(**labels: str | Sequence[str]) -> Tally:
    """Return an aggregate for the earliest entry date of the matching legs."""
    return Tally("min", "entry_date", match_labels(**labels))


def first_posted(*fields: str, **labels: str | Sequence[str]) -> Tally:
    """Return an aggregate for a struct of `fields` from the matching leg with the lowest id."""
    return Tally("min", f"struct(id, {', '.join(fields)})", match_labels(**labels))


def last_posted(*fields: str, **labels: str | Sequence[str]) -> Tally:
    """Return an aggregate for a struct of `fields` from the highest-id matching leg, which may not be the latest dated."""
    return Tally("max", f"struct(id, {', '.join(fields)})", match_labels(**labels))


def has_leg(**labels: str | Sequence[str]) -> Tally:
    """Return an aggregate that is true if any leg matches, and null otherwise."""
    return Tally("max", "true", match_labels(**labels))


PRINCIPAL_CHANGE = net_debit(account=PRINCIPAL_ACCOUNT)
DUES_CHANGE = Tally("sum", "debit - credit", "is_dues")
BANK_RECEIPTS = Tally("sum", "debit", match_labels(head="Bank"))
DISBURSED = net_credit(account="Loan Disbursed")
LAST_STATUS = last_posted("stored_account", head="Loan Status")
