"""FIFO allocation of receipts to instalments, in posting order.

A single credit line can have any number of legs, so all running totals here use the sliced
windows of `duebook.operators.running`. Reversals are not netted.
"""

from pyspark.sql import DataFrame

from duebook.functions.numbers import MONEY_TYPE, from_cents, sum_money
from duebook.functions.text import first_match
from duebook.operators.aggregates import Tally
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import lookup
from duebook.operators.running import with_running_aggregates
from duebook.plans.loans.legs import (
    LEG_AMOUNT_TYPE,
    is_loan,
    match_labels,
    prepare_loan_legs,
)
from duebook.sources.scratch import materialise

_IS_INSTALMENT = match_labels(
    txn_set="Monthly Instalment",
    entry_set="Instalment",
    account="Loan Account Monthly Instalment",
)
_IS_RECEIPT = match_labels(entry_set="Receipt", account="Loan Account Instalment Dues")
_LEG_KIND_CONDITIONS = {
    "instalment": f"{_IS_INSTALMENT} AND debit > 0",
    "receipt": f"{_IS_RECEIPT} AND credit > 0",
    "excess": f"{match_labels(entry_set='Excess Receipt')} AND debit > 0",
}


def get_repayment_legs(entries: DataFrame) -> DataFrame:
    """Materialise the instalment, receipt and excess legs, labelled by `kind`, in a single ledger scan."""
    legs = with_columns(
        prepare_loan_legs(entries), kind=first_match(_LEG_KIND_CONDITIONS)
    ).filter("kind IS NOT NULL")
    amount_expr = "IF(kind = 'receipt', credit, debit)"
    return materialise(
        project(
            legs,
            "id",
            "sublan_id",
            "entry_date",
            "due_date",
            "kind",
            amount=amount_expr,
        )
    )


def _compute_running_totals(
    legs: DataFrame, kind: str, amount_column: str, *extra_columns: str
) -> DataFrame:
    totals = with_running_aggregates(
        legs.filter(f"kind = '{kind}'"),
        "sublan_id",
        ["id"],
        {"total": Tally("sum", "amount")},
    )
    amount_exprs = {
        amount_column: from_cents("amount", LEG_AMOUNT_TYPE),
        "running_total": from_cents("total"),
    }
    return project(
        totals, "id", "sublan_id", "entry_date", *extra_columns, **amount_exprs
    )


def compute_instalment_totals(legs: DataFrame) -> DataFrame:
    """Return each instalment with the loan's `running_total` of instalments."""
    return _compute_running_totals(legs, "instalment", "debit", "due_date")


def compute_receipt_totals(legs: DataFrame) -> DataFrame:
    """Return each receipt with the loan's `running_total` of receipts."""
    return _compute_running_totals(legs, "receipt", "credit")


def get_excess_receipts(legs: DataFrame) -> DataFrame:
    """Return the amounts received in excess of what was due."""
    return project(
        legs.filter("kind = 'excess'"),
        "id",
        "sublan_id",
        "entry_date",
        debit=from_cents("amount", LEG_AMOUNT_TYPE),
    )


def _sum_receipts_by_loan(legs: DataFrame) -> DataFrame:
    return summarise(
        legs.filter("kind = 'receipt'"),
        ["sublan_id"],
        received=from_cents("sum(amount)"),
    )


def _with_shortfall(instalments: DataFrame, legs: DataFrame) -> DataFrame:
    with_receipts = lookup(
        instalments, _sum_receipts_by_loan(legs), ["sublan_id"], salted=True
    )
    return with_columns(
        with_receipts, shortfall="running_total - coalesce(received, 0)"
    )


def find_unpaid_instalments(instalments: DataFrame, legs: DataFrame) -> DataFrame:
    """Return the rows of `compute_instalment_totals` that the loan's receipts don't fully cover.

    Only a loan's first unpaid instalment can be partially paid.
    """
    unpaid = _with_shortfall(instalments, legs).filter("shortfall > 0")
    return project(
        unpaid,
        *instalments.columns,
        left_amount=f"CAST(least(debit, shortfall) AS {MONEY_TYPE})",
    )


def summarise_repayments(entries: DataFrame, legs: DataFrame) -> DataFrame:
    """Total the receipts, fully paid instalments and unpaid instalments of every loan in the ledger."""
    instalment_summary = summarise(
        _with_shortfall(compute_instalment_totals(legs), legs),
        ["sublan_id"],
        adjusted=sum_money("IF(shortfall <= 0, debit, 0)"),
        unpaid="count_if(shortfall > 0)",
        unpaid_debit=sum_money("IF(shortfall > 0, debit, 0)"),
    )
    loans = entries.select("sublan_id").distinct().filter(is_loan("sublan_id"))
    return project(
        loans.join(_sum_receipts_by_loan(legs), "sublan_id", "left").join(
            instalment_summary, "sublan_id", "left"
        ),
        "sublan_id",
        total_receipt="coalesce(received, 0)",
        total_adjusted="coalesce(adjusted, 0)",
        total_diff=f"CAST(coalesce(received, 0) - coalesce(adjusted, 0) AS {MONEY_TYPE})",
        open_instalments="coalesce(unpaid, 0)",
        gross_left="coalesce(unpaid_debit, 0)",
    )


def settle_instalments(legs: DataFrame) -> DataFrame:
    """Match each instalment to the first receipt whose running total is at least the instalment's.

    Instalments and receipts are ordered together by descending running total, with receipts first on
    ties. The preceding receipt with the lowest id is then the one that settles each instalment.
    """
    totals = with_running_aggregates(
        legs.filter("kind <> 'excess'"),
        "sublan_id",
        ["id"],
        {
            kind: Tally("sum", "amount", f"kind = '{kind}'")
            for kind in ("instalment", "receipt")
        },
    )
    with_sort_keys = project(
        totals,
        "id",
        "sublan_id",
        "entry_date",
        "amount",
        depth="-IF(kind = 'receipt', receipt, instalment)",
        is_instalment="kind = 'instalment'",
    )
    first_receipt_agg = {
        "receipt": Tally("min", "struct(id, entry_date)", "NOT is_instalment")
    }
    return project(
        with_running_aggregates(
            materialise(with_sort_keys),
            "sublan_id",
            ["depth", "is_instalment"],
            first_receipt_agg,
        ).filter("is_instalment"),
        "id",
        "sublan_id",
        "entry_date",
        debit=from_cents("amount", LEG_AMOUNT_TYPE),
        receipt_id="receipt.id",
        settled_date="receipt.entry_date",
        days_late="datediff(receipt.entry_date, entry_date)",
    )
