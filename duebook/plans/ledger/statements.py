"""Human-readable ledger statements."""

from datetime import datetime

from pyspark.sql import DataFrame

from duebook.functions.dates import day_key
from duebook.functions.numbers import from_cents
from duebook.functions.text import literal
from duebook.operators.frames import project
from duebook.operators.scope import Scope
from duebook.operators.series import compute_cumulative_totals
from duebook.plans.loans.legs import is_loan, prepare_loan_legs, net_debit

_STATEMENT_COLUMNS = (
    "id",
    "sublan_id",
    "entry_date",
    "txn_set",
    "txn_set_id",
    "entry_set",
    "entry_set_id",
    "debit",
    "credit",
    "account",
    "subgroup",
    "head",
    "reason",
    "due_date",
    "txn_ref",
    "success_ref",
)

# Accounts that get a daily summary row, in display order, with the side on which the balance is shown.
_SUMMARY_ACCOUNTS = (
    ("Principal", "debit"),
    ("Instalment Dues", "debit"),
    ("Dues", "debit"),
    ("Excess", "credit"),
)

# The id prefix and placeholder values are chosen so that summary rows sort after real legs.
_SUMMARY_ID_PREFIX = "999999999"
_SUMMARY_PLACEHOLDERS = {
    "lan_id": "ZZZZ",
    "posted_by": "ZZZZ",
    "voucher_no": "ZZZZZ",
    "txn_set_id": "ZZZ00000000",
    "entry_set_id": "ZZZ00000000",
}


def list_legs(entries: DataFrame, scope: Scope) -> DataFrame:
    """Return the raw ledger legs of the loans in `scope`."""
    return scope.narrow(entries, "sublan_id").select(*_STATEMENT_COLUMNS)


def with_daily_balances(entries: DataFrame, now: datetime) -> DataFrame:
    """Return all loan legs, plus one balance row per loan, posting date and summary account."""
    measures = {
        f"balance_{index}": net_debit(account=f"Loan Account {name}")
        for index, (name, _) in enumerate(_SUMMARY_ACCOUNTS)
    }
    balances = compute_cumulative_totals(
        prepare_loan_legs(entries), ["sublan_id"], "entry_date", measures
    )

    side_templates = {"debit": "balance_{0}, 0L", "credit": "0L, -balance_{0}"}
    stack_args = ", ".join(
        f"{index}, '{name}', {side_templates[side].format(index)}"
        for index, (name, side) in enumerate(_SUMMARY_ACCOUNTS)
    )
    summaries = project(
        balances.selectExpr(
            "*",
            f"stack({len(_SUMMARY_ACCOUNTS)}, {stack_args}) AS (place, name, debit, credit)",
        ),
        "sublan_id",
        "entry_date",
        id=f"bigint(concat('{_SUMMARY_ID_PREFIX}', string(place), {day_key('entry_date')}))",
        entry_timestamp=literal(now),
        debit=from_cents("debit"),
        credit=from_cents("credit"),
        reason="concat('Total Outstanding ', name)",
        **dict.fromkeys(
            ("txn_set", "entry_set", "account", "head"), "concat(name, ' Summary')"
        ),
        **{
            column: literal(placeholder)
            for column, placeholder in _SUMMARY_PLACEHOLDERS.items()
        },
    )
    other_columns = [
        name for name in entries.columns if name not in ("sublan_id", "current_meta")
    ]
    legs = entries.filter(is_loan("sublan_id")).select("sublan_id", *other_columns)
    return legs.unionByName(summaries, allowMissingColumns=True)
