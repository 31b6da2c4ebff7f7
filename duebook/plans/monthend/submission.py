"""Build the monthly credit bureau submission."""

from pyspark.sql import DataFrame

from duebook.functions.numbers import MONEY_TYPE
from duebook.functions.phones import is_mobile
from duebook.functions.text import first_match, is_blank
from duebook.operators.frames import project, summarise
from duebook.operators.joins import lookup
from duebook.plans.loans.delinquency import ASSET_QUALITY
from duebook.plans.monthend.reports import OVERDUE_AMOUNT

_BORROWER_COLUMNS = ("full_name", "pan_card", "mobile_number")

# Reasons the bureau would reject a record, in evaluation order.
_VALIDATION_CHECKS = {
    "no_name": is_blank("full_name"),
    "no_identifier": f"{is_blank('pan_card')} AND NOT {is_mobile('mobile_number')}",
    "no_account_type": is_blank("bureau_account_type"),
}


def build_bureau_records(
    monthly: DataFrame, latest: DataFrame, applicants: DataFrame
) -> DataFrame:
    """Return one record per disbursed loan with its borrower, balance and monthly payment history (newest first).

    The `problem` column holds the first failed validation check, or null if the record is valid.
    """
    quality_codes = f"collect_list(struct(obs_month, {ASSET_QUALITY.columns['loan_quality_days']} AS code))"
    histories = summarise(
        monthly,
        ["sublan_id"],
        payment_history=f"array_join(sort_array({quality_codes}, false).code, ',')",
    )
    loans = latest.filter("cum_loan_line_utilized > 0").join(histories, "sublan_id")
    return project(
        lookup(loans, applicants.select("lapp_id", *_BORROWER_COLUMNS), ["lapp_id"]),
        "sublan_id",
        *_BORROWER_COLUMNS,
        "bureau_account_type",
        "obs_end AS reported_date",
        "loan_amount",
        "closing_principal",
        f"CAST({OVERDUE_AMOUNT} AS {MONEY_TYPE}) AS overdue",
        "dpd_days",
        "last_bank_receipt_date",
        "loan_closed_date",
        "payment_history",
        problem=first_match(_VALIDATION_CHECKS),
    )
