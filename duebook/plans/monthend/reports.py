"""Reports built from the published monthly and latest-month tables, without reprocessing the ledger."""

from pyspark.sql import DataFrame

from duebook.functions.numbers import to_cents, sum_money, safe_divide
from duebook.functions.text import group_label
from duebook.operators.frames import with_columns, project, summarise
from duebook.plans.loans.measures import FEE_INCOME, INTEREST_INCOME
from duebook.plans.loans.timeline import LoanTasks
from duebook.plans.portfolio import arrears, earnings, recovery

# Days-past-due thresholds above which principal counts as at risk.
AT_RISK_DAYS = (30, 90)

OVERDUE_AMOUNT = "(closing_instalment_principal + closing_instalment_interest)"
_IS_OPEN = "loan_closed_date IS NULL"


def compute_principal_at_risk(monthly: DataFrame) -> DataFrame:
    """Aggregate open, at-risk and moratorium principal by month, lending partner and funding pool."""

    def sum_open_principal(condition: str = "true") -> str:
        return sum_money(f"IF({_IS_OPEN} AND {condition}, closing_principal, 0)")

    pool_totals = summarise(
        monthly,
        [
            "obs_month",
            *(f"{group_label(name)} AS {name}" for name in ("nbfc", "hypothecation")),
        ],
        open_loans=f"count_if({_IS_OPEN})",
        closed_loans="count(loan_closed_date)",
        principal=sum_open_principal(),
        **{
            f"par_{days}": sum_open_principal(f"dpd_days > {days}")
            for days in AT_RISK_DAYS
        },
        moratorium_principal=sum_open_principal("moratorium_month = 1"),
        receipts=sum_money("bank_receipts"),
    )
    share_exprs = {
        f"par_{days}_share": safe_divide(f"par_{days}", "greatest(principal, 0)")
        for days in AT_RISK_DAYS
    }
    return with_columns(pool_totals, **share_exprs)


def build_reports(
    monthly: DataFrame, latest: DataFrame, tasks: LoanTasks | None = None
) -> dict[str, DataFrame]:
    """Return the reports keyed by table name.

    Roll rates sort all monthly rows by loan. If given, `tasks` sets the partition count for that sort.
    """
    amount_columns = (
        "closing_principal",
        "closing_instalment_principal",
        "closing_instalment_interest",
    )
    months = project(
        monthly,
        *(
            "sublan_id",
            "obs_start",
            "dpd",
            "previous_dpd",
            "dpd_movement",
            "nbfc",
            "loan_product",
        ),
        **{
            name: to_cents(name)
            for name in (*amount_columns, *INTEREST_INCOME, *FEE_INCOME)
        },
        closing_instalment=to_cents(OVERDUE_AMOUNT),
        opening=to_cents("opening_principal"),
        disbursed=to_cents("loan_line_utilized"),
    )
    positions = project(
        latest,
        *(
            "sublan_id",
            "customer_id",
            "loan_city_label",
            "dpd_days",
            "last_bank_receipt_date",
        ),
        **{name: to_cents(name) for name in ("closing_principal", "closing_all_dues")},
        closing_instalment=to_cents(OVERDUE_AMOUNT),
        sanctioned=to_cents("loan_amount"),
        is_open=_IS_OPEN,
    )
    return {
        "principal_at_risk": compute_principal_at_risk(monthly),
        "portfolio_delinquency": arrears.compute_delinquency_mix(months),
        "roll_rate_matrix": arrears.compute_roll_rates(
            tasks.deal(months) if tasks else months
        ),
        "income_by_product": earnings.compute_income_and_yield(months),
        "customer_exposure": recovery.compute_customer_exposure(positions),
        "top_overdue_loans": recovery.get_top_overdue_loans(positions),
    }
