"""Portfolio earnings reports by product, dealer and loan."""

import math
from datetime import date

from pyspark.sql import DataFrame

from duebook.functions.dates import month_key
from duebook.functions.numbers import from_cents, sum_money, safe_divide
from duebook.functions.text import group_label
from duebook.operators.aggregates import Tally, aggregate_by_key
from duebook.operators.frames import with_columns, project, summarise
from duebook.plans.loans.legs import has_leg, match_labels, prepare_loan_legs
from duebook.plans.loans.measures import BALANCES, FEE_INCOME, INCOME, INTEREST_INCOME
from duebook.plans.loans.terms import extract_base_terms
from duebook.plans.loans.timeline import MONTH_WINDOW, build_loan_month_facts

# Upper bound of the yield factor search. The lower bound is its reciprocal.
MAX_YIELD_FACTOR = 100

# Enough iterations for the yield factor to converge to double precision.
_BISECTION_ITERATIONS = 54


def build_monthly_earnings(
    entries: DataFrame, sublan: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per loan and month with partner, product, and `opening` principal, disbursals and income in cents."""
    opening_principal = f"{MONTH_WINDOW.total('principal_change')} - principal_change"
    months = with_columns(
        build_loan_month_facts(entries, as_of, [BALANCES, INCOME]),
        opening=opening_principal,
    )
    return months.join(
        extract_base_terms(sublan).select("sublan_id", "nbfc", "loan_product"),
        "sublan_id",
        "left",
    )


def compute_income_and_yield(months: DataFrame) -> DataFrame:
    """Compute disbursals, income and annualised yield by month, lending partner and product.

    Expects the output of `build_monthly_earnings`.
    """
    return summarise(
        with_columns(
            months, interest=" + ".join(INTEREST_INCOME), fees=" + ".join(FEE_INCOME)
        ),
        [
            f"{month_key('obs_start')} AS obs_month",
            *(f"{group_label(name)} AS {name}" for name in ("nbfc", "loan_product")),
        ],
        loans="count(*)",
        opening_principal=from_cents("sum(opening)"),
        disbursed=from_cents("sum(disbursed)"),
        interest_income=from_cents("sum(interest)"),
        fee_income=from_cents("sum(fees)"),
        annual_yield=safe_divide("12 * sum(interest)", "greatest(sum(opening), 0)"),
    )


def compute_dealer_performance(drawdowns: DataFrame) -> DataFrame:
    """Aggregate volume, subvention and direct-debit outcomes of disbursed drawdowns by dealer and month."""
    success_count = "count_if(nach_status = 'Success')"
    failure_count = "count_if(nach_status IN ('Bounce', 'Soft Bounce'))"
    return summarise(
        drawdowns.filter("drawdown_disbursal_date IS NOT NULL"),
        [
            f"{group_label('dealer')} AS dealer",
            f"{month_key('drawdown_disbursal_date')} AS obs_month",
        ],
        drawdowns="count(*)",
        loans="count(DISTINCT sublan_id)",
        disbursed=sum_money("drawdown_disbursal_amount"),
        subvention=sum_money("dealer_subvention"),
        succeeded=success_count,
        failed=failure_count,
        failure_rate=safe_divide(failure_count, f"{success_count} + {failure_count}"),
    )


def compute_realised_yields(entries: DataFrame) -> DataFrame:
    """Compute each closed loan's cash outflow, inflow and yield factor (1 + annual internal rate of return).

    The factor is null unless all outflows precede all inflows. Under that condition the net present
    value (NPV) decreases monotonically as the rate rises, so bisection finds the unique root.
    """
    is_cash = f"({match_labels(head='Bank')} OR {match_labels(account=('Principal Transfer', 'Transfer within Limit'))})"
    has_closure = has_leg(account="Closed")
    daily_cash_flows = aggregate_by_key(
        prepare_loan_legs(entries).filter(f"{is_cash} OR {has_closure.where}"),
        ["sublan_id", "entry_date"],
        {"cash": Tally("sum", "debit - credit", is_cash), "closes": has_closure},
    )
    closed_loans = summarise(
        daily_cash_flows,
        ["sublan_id"],
        is_closed="max(closes)",
        paid_out=from_cents("-sum(least(cash, 0))"),
        received=from_cents("sum(greatest(cash, 0))"),
        last_out="max(IF(cash < 0, entry_date, NULL))",
        first_in="min(IF(cash > 0, entry_date, NULL))",
        # The array holds at most one cash flow per day.
        flows="sort_array(collect_list(IF(cash <> 0, struct(entry_date, cash), NULL)))",
    ).filter("is_closed")

    def npv_expr(log_factor: str) -> str:
        years = "datediff(flow.entry_date, last_out) / 365D"
        return f"aggregate(flows, 0D, (total, flow) -> total + flow.cash * exp(-({log_factor}) * {years}))"

    log_bound = f"{math.log(MAX_YIELD_FACTOR)!r}D"
    root = f"""aggregate(sequence(1, {_BISECTION_ITERATIONS}), 0D,
        (guess, step) -> guess + signum({npv_expr("guess")}) * {log_bound} / pow(2, step))"""
    is_solvable = f"last_out < first_in AND {npv_expr(f'-{log_bound}')} >= 0 AND {npv_expr(log_bound)} <= 0"
    return project(
        closed_loans,
        "sublan_id",
        "paid_out",
        "received",
        yield_factor=f"IF({is_solvable}, exp({root}), NULL)",
    )
