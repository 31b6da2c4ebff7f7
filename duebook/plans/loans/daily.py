"""Daily-grain tables with one row per loan per day.

All window functions and decimal conversions run at interval grain. Intervals are exploded into days
as the last step, which needs neither a shuffle nor a sort.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from duebook.functions.dates import month_key, epoch_month
from duebook.functions.numbers import columns_from_cents
from duebook.operators.frames import with_columns, project
from duebook.operators.series import SeriesWindow
from duebook.plans.loans.delinquency import (
    GRACE_DAY,
    GRACE_ADJUSTED_AMOUNTS,
    value_on_day_of_month,
)
from duebook.plans.loans.dues import (
    ADDITIONS,
    CLOSING_BALANCES,
    LAST_DAY_OFFSET,
    OVERDUE,
    WATERFALL,
    closing_value_at_offset,
)
from duebook.plans.loans.legs import STANDARD_DUES, DuesRules
from duebook.plans.loans.timeline import LoanTasks, Section, build_loan_intervals

_FIRST_DAY = Section(lifetime={"first_day": "min(entry_date)"})
_ROW_NUMBER = "bigint(datediff(obs_date, first_day) + days_in + 1)"

_ADDED_INSTALMENT_COLUMNS = (
    "added_instalment",
    "added_instalment_interest",
    "added_instalment_principal",
)
_ADDED_PENALTY_COLUMNS = ("added_penalty_dues", "added_penalty_waiver")


def _build_intervals(
    entries: DataFrame, as_of: date, sections: Sequence[Section], rules: DuesRules
) -> DataFrame:
    """Build loan intervals using at least `spark.sql.shuffle.partitions` partitions.

    Exploding to days multiplies the row count, so Spark must not coalesce the small partitions.
    """
    min_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return build_loan_intervals(
        entries,
        as_of,
        sections,
        rules,
        LoanTasks.sized_for(entries, as_of, at_least=min_partitions),
    )


def _explode_to_days(
    stretches: DataFrame, amount_columns: Sequence[str], **columns: str
) -> DataFrame:
    """Explode intervals into one row per day and select the `columns` expressions.

    The expressions can reference `amount_columns` as decimals and the day's offset in the interval as `days_in`.
    """
    other_columns = [name for name in stretches.columns if name not in amount_columns]
    converted = project(
        stretches, *other_columns, **columns_from_cents(*amount_columns)
    )
    days = with_columns(converted, days_in=f"explode(sequence(0, {LAST_DAY_OFFSET}))")
    return project(days, "sublan_id", obs_date="date_add(obs_date, days_in)", **columns)


def _addition_exprs(*names: str) -> dict[str, str]:
    return {name: f"IF(days_in = 0, {name}, 0)" for name in names}


def _closing_balance_exprs(*names: str) -> dict[str, str]:
    return {name: closing_value_at_offset(name, "days_in") for name in names}


def compute_daily_closing_balances(
    entries: DataFrame, as_of: date, rules: DuesRules = STANDARD_DUES
) -> DataFrame:
    """Return each loan's daily closing principal and dues balance, with a per-loan row number."""
    amount_columns = ("closing_principal", "closing_dues_account")
    intervals = _build_intervals(entries, as_of, [_FIRST_DAY, CLOSING_BALANCES], rules)
    return _explode_to_days(
        intervals,
        amount_columns,
        row_num=_ROW_NUMBER,
        **_closing_balance_exprs(*amount_columns),
    )


def compute_daily_additions(
    entries: DataFrame, as_of: date, rules: DuesRules = STANDARD_DUES
) -> DataFrame:
    """Return the amounts added to each loan's dues per day."""
    amount_columns = (
        *_ADDED_INSTALMENT_COLUMNS,
        "moratorium_instalment",
        *_ADDED_PENALTY_COLUMNS,
    )
    intervals = _build_intervals(entries, as_of, [ADDITIONS], rules)
    return _explode_to_days(
        intervals,
        amount_columns,
        **_closing_balance_exprs("moratorium_month"),
        **_addition_exprs("eom_moratorium", *amount_columns),
    )


def compute_daily_waterfall(
    entries: DataFrame, as_of: date, rules: DuesRules = STANDARD_DUES
) -> DataFrame:
    """Split each loan's daily dues balance into its four waterfall components."""
    amount_columns = (
        "closing_penalty_dues",
        "closing_eom_adjustment",
        "closing_instalment",
        "closing_primary_dues",
    )
    intervals = _build_intervals(entries, as_of, [WATERFALL], rules)
    return _explode_to_days(
        intervals,
        [*amount_columns, "quiet_primary_dues"],
        **_closing_balance_exprs(*amount_columns),
    )


def compute_daily_overdue(
    entries: DataFrame, as_of: date, rules: DuesRules = STANDARD_DUES
) -> DataFrame:
    """Return each loan's daily overdue principal, overdue interest and days past due."""
    amount_columns = ("closing_instalment_principal", "closing_instalment_interest")
    intervals = _build_intervals(entries, as_of, [OVERDUE], rules)
    return _explode_to_days(
        intervals,
        amount_columns,
        **_closing_balance_exprs(*amount_columns, "dpd_start", "dpd_days"),
    )


_OPENING_COMPONENTS = (
    "primary_dues",
    "instalment_interest",
    "instalment_principal",
    "instalment",
    "penalty_dues",
    "eom_adjustment",
    "all_dues",
)
_CLOSING_COLUMNS = (
    "closing_dues_account",
    "closing_penalty_dues",
    "closing_eom_adjustment",
    "closing_instalment",
    "closing_instalment_principal",
    "closing_instalment_interest",
    "closing_primary_dues",
    "closing_all_dues",
    "closing_principal",
)


def build_daily_observations(
    entries: DataFrame, as_of: date, rules: DuesRules = STANDARD_DUES
) -> DataFrame:
    """Build the full daily table: additions, opening and closing dues, and next month's grace day values."""
    intervals = _with_prior_and_grace_day_values(
        _build_intervals(entries, as_of, [_FIRST_DAY, OVERDUE], rules)
    )
    intervals = with_columns(
        intervals,
        obs_month=month_key("obs_start"),
        is_dpd_day="1 - moratorium_month",
        # The business definition counts the adjustment twice: `added_all_dues` already includes it.
        first_knocked_off="opening_all_dues + added_all_dues + added_eom_adjustment - closing_dues_account",
        second_knocked_off="closing_all_dues - closing_dues_account",
    )
    added_columns = (
        *_ADDED_INSTALMENT_COLUMNS,
        *_ADDED_PENALTY_COLUMNS,
        "added_eom_adjustment",
        "added_all_dues",
    )
    opening_exprs = {
        f"opening_{component}": f"IF(days_in = 0, opening_{component}, {closing_value_at_offset(f'closing_{component}', 'days_in - 1')})"
        for component in _OPENING_COMPONENTS
    }
    grace_day_columns = [f"next_{name}" for name in GRACE_ADJUSTED_AMOUNTS]
    return _explode_to_days(
        intervals,
        [
            *added_columns,
            *opening_exprs,
            "first_knocked_off",
            "second_knocked_off",
            *_CLOSING_COLUMNS,
            "quiet_primary_dues",
            *grace_day_columns,
        ],
        row_num=_ROW_NUMBER,
        **_closing_balance_exprs("obs_month", "moratorium_month"),
        **_addition_exprs("eom_moratorium"),
        **_closing_balance_exprs("is_dpd_day"),
        **_addition_exprs(*added_columns),
        **opening_exprs,
        knocked_off="CASE days_in WHEN 0 THEN first_knocked_off WHEN 1 THEN second_knocked_off ELSE 0 END",
        **_closing_balance_exprs(
            *_CLOSING_COLUMNS, "dpd_start", "dpd_days", "next_dpd", *grace_day_columns
        ),
    )


def _with_prior_and_grace_day_values(stretches: DataFrame) -> DataFrame:
    """Add the closing values for the day before each interval and for the next month's grace day."""
    day_window = SeriesWindow(["sublan_id"], "month_no, obs_date")
    month_window = SeriesWindow(["sublan_id"], "month_no")
    with_opening_balances = with_columns(
        with_columns(stretches, month_no=epoch_month("obs_start")),
        **{
            f"opening_{component}": day_window.previous(
                closing_value_at_offset(f"closing_{component}", LAST_DAY_OFFSET), "0"
            )
            for component in _OPENING_COMPONENTS
        },
    )

    def next_grace_day_expr(name: str) -> str:
        return month_window.over(
            value_on_day_of_month(name, GRACE_DAY),
            "RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING",
        )

    return with_columns(
        with_opening_balances,
        next_dpd=next_grace_day_expr("dpd_days"),
        **{
            f"next_{name}": next_grace_day_expr(name) for name in GRACE_ADJUSTED_AMOUNTS
        },
    )
