"""Daily breakdown of a loan's unpaid balance, and its days past due.

The business rules are recurrences over days. They are solved here in closed form, as running sums,
minima and maxima over a loan's date intervals (`stretches`). Each step adds the values for an
interval's first day; `closing_value_at_offset` derives the few that change within the interval.
Amounts are in cents.
"""

from pyspark.sql import DataFrame

from duebook.operators.aggregates import Tally
from duebook.operators.frames import with_columns
from duebook.operators.series import with_asof_max
from duebook.plans.loans.history import HOLIDAYS
from duebook.plans.loans.legs import DUES_CHANGE, PRINCIPAL_CHANGE, has_leg
from duebook.plans.loans.measures import BILLING_TALLIES, CHARGE_TALLIES
from duebook.plans.loans.timeline import DAY_WINDOW, Section

# Number of days from an interval's first day to its last.
LAST_DAY_OFFSET = "datediff(last_day, obs_date)"

_CLOSING_BALANCE_EXPRS = {
    "closing_principal": DAY_WINDOW.total("principal_change"),
    "closing_dues_account": DAY_WINDOW.total("dues_change"),
}

# Each day's instalment adds two FIFO lots to be paid, principal first and then interest, each only if positive.
_PRINCIPAL_LOT = "greatest(added_instalment_principal, 0)"
_INTEREST_LOT = "greatest(added_instalment_interest, 0)"
_LOT_TOTAL = f"({_PRINCIPAL_LOT} + {_INTEREST_LOT})"


def closing_balances(stretches: DataFrame) -> DataFrame:
    """Add the end-of-day principal and dues balances."""
    return with_columns(stretches, **_CLOSING_BALANCE_EXPRS)


CLOSING_BALANCES = Section(
    tallies={"principal_change": PRINCIPAL_CHANGE, "dues_change": DUES_CHANGE},
    day_step=closing_balances,
)


def additions(stretches: DataFrame) -> DataFrame:
    """Add the day's instalment amounts. During a moratorium the instalment is deferred instead of falling due."""
    is_deferred = "moratorium_month = 1 AND billed > 0"
    return with_columns(
        stretches,
        eom_moratorium="IF(holiday_settled, 1, 0)",
        added_instalment=f"IF({is_deferred}, 0, billed)",
        added_instalment_interest=f"IF({is_deferred} OR billed = 0, 0, billed_interest)",
        added_instalment_principal=f"IF({is_deferred} OR billed = 0, 0, billed_principal)",
        moratorium_instalment=f"IF({is_deferred}, billed, 0)",
    )


ADDITIONS = Section(
    needs=[HOLIDAYS],
    tallies={
        **BILLING_TALLIES,
        "added_penalty_dues": Tally.sum_of(CHARGE_TALLIES.values()),
        "added_penalty_waiver": Tally("sum", "debit - credit", "is_waiver"),
        "holiday_settled": has_leg(txn_set="EOM Moratorium"),
    },
    day_step=additions,
)


def _with_running_totals(stretches: DataFrame) -> DataFrame:
    """Add the running sums used by later steps, in a single window. `day_count` excludes moratorium days."""
    is_dpd_day = "(1 - moratorium_month)"
    return with_columns(
        stretches,
        **_CLOSING_BALANCE_EXPRS,
        penalties_to_date=DAY_WINDOW.total("added_penalty_dues - added_penalty_waiver"),
        set_aside_to_date=DAY_WINDOW.total("moratorium_instalment"),
        principal_lots=DAY_WINDOW.total(_PRINCIPAL_LOT),
        all_lots=DAY_WINDOW.total(_LOT_TOTAL),
        day_count=f"{DAY_WINDOW.total(f'{is_dpd_day} * ({LAST_DAY_OFFSET} + 1)')} - {is_dpd_day} * {LAST_DAY_OFFSET}",
    )


def _capped_balance_expr(running_total: str, cap: str) -> str:
    """Return a SQL expression solving `balance = least(previous balance + added, cap)`, starting from 0.

    The balance is the running total of additions, less the most that total has exceeded the cap so far.
    """
    return f"{running_total} + least(0, {DAY_WINDOW.to_date(f'min({cap} - {running_total})')})"


def waterfall(stretches: DataFrame) -> DataFrame:
    """Allocate the dues balance to penalties, then deferred instalments, then overdue instalments.

    Each component is capped at its previous amount plus the day's additions. The remainder is primary dues.
    Penalties are not floored at zero, so an overpaid loan shows its credit as negative penalty dues.
    """
    is_principal_field = f"{_INTEREST_LOT} = 0 AS is_principal"
    with_penalties = with_columns(
        _with_running_totals(stretches),
        closing_penalty_dues=_capped_balance_expr(
            "penalties_to_date", "closing_dues_account"
        ),
        # Nothing is overdue until some principal or interest has been billed.
        billed_to_date=DAY_WINDOW.total("IF(all_lots > 0, added_instalment, 0)"),
        reversals_to_date=DAY_WINDOW.total("IF(added_instalment < 0, 1, 0)"),
        newest=DAY_WINDOW.to_date(
            f"max(IF({_LOT_TOTAL} > 0, struct(obs_date, day_count, {is_principal_field}), NULL))"
        ),
    )
    # Settling a moratorium clears the deferred amount, which is modelled as a cap of 0 for that day.
    adjustment_cap = (
        "IF(eom_moratorium = 1, 0, closing_dues_account - closing_penalty_dues)"
    )
    with_adjustment = with_columns(
        with_penalties,
        closing_eom_adjustment=_capped_balance_expr(
            "set_aside_to_date", adjustment_cap
        ),
    )

    remaining_dues = (
        "(closing_dues_account - closing_penalty_dues - closing_eom_adjustment)"
    )
    uncapped_instalment = (
        f"{DAY_WINDOW.previous('closing_instalment', '0')} + added_instalment"
    )
    cleared_adjustment = f"-{DAY_WINDOW.previous('closing_eom_adjustment', '0')}"
    allocated = with_columns(
        _with_overdue_instalments(with_adjustment, remaining_dues),
        closing_primary_dues=f"{remaining_dues} - least({uncapped_instalment}, {remaining_dues})",
        added_eom_adjustment=f"IF(eom_moratorium = 1, {cleared_adjustment}, moratorium_instalment)",
    )
    return with_columns(
        allocated,
        quiet_primary_dues=f"{remaining_dues} - closing_instalment",
        closing_all_dues="closing_primary_dues + closing_instalment + closing_penalty_dues + closing_eom_adjustment",
        added_all_dues="added_instalment + added_penalty_dues + added_eom_adjustment",
    )


def _with_overdue_instalments(stretches: DataFrame, cap: str) -> DataFrame:
    """Add `closing_instalment`, solving the recurrence `greatest(0, least(previous + added_instalment, cap))`.

    While cumulative billing only grows, the cleared amount (billed minus overdue) is the running
    maximum of billed minus the cap. A reversal can reduce it to the new billed total, so the maximum
    resets at each reversal. The amount carried forward into the current run comes from a fold over
    only the loan's reversal days, and most loans have none.
    """
    max_cleared_agg = f"max(named_struct('run', reversals_to_date, 'cleared', billed_to_date - {cap}))"
    with_cleared = with_columns(
        stretches,
        cleared_in_run=f"({DAY_WINDOW.to_date(max_cleared_agg)}).cleared",
        cleared_before=f"({DAY_WINDOW.before(max_cleared_agg)}).cleared",
    )
    reversals = DAY_WINDOW.to_date(
        "collect_list(IF(added_instalment < 0, struct(billed_to_date, cleared_before), NULL))"
    )
    carried_forward = f"""aggregate({reversals}, 0L,
        (cleared, reversal) -> least(reversal.billed_to_date, greatest(cleared, reversal.cleared_before)))"""
    return with_columns(
        with_cleared,
        closing_instalment=f"billed_to_date - greatest({carried_forward}, cleared_in_run)",
    )


WATERFALL = Section(
    needs=[ADDITIONS], tallies=CLOSING_BALANCES.tallies, day_step=waterfall
)


def overdue_split(stretches: DataFrame) -> DataFrame:
    """Split overdue instalments into principal and interest, and compute days past due.

    Payments clear lots in FIFO order, so lots billed beyond the amount paid are overdue, and days past
    due are counted from the oldest lot not fully paid. If the overdue amount exceeds the total of all
    lots, the surplus is allocated to the newest lot and the count starts from that lot's date.
    """
    prior_lots_total = f"all_lots - {_LOT_TOTAL}"
    amount_paid = "(all_lots - closing_instalment)"
    with_oldest_unpaid = with_asof_max(
        stretches,
        DAY_WINDOW.keys,
        offer=f"""struct(obs_date, day_count, {prior_lots_total} AS lots_before,
            principal_lots - {_PRINCIPAL_LOT} AS principal_before, {_PRINCIPAL_LOT} AS principal)""",
        level=f"IF({_LOT_TOTAL} > 0, {prior_lots_total}, NULL)",
        limit=amount_paid,
        name="oldest",
    )

    def overdue_case_expr(
        when_not_overdue: str, when_surplus: str, otherwise: str
    ) -> str:
        return f"""CASE WHEN closing_instalment = 0 THEN {when_not_overdue}
            WHEN {amount_paid} < 0 THEN {when_surplus} ELSE {otherwise} END"""

    overdue_principal = overdue_case_expr(
        "0",
        f"principal_lots - IF(newest.is_principal, {amount_paid}, 0)",
        f"principal_lots - oldest.principal_before - least(oldest.principal, {amount_paid} - oldest.lots_before)",
    )
    return with_columns(
        with_oldest_unpaid,
        closing_instalment_principal=overdue_principal,
        closing_instalment_interest=f"closing_instalment - {overdue_principal}",
        dpd_start=overdue_case_expr("NULL", "newest.obs_date", "oldest.obs_date"),
        dpd_days=f"int({overdue_case_expr('0', 'day_count - newest.day_count', 'day_count - oldest.day_count')})",
    ).drop("newest", "oldest")


OVERDUE = Section(needs=[WATERFALL], day_step=overdue_split)


def closing_value_at_offset(column: str, offset: str) -> str:
    """Return a SQL expression for a closing column's value `offset` days into the interval.

    An amount that cannot be applied to overdue instalments, such as a reversal larger than what was owed,
    leaves the breakdown out of balance on its posting day only. On later days, primary dues absorb the difference.
    """
    return {
        "closing_primary_dues": f"IF({offset} = 0, closing_primary_dues, quiet_primary_dues)",
        "closing_all_dues": f"IF({offset} = 0, closing_all_dues, closing_dues_account)",
        "dpd_days": f"IF(dpd_start IS NULL, 0, dpd_days + ({offset}) * (1 - moratorium_month))",
    }.get(column, column)
