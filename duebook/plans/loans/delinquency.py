"""Month-end dues: monthly roll-up, grace period, delinquency buckets and asset quality."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from duebook.functions.dates import month_key
from duebook.functions.numbers import from_cents, columns_from_cents
from duebook.functions.text import first_match, literal
from duebook.operators.frames import with_columns
from duebook.operators.series import with_asof_max
from duebook.plans.loans.dues import LAST_DAY_OFFSET, OVERDUE, closing_value_at_offset
from duebook.plans.loans.timeline import MONTH_WINDOW, Section

# A payment made by this day of the month still counts towards the previous month.
GRACE_DAY = 2

# Delinquency buckets from best to worst, each with its minimum days past due.
DPD_BUCKETS = {
    "Regular": 0,
    "1-30": 1,
    "31-60": 31,
    "61-90": 61,
    "91-120": 91,
    "121-150": 121,
    "151-180": 151,
    "181-270": 181,
    "271-365": 271,
    "366-450": 366,
    "451-540": 451,
    "541+": 541,
}

# Asset grades from best to worst, as (minimum days past due, name, reporting code).
ASSET_GRADES = (
    (0, "Standard", "000"),
    (31, "SMA1", "030"),
    (61, "SMA2", "060"),
    (91, "SubStandard", "090"),
    (366, "Doubtful", "365+"),
)

_OVERDUE_AMOUNTS = (
    "closing_instalment",
    "closing_instalment_principal",
    "closing_instalment_interest",
)
GRACE_ADJUSTED_AMOUNTS = ("closing_principal", *_OVERDUE_AMOUNTS)
_OTHER_DUES = (
    "closing_dues_account",
    "closing_penalty_dues",
    "closing_primary_dues",
    "closing_all_dues",
)


def value_on_day_of_month(column: str, day: int) -> str:
    """Return a SQL aggregate over a month's intervals for the closing `column` on `day`, null if not observed."""
    offset = f"datediff(obs_start, obs_date) + {day - 1}"
    return f"max(IF({offset} BETWEEN 0 AND {LAST_DAY_OFFSET}, {closing_value_at_offset(column, offset)}, NULL))"


def value_on_last_day(column: str) -> str:
    """Return a SQL aggregate over a month's intervals for the closing `column` on `obs_end`."""
    return f"max(IF(last_day = obs_end, {closing_value_at_offset(column, LAST_DAY_OFFSET)}, NULL))"


def _opening_balance_expr(component: str) -> str:
    return MONTH_WINDOW.previous(f"eom_closing_{component}", "0")


MONTH_END = Section(
    needs=[OVERDUE],
    month_totals={
        **{
            f"eom_{name}": value_on_last_day(name)
            for name in (*_OTHER_DUES, *GRACE_ADJUSTED_AMOUNTS, "dpd_days")
        },
        "dues_raised": "sum(added_all_dues + added_eom_adjustment + closing_all_dues - closing_dues_account)",
    },
    columns={
        "opening_primary_dues": from_cents(_opening_balance_expr("primary_dues")),
        "opening_instalment_interest": from_cents(
            _opening_balance_expr("instalment_interest")
        ),
        "opening_instalment_principal": from_cents(
            _opening_balance_expr("instalment_principal")
        ),
        "opening_instalment": from_cents(_opening_balance_expr("instalment")),
        "opening_penalty_dues": from_cents(_opening_balance_expr("penalty_dues")),
        "opening_all_dues": from_cents(_opening_balance_expr("all_dues")),
        # Equals the sum of the daily amounts, as each day's opening balance cancels the previous closing balance.
        "knocked_off": from_cents(
            f"{_opening_balance_expr('all_dues')} + dues_raised - eom_closing_all_dues"
        ),
        **{name: from_cents(f"eom_{name}") for name in _OTHER_DUES},
        **columns_from_cents(*(f"eom_{name}" for name in GRACE_ADJUSTED_AMOUNTS)),
        "eom_dpd_days": "eom_dpd_days",
    },
)


def apply_grace(months: DataFrame) -> DataFrame:
    """Use the next month's grace day values where they are lower than the month-end values.

    The three overdue amounts are replaced together, based on `closing_instalment`.
    """

    def next_grace_day_expr(name: str) -> str:
        return MONTH_WINDOW.following(f"grace_{name}")

    paid_within_grace = (
        f"{next_grace_day_expr('closing_instalment')} < eom_closing_instalment"
    )
    return with_columns(
        months,
        **{
            name: f"least(eom_{name}, {next_grace_day_expr(name)})"
            for name in ("dpd_days", "closing_principal")
        },
        **{
            name: f"IF({paid_within_grace}, {next_grace_day_expr(name)}, eom_{name})"
            for name in _OVERDUE_AMOUNTS
        },
    )


GRACE = Section(
    needs=[MONTH_END],
    month_totals={
        f"grace_{name}": value_on_day_of_month(name, GRACE_DAY)
        for name in ("dpd_days", *GRACE_ADJUSTED_AMOUNTS)
    },
    month_step=apply_grace,
    columns={"dpd_days": "dpd_days", **columns_from_cents(*GRACE_ADJUSTED_AMOUNTS)},
)


def _dpd_band_index(lower_bounds: Iterable[int]) -> str:
    """Return a SQL expression for the zero-based index of the band containing `dpd_days`."""
    return first_match(
        {
            index: f"dpd_days >= {min_dpd}"
            for index, min_dpd in reversed(list(enumerate(lower_bounds)))
        }
    )


def _label_at_index(index_expr: str, labels: Iterable[str]) -> str:
    return f"elt({index_expr} + 1, {', '.join(map(literal, labels))})"


def assign_buckets(months: DataFrame) -> DataFrame:
    """Add the delinquency bucket index for the current and previous month."""
    bucket_expr = _dpd_band_index(DPD_BUCKETS.values())
    return with_columns(
        months, bucket=bucket_expr, previous_bucket=MONTH_WINDOW.previous(bucket_expr)
    )


DELINQUENCY = Section(
    needs=[GRACE],
    month_step=assign_buckets,
    columns={
        "dpd": _label_at_index("bucket", DPD_BUCKETS),
        "previous_dpd": f"coalesce({_label_at_index('previous_bucket', DPD_BUCKETS)}, '')",
        "dpd_movement": first_match(
            {
                "flow": "bucket > previous_bucket",
                "normalize": "bucket < previous_bucket AND bucket = 0",
                "Roll Back": "bucket < previous_bucket",
            },
            otherwise="stable",
        ),
    },
)

_GRADE_INDEX = _dpd_band_index(min_dpd for min_dpd, _, _ in ASSET_GRADES)

ASSET_QUALITY = Section(
    needs=[GRACE],
    columns={
        "dpd_days": "dpd_days",
        "closing_principal": from_cents("closing_principal"),
        "loan_quality": _label_at_index(
            _GRADE_INDEX, (name for _, name, _ in ASSET_GRADES)
        ),
        "loan_quality_days": _label_at_index(
            _GRADE_INDEX, (code for _, _, code in ASSET_GRADES)
        ),
    },
)


def find_paid_up_month(months: DataFrame) -> DataFrame:
    """Add `paid_up`, the loan's latest month whose cumulative billing is covered by payments as of this month.

    The matched month can be later than the current one.
    """
    return with_asof_max(
        with_columns(months, billed_to_date=MONTH_WINDOW.total("billed")),
        MONTH_WINDOW.keys,
        offer="struct(obs_start, closing_principal)",
        level="billed_to_date",
        limit="billed_to_date - closing_instalment",
        name="paid_up",
    )


RELEVANT_PRINCIPAL = Section(
    needs=[GRACE],
    month_step=find_paid_up_month,
    columns={
        "instalment_consumed": from_cents("billed_to_date - closing_instalment"),
        "relevant_month": month_key("paid_up.obs_start"),
        "relevant_principal": from_cents("coalesce(paid_up.closing_principal, 0)"),
    },
)
