"""Accounting controls: invalid entry sets, the trial balance and month-end restatements."""

from datetime import date

from pyspark.sql import DataFrame

from duebook.functions.dates import month_key
from duebook.functions.numbers import to_cents, from_cents
from duebook.functions.text import first_match, label, literal
from duebook.operators.aggregates import Tally, aggregate_by_key
from duebook.operators.frames import project, summarise
from duebook.operators.joins import follow
from duebook.operators.series import SeriesWindow, month_totals
from duebook.plans.loans.legs import BANK_RECEIPTS, PRINCIPAL_CHANGE
from duebook.plans.loans.timeline import MONTH_WINDOW, Section, build_monthly_table

_ENTRY_SET_KEYS = ("sublan_id", "entry_set_id")


def _normalise_entries(entries: DataFrame) -> DataFrame:
    """Normalise labels and convert amounts to cents for all legs, including those not linked to a loan."""
    return project(
        entries,
        "id",
        *_ENTRY_SET_KEYS,
        "entry_date",
        account=label("account"),
        head=label("head"),
        debit=to_cents("debit"),
        credit=to_cents("credit"),
    )


def find_candidate_invalid_sets(entries: DataFrame) -> DataFrame:
    """Return the keys of candidate sets for `find_invalid_entry_sets`, without shuffling individual legs.

    Each leg is hashed to one bit of a 64-bit mask. If the bit count equals the leg count for either of two
    hash seeds, the entry set has no duplicates. Collisions cause a few false positives but no false negatives.
    """
    bitmasks = [
        f"shiftleft(1L, hash({seed}, account, entry_date, debit, credit) & 63)"
        for seed in (1, 2)
    ]
    distinct_lower_bound = (
        f"greatest({', '.join(f'bit_count(bit_or({mask}))' for mask in bitmasks)})"
    )
    entry_sets = summarise(
        _normalise_entries(entries),
        _ENTRY_SET_KEYS,
        is_suspect=f"sum(debit - credit) <> 0 OR {distinct_lower_bound} < count(*)",
    )
    return entry_sets.filter("is_suspect").select(*_ENTRY_SET_KEYS)


def find_invalid_entry_sets(entries: DataFrame) -> DataFrame:
    """Return the entry sets that are unbalanced or contain duplicate legs."""
    leg_counts = summarise(
        _normalise_entries(entries),
        [*_ENTRY_SET_KEYS, "account", "head", "entry_date", "debit", "credit"],
        copies="count(*)",
        first_id="min(id)",
    )
    total_debit = "sum(debit * copies)"
    total_credit = "sum(credit * copies)"
    duplicate_count = "sum(copies - 1)"
    return summarise(
        leg_counts,
        _ENTRY_SET_KEYS,
        problem=first_match(
            {
                "unbalanced": f"{total_debit} <> {total_credit}",
                "repeated": f"{duplicate_count} > 0",
            }
        ),
        first_id="min(first_id)",
        legs="sum(copies)",
        repeated_legs=duplicate_count,
        total_debit=from_cents(total_debit),
        total_credit=from_cents(total_credit),
    ).filter("problem IS NOT NULL")


def get_entry_set_legs(
    entries: DataFrame, entry_sets: DataFrame, *columns: str
) -> DataFrame:
    """Return the full rows of all legs in `entry_sets`, joined with each set's `columns`."""
    return follow(
        entries, entry_sets.select(*_ENTRY_SET_KEYS, *columns), _ENTRY_SET_KEYS
    )


def compute_trial_balance(entries: DataFrame, as_of: date) -> DataFrame:
    """Compute debits, credits and the closing balance per head and account, for each month since its first leg."""
    account_window = SeriesWindow(["head", "account"], "obs_start")
    measures = {
        "legs": Tally("sum", "1"),
        "debits": Tally("sum", "debit"),
        "credits": Tally("sum", "credit"),
    }
    return project(
        month_totals(
            _normalise_entries(entries),
            account_window.keys,
            "entry_date",
            literal(as_of),
            measures,
        ),
        *account_window.keys,
        obs_month=month_key("obs_start"),
        legs="legs",
        total_debit=from_cents("debits"),
        total_credit=from_cents("credits"),
        closing_balance=from_cents(account_window.total("debits - credits")),
    )


_RESTATED_MEASURES = {"principal": PRINCIPAL_CHANGE, "receipts": BANK_RECEIPTS}


def _compute_unposted_changes(legs: DataFrame) -> DataFrame:
    """Collect each loan's daily deltas in amounts that are effective but not yet posted.

    A backdated leg is added on its entry date and subtracted on its posting date.
    """
    leg_filter = " OR ".join(measure.where for measure in _RESTATED_MEASURES.values())
    backdated_legs = legs.filter(
        f"date(entry_timestamp) > entry_date AND ({leg_filter})"
    )
    delta_events = backdated_legs.selectExpr(
        "*", "stack(2, entry_date, 1, date(entry_timestamp), -1) AS (day, sign)"
    )
    signed_measures = {
        name: Tally("sum", f"sign * ({measure.value})", measure.where)
        for name, measure in _RESTATED_MEASURES.items()
    }
    daily_deltas = aggregate_by_key(delta_events, ["sublan_id", "day"], signed_measures)
    return summarise(
        daily_deltas,
        ["sublan_id"],
        unposted=f"collect_list(struct(day, {', '.join(_RESTATED_MEASURES)}))",
    )


_RESTATEMENTS = Section(
    tallies=_RESTATED_MEASURES,
    loan_table=_compute_unposted_changes,
    month_totals={f"unposted_{name}": f"""coalesce(max(IF(last_day = obs_end,
            aggregate(unposted, 0L, (total, change) -> total + IF(change.day <= obs_end, change.{name}, 0)),
            NULL)), 0)""" for name in _RESTATED_MEASURES},
    columns={
        "principal_as_reported": from_cents(
            f"{MONTH_WINDOW.total('principal')} - unposted_principal"
        ),
        "principal": from_cents(MONTH_WINDOW.total("principal")),
        "receipts_as_reported": from_cents(
            f"{MONTH_WINDOW.total('receipts')} - unposted_receipts"
        ),
        "receipts": from_cents(MONTH_WINDOW.total("receipts")),
    },
)


def find_restated_month_ends(entries: DataFrame, as_of: date) -> DataFrame:
    """Return the loan-months whose principal or cumulative receipts were restated by legs posted after month end."""
    loan_months = build_monthly_table(entries, as_of, [_RESTATEMENTS])
    return loan_months.filter(
        "principal <> principal_as_reported OR receipts <> receipts_as_reported"
    )
