"""Recovery metrics for bounced direct debits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from duebook.functions.numbers import columns_from_cents
from duebook.functions.text import literal
from duebook.operators.aggregates import Tally, aggregate_by_key
from duebook.operators.asof import Look, asof_aggregate, with_running_range_aggregates
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import lookup
from duebook.operators.ranges import aggregate_by_period
from duebook.plans.loans.legs import (
    LAST_STATUS,
    match_labels,
    prepare_loan_legs,
    net_debit,
)
from duebook.sources.scratch import materialise

RECOVERY_HORIZON_DAYS = (7, 30, 90)

_BOUNCED_AMOUNT = net_debit(account="Loan Account Returns", entry_set="Bounce")
_RECEIVED_AMOUNT = Tally("sum", "debit", f"(debit > 0 AND {match_labels(head='Bank')})")
_BOUNCE_DAY_KEYS = ("sublan_id", "bounce_date")


def compute_bounce_recoveries(
    entries: DataFrame, as_of: date, horizons: Sequence[int] = RECOVERY_HORIZON_DAYS
) -> DataFrame:
    """Return each bounce with the loan's bounced total and status to date, adjacent receipts and receipts per horizon.

    The ledger is scanned once, and bounce, receipt and status legs are pre-aggregated by day before any join.
    """
    measures = {
        "bounced": _BOUNCED_AMOUNT,
        "received": _RECEIVED_AMOUNT,
        "status": LAST_STATUS,
    }
    leg_filter = " OR ".join(measure.where for measure in measures.values())
    legs = prepare_loan_legs(entries).filter(
        f"entry_date <= {literal(as_of)} AND ({leg_filter})"
    )
    bounce_key = f"IF({_BOUNCED_AMOUNT.where}, entry_set_id, NULL) AS entry_set_id"
    daily_totals = materialise(
        aggregate_by_key(legs, ["sublan_id", "entry_date", bounce_key], measures)
    )

    bounce_sets = daily_totals.filter("entry_set_id IS NOT NULL")
    bounces = summarise(
        bounce_sets,
        ["sublan_id", "entry_set_id"],
        bounce_date="min(entry_date)",
        amount="sum(bounced)",
    )
    bounces = materialise(bounces)
    running_totals = with_running_range_aggregates(
        bounces,
        ["sublan_id"],
        ["bounce_date"],
        {"bounced_to_date": Tally("sum", "amount")},
    )
    return project(
        lookup(
            running_totals,
            _add_recovery_context(
                bounces.select(*_BOUNCE_DAY_KEYS).distinct(), daily_totals, horizons
            ),
            _BOUNCE_DAY_KEYS,
        ),
        "sublan_id",
        "entry_set_id",
        "bounce_date",
        **columns_from_cents("amount", "bounced_to_date"),
        loan_status="status.stored_account",
        previous_receipt_date="previous_receipt_date",
        next_receipt_date="next_receipt_date",
        **columns_from_cents(*(f"received_{horizon}" for horizon in horizons)),
    )


def _add_recovery_context(
    bounce_days: DataFrame, daily_totals: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    periods = with_columns(
        bounce_days, horizon=f"explode(array({', '.join(map(str, horizons))}))"
    )
    receipts = daily_totals.filter("received > 0")
    receipt_aggs = {"total": Tally("sum", "received")}
    period_start = "bounce_date"
    period_end = "bounce_date + horizon"
    period_totals = aggregate_by_period(
        periods,
        receipts,
        ["sublan_id"],
        period_start,
        period_end,
        "entry_date",
        receipt_aggs,
    )
    horizon_aggs = {
        f"received_{horizon}": Tally("sum", "total", f"horizon = {horizon}")
        for horizon in horizons
    }
    asof_aggs = {
        "status": Look("<=", Tally("max", "status")),
        "previous_receipt_date": Look("<", Tally("max", "entry_date", "received > 0")),
        "next_receipt_date": Look(">=", Tally("min", "entry_date", "received > 0")),
    }
    recoveries = materialise(
        aggregate_by_key(period_totals, _BOUNCE_DAY_KEYS, horizon_aggs)
    )
    return asof_aggregate(
        recoveries, daily_totals, ["sublan_id"], "bounce_date", "entry_date", asof_aggs
    )
