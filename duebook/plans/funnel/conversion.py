"""Funnel conversion metrics by month and marketing source."""

from datetime import date

from pyspark.sql import DataFrame

from duebook.functions.dates import month_key, year_first_date
from duebook.functions.numbers import from_cents, safe_divide
from duebook.functions.text import group_label, literal
from duebook.operators.aggregates import aggregate_by_key
from duebook.operators.attributes import (
    pivot_attribute_values,
    pivot_all_objects,
    attributes_from_keys,
)
from duebook.operators.frames import summarise
from duebook.plans.applications.events import compute_milestones
from duebook.plans.applications.fields import get_live_applications, parsed_field
from duebook.plans.loans.legs import DISBURSED, prepare_loan_legs

# Maps each funnel step to the milestone column it counts.
_FUNNEL_STEPS = {
    "form_completed": "form_completed_dt",
    "appraised": "orig_login_dt",
    "decided": "decision_init_dt",
    "approved": "approval_done_dt",
    "rejected": "rejected_dt",
}


def build_application_funnel(lapp_meta: DataFrame, turnaround: DataFrame) -> DataFrame:
    """Count live applications by start month and source. Steps can be skipped, so each is counted independently."""
    return summarise(
        get_live_applications(lapp_meta, {"utm_source": parsed_field(group_label)})
        .join(compute_milestones(turnaround), "lapp_id")
        .filter("first_activity_dt IS NOT NULL"),
        [f"{month_key('first_activity_dt')} AS start_month", "utm_source"],
        applications="count(*)",
        **{step: f"count({milestone})" for step, milestone in _FUNNEL_STEPS.items()},
        approval_rate=safe_divide(f"count({_FUNNEL_STEPS['approved']})", "count(*)"),
    )


def build_lead_funnel(
    lead_meta: DataFrame,
    lapp_meta: DataFrame,
    sublan: DataFrame,
    entries: DataFrame,
    as_of: date,
) -> DataFrame:
    """Aggregate leads, their applications and their disbursals by month and source.

    Loans are pre-aggregated per application, and applications per lead, to avoid join fan-out.
    """
    disbursals = prepare_loan_legs(entries).filter(
        f"{DISBURSED.where} AND entry_date <= {literal(as_of)}"
    )
    loans = pivot_attribute_values(
        sublan, attributes_from_keys("lapp_id", coll_id="sublan")
    ).join(
        aggregate_by_key(
            disbursals, ["sublan_id AS object_id"], {"paid_out": DISBURSED}
        ),
        "object_id",
    )
    application_totals = summarise(
        loans,
        ["lapp_id AS object_id"],
        paid_out="sum(paid_out)",
        funded="max(paid_out > 0)",
    )
    lead_totals = summarise(
        pivot_attribute_values(
            lapp_meta, attributes_from_keys("lead_id", coll_id="lapp")
        ).join(application_totals, "object_id", "left"),
        ["lead_id AS object_id"],
        applied="count(*)",
        paid_out="sum(paid_out)",
        funded="max(funded)",
    )
    leads = pivot_all_objects(
        lead_meta, attributes_from_keys("lead_date", "utm_source", coll_id="lead")
    )
    return summarise(
        leads.join(lead_totals, "object_id", "left"),
        [
            f"coalesce({month_key(year_first_date('lead_date.value'))}, '') AS lead_month",
            f"{group_label('utm_source.value')} AS utm_source",
        ],
        leads="count(*)",
        leads_applied="count(applied)",
        applications="coalesce(sum(applied), 0)",
        leads_funded="count_if(funded)",
        disbursed=from_cents("coalesce(sum(paid_out), 0)"),
    )
