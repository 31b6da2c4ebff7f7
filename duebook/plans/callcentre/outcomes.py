"""Call centre activity and conversion metrics."""

from pyspark.sql import DataFrame

from duebook.functions.dates import month_key, year_first_date
from duebook.functions.numbers import safe_divide
from duebook.functions.text import group_label, matches_label
from duebook.operators.attributes import pivot_attribute_values, attributes_from_keys
from duebook.operators.frames import with_columns, summarise
from duebook.operators.joins import lookup
from duebook.plans.callcentre.contacts import CONTACT

_EFFORT_COLUMNS = {
    "calls": "calling_count",
    "emails": "email_count",
    "sms": "sms_count",
}


def compute_agency_performance(
    call_queue: DataFrame, lapp_meta: DataFrame, turnaround: DataFrame
) -> DataFrame:
    """Aggregate outreach counts and call-to-appraisal conversions by agency, contact type and month.

    Only the latest appraisal per contact is used, so leads with multiple applications do not fan out the join.
    """
    is_appraisal = f"{matches_label('process_type', 'lapp_status_change')} AND {matches_label('process_stage', 'credit-appraisal')}"
    appraisals = summarise(
        turnaround.filter(is_appraisal),
        ["lapp_id AS object_id"],
        appraised_at="max(process_dt)",
    )
    lead_ids = pivot_attribute_values(
        lapp_meta, attributes_from_keys("lead_id", coll_id="lapp")
    )
    leads = summarise(
        appraisals.join(lead_ids, "object_id"),
        ["lead_id AS object_id"],
        appraised_at="max(appraised_at)",
    )
    contacts = with_columns(appraisals, object_type="'lapp'").unionByName(
        with_columns(leads, object_type="'lead'")
    )

    called_count = "count_if(calling_count > 0)"
    converted_count = (
        "count_if(calling_count > 0 AND appraised_at >= calling_start_date)"
    )
    month_expr = f"coalesce({month_key(year_first_date('object_date'))}, '')"
    return summarise(
        with_columns(lookup(call_queue, contacts, CONTACT), object_month=month_expr),
        [f"{group_label('agency')} AS agency", "object_type", "object_month"],
        contacts="count(*)",
        called=called_count,
        **{
            name: f"coalesce(sum({column}), 0)"
            for name, column in _EFFORT_COLUMNS.items()
        },
        converted=converted_count,
        conversion_rate=safe_divide(converted_count, called_count),
    )
