"""Per-key aggregations whose results don't depend on input order or batching.

They are plain aggregates, so partial aggregation reduces hot keys before the shuffle.
"""

from pyspark.sql import DataFrame

from duebook.functions.numbers import from_cents
from duebook.functions.text import label
from duebook.operators.frames import project, summarise
from duebook.plans.applications.events import get_application_events
from duebook.plans.loans.legs import (
    BANK_RECEIPTS,
    DUES_CHANGE,
    LAST_STATUS,
    PRINCIPAL_CHANGE,
    prepare_loan_legs,
)

ATTRIBUTE_KEY = ["object_id", "coll_id", "meta_key"]


def to_attribute_summaries(attributes_df: DataFrame) -> DataFrame:
    """Convert each attribute row to a single-write summary, normalising `coll_id` and `meta_key` as labels."""
    label_exprs = {name: label(name) for name in ("coll_id", "meta_key")}
    return project(
        attributes_df,
        "object_id",
        **label_exprs,
        meta_value="meta_value",
        stamp="stamp",
        writes="1L",
    )


def merge_attribute_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge summaries into the latest value and total write count for each `ATTRIBUTE_KEY`."""
    latest_df = summarise(
        summaries_df,
        ATTRIBUTE_KEY,
        latest="max(struct(stamp, meta_value))",
        writes="sum(writes)",
    )
    return latest_df.select(
        *ATTRIBUTE_KEY, "latest.meta_value", "latest.stamp", "writes"
    )


def aggregate_loan_balances(entries_df: DataFrame) -> DataFrame:
    """Aggregate each loan's principal, dues, receipts and status over all its legs, regardless of entry date."""
    return summarise(
        prepare_loan_legs(entries_df),
        ["sublan_id"],
        legs="count(*)",
        principal=from_cents(PRINCIPAL_CHANGE.of_rows()),
        dues=from_cents(DUES_CHANGE.of_rows()),
        bank_receipts=from_cents(BANK_RECEIPTS.of_rows()),
        loan_status=f"{LAST_STATUS.of_rows()}.stored_account",
        last_entry_date="max(entry_date)",
    )


def aggregate_application_stages(turnaround_df: DataFrame) -> DataFrame:
    """Return each application's latest status change by event time, and its number of status changes."""
    latest_df = summarise(
        get_application_events(turnaround_df).filter(
            "is_change AND process_dt IS NOT NULL"
        ),
        ["lapp_id"],
        latest="max(struct(process_dt AS changed_at, id, process_stage, process_status))",
        status_changes="count(*)",
    )
    return latest_df.select(
        "lapp_id",
        "latest.process_stage",
        "latest.process_status",
        "latest.changed_at",
        "status_changes",
    )
