"""Entry points for the application jobs. A live application is one that has not been archived."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.clock import AS_OF
from duebook.functions.dates import shift_day_key, within_lookback, year_first_date
from duebook.operators.attributes import pivot_attribute_values, attributes_from_keys
from duebook.operators.frames import project
from duebook.operators.scope import Keys, Scope
from duebook.plans.applications import (
    bureau,
    dataset,
    events,
    fields,
    squads,
    trail,
    verification,
)
from duebook.plans.applications.publishing import ApplicationRebuild
from duebook.plans.changes.queue import changed_applications
from duebook.sources.extract import read_table, read_tables
from duebook.sources.warehouse import Warehouse


def application_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    applications: Keys = None,
) -> DataFrame:
    """Publish one wide record per live application, or rebuild only `applications`, and return the overview columns."""
    with Warehouse(spark, input_dir, output_dir).release() as release:
        ApplicationRebuild(
            release, Scope.of(spark, applications, "lapp_id")
        ).publish_applications(as_of)
    return release.read("application_dataset").selectExpr(*dataset.OVERVIEW_COLUMNS)


def applicant_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    applications: Keys = None,
) -> DataFrame:
    """Publish the identity, address, bank and business details of live applications, or rebuild only `applications`."""
    with Warehouse(spark, input_dir, output_dir).release() as release:
        ApplicationRebuild(
            release, Scope.of(spark, applications, "lapp_id")
        ).publish_applicants()
    return release.read("applicant_dataset")


def process_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    applications: Keys = None,
) -> DataFrame:
    """Rebuild the bureau pull and stage records for `applications`, defaulting to those in the change queue."""
    with Warehouse(spark, input_dir, output_dir).release() as release:
        if applications is None:
            applications = changed_applications(release.read("data_changes"))
        ApplicationRebuild(
            release, Scope.of(spark, applications, "lapp_id")
        ).publish_processes()
    return release.read("process_dataset")


def application_text_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot the channel, marketing, profile and bureau text attributes of live applications into columns."""
    return fields.get_live_applications(
        read_table(spark, input_dir, "lapp_meta"), fields.TEXT_FIELDS
    )


def application_typed_fields(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Parse the free-text amounts, scores, dates and flags of live applications into validated, typed columns."""
    return fields.get_live_applications(
        read_table(spark, input_dir, "lapp_meta"), fields.build_typed_fields(as_of)
    )


def funnel_milestones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the time each application first reached each funnel stage and status."""
    return events.compute_milestones(read_table(spark, input_dir, "process_turnaround"))


def stage_turnaround(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each application's entry, pickup and exit times for appraisal, decisioning, operations and approval."""
    return events.compute_stage_times(
        read_table(spark, input_dir, "process_turnaround")
    )


def bureau_pulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return deduplicated paid credit bureau pulls with their cost, for invoice reconciliation."""
    return events.deduplicate_bureau_pulls(
        read_table(spark, input_dir, "process_turnaround")
    )


def verification_steps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each live application's active operations process and its three vendor checks."""
    applications = fields.get_live_applications(
        read_table(spark, input_dir, "lapp_meta"), verification.ACCOUNT_LINK
    )
    return verification.with_verifications(
        applications, *read_tables(spark, input_dir, "sublan", "sublan_collection")
    )


def bureau_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each applicant's outstanding housing, card and other debt as reported by the credit bureau."""
    return bureau.outstanding_debt(read_table(spark, input_dir, "credit_accounts"))


def assign_squads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Route each application to a delivery squad by type, falling back to scheme and then city."""
    return squads.route_to_squads(
        *read_tables(spark, input_dir, "lapp_meta", "lookup_meta")
    )


def shift_date_keys(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    shift_days: int = 15,
    lookback_days: int = 30,
) -> DataFrame:
    """Shift each application's date key forward by its retention period and flag dates in the lookback window."""
    return project(
        pivot_attribute_values(
            read_table(spark, input_dir, "lapp_meta"),
            attributes_from_keys("lapp_date", coll_id="lapp"),
        ),
        "object_id AS lapp_id",
        "lapp_date",
        shifted_date=shift_day_key("lapp_date", shift_days),
        in_lookback=within_lookback(year_first_date("lapp_date"), as_of, lookback_days),
    )


def application_edit_trail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the audit trail of attribute writes: editor, old and new values, stage at write time and next stage."""
    return trail.build_edit_trail(
        *read_tables(spark, input_dir, "lapp_meta", "process_turnaround")
    )
