"""Entry points for the retention jobs.

The archiving jobs take a `cutoff` date, derived from `now` by default, and an optional `limit`
on the number of objects per run. They return the archive rows for their retention rule.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.clock import NOW
from duebook.operators.attributes import unpack_attributes, with_parsed_items
from duebook.operators.scope import Keys, Scope
from duebook.plans.retention import (
    archive,
    audit,
    erasure,
    marketing,
    orphans,
    policy,
    revisions,
)
from duebook.sources.scratch import materialise, removing_steps
from duebook.sources.warehouse import Warehouse

# Pre-existing archive tables included in the source extract.
PRIOR_LEADS = "prior_lead_archive"
PRIOR_APPLICATIONS = "prior_lapp_archive"


def _apply_retention_rule(
    warehouse: Warehouse, rule: policy.Rule, now: datetime, limit: int | None
) -> DataFrame:
    with removing_steps(warehouse.spark), warehouse.release() as release:
        archive.retire_applications(release, [rule], now, limit)
    records = release.read("lapp_archive")
    return records.filter(records.lapp_stage == rule.stage)


def archive_incomplete_applications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
    cutoff: date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Archive abandoned applications as JSON and flag them in the application table."""
    rule = policy.incomplete_rule(now, cutoff)
    return _apply_retention_rule(
        Warehouse(spark, input_dir, output_dir), rule, now, limit
    ).drop("purged_rows")


def archive_rejected_applications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
    cutoff: date | None = None,
    limit: int | None = None,
    flag_table: bool = False,
) -> DataFrame:
    """Archive old rejected applications as JSON. The application table is updated only if `flag_table` is set."""
    rule = policy.rejected_rule(now, cutoff, flag_table)
    return _apply_retention_rule(
        Warehouse(spark, input_dir, output_dir), rule, now, limit
    ).drop("purged_rows")


def purge_junk_applications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
    cutoff: date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Delete inactive junk applications, leaving only an archive stub. The personal-data table is not modified."""
    stubs = _apply_retention_rule(
        Warehouse(spark, input_dir, output_dir),
        policy.junk_rule(now, cutoff),
        now,
        limit,
    )
    return stubs.selectExpr(
        "lapp_id", "lapp_date", "stamp", "lapp_stage", "purged_rows AS removed_rows"
    )


def application_retention_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Apply the rejected, junk and incomplete retention rules in one run and return the remaining `lapp_meta` rows."""
    rules = [
        policy.rejected_rule(now),
        policy.junk_rule(now),
        policy.incomplete_rule(now),
    ]
    with removing_steps(spark), Warehouse(
        spark, input_dir, output_dir
    ).release() as release:
        archive.retire_applications(release, rules, now)
    return release.read("lapp_meta").drop("updated_by")


def ingest_attribute_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest new `lapp_meta` files into the store in `output_dir`, apply retention, and return the store.

    The store tracks ingested files, so no file is loaded twice and earlier deletes and flag updates are preserved.
    """
    return application_retention_run(spark, input_dir, output_dir, now)


def start_afresh(
    spark: SparkSession, input_dir: str, output_dir: str, table: str
) -> DataFrame:
    """Discard the published changes to a source `table` after a full refresh of that table in the extract."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    warehouse.start_afresh(table)
    return warehouse.read(table)


def archive_leads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
    cutoff: date = policy.LEAD_CUTOFF,
    limit: int | None = None,
) -> DataFrame:
    """Archive old leads as JSON and publish the lead table with those leads flagged as archived."""
    with removing_steps(spark), Warehouse(
        spark, input_dir, output_dir
    ).release() as release:
        archive.retire_leads(release, cutoff, now, limit)
    return release.read("lead_archive")


def lead_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
    cutoff: date = policy.LEAD_CUTOFF,
) -> DataFrame:
    """Archive old leads and return the lead table, with each lead's date, latest timestamp and archived flag."""
    with removing_steps(spark), Warehouse(
        spark, input_dir, output_dir
    ).release() as release:
        archive.retire_leads(release, cutoff, now)
    return release.read("lead_dataset")


def restore_archived_applications(
    spark: SparkSession, input_dir: str, output_dir: str, applications: Keys = None
) -> DataFrame:
    """Unpack the archive in `output_dir` into attribute rows, optionally filtered to the given `applications`."""
    records = Warehouse(spark, input_dir, output_dir).read("lapp_archive")
    selected = Scope.of(spark, applications, "lapp_id").narrow(records, "lapp_id")
    return unpack_attributes(selected, "lapp_id", "lapp_meta")


def restore_archived_leads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    leads: Keys = None,
    table: str = PRIOR_LEADS,
) -> DataFrame:
    """Unpack a lead archive into attribute rows and quarantine unparseable records in `lead_archive_review`.

    `table` is either the archive from the source extract (the default) or `lead_archive`, written by `archive_leads`.
    """
    scope = Scope.of(spark, leads, "lead_id")
    with Warehouse(spark, input_dir, output_dir).release() as release:
        records = with_parsed_items(
            scope.narrow(release.read(table), "lead_id"), "lead_meta"
        )
        records = materialise(
            records.withColumn("lead_meta", expr("IF(items IS NULL, lead_meta, NULL)"))
        )
        release.replace(
            "lead_archive_review",
            records.filter("items IS NULL").drop("items"),
            scope.keys,
        )
    return records.selectExpr("lead_id AS object_id", "inline(items)")


def lead_archive_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = PRIOR_LEADS,
) -> DataFrame:
    """Reconcile a lead archive with the live store, reporting missing or unparseable records and leftover rows."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    audited = audit.reconcile_leads(warehouse.read(table), warehouse.read("lead_meta"))
    return audited.selectExpr("object_id AS lead_id", *audit.AUDIT_COLUMNS)


def application_archive_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = PRIOR_APPLICATIONS,
) -> DataFrame:
    """Reconcile an application archive with the live store to find missing records, partial purges and leftover rows.

    `table` is either the archive from the source extract (the default) or `lapp_archive`, written by the retention jobs.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    audited = audit.reconcile_applications(
        warehouse.read(table), warehouse.read("lapp_meta")
    )
    return audited.selectExpr("object_id AS lapp_id", *audit.AUDIT_COLUMNS)


def erase_retention_leftovers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
    table: str = PRIOR_APPLICATIONS,
) -> DataFrame:
    """Erase the live attributes of purged and safely archived applications, and hold uncertain cases for review.

    The store is compacted, so it contains no logically deleted rows. Folders that earlier jobs wrote for it in the
    same `output_dir` are listed in `folders_to_delete`. duebook never deletes another run's output, so erasure is
    complete only after you delete them. Returns the action taken for each application in `application_archive_audit`.
    """
    with removing_steps(spark), Warehouse(
        spark, input_dir, output_dir
    ).release() as release:
        return erasure.erase_leftovers(release, release.read(table), now)


def sweep_orphan_applications(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Delete applications with no ID attribute from the tables in `output_dir` and return them."""
    with Warehouse(spark, input_dir, output_dir).release() as release:
        return orphans.remove_orphans(release)


def prune_revisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
    keep: int = revisions.REVISIONS_TO_KEEP,
) -> DataFrame:
    """Move old revisions to the backup table while their parent has more than `keep` newer children."""
    with Warehouse(spark, input_dir, output_dir).release() as release:
        revisions.prune(release, now, keep)
    return release.read("revision_backup").select(
        "post_id", "post_parent", "post_date", "post_name", "post_title"
    )


def expire_marketing_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Publish the names of expired marketing tables and a registry that excludes them. No tables are dropped."""
    with Warehouse(spark, input_dir, output_dir).release() as release:
        return marketing.expire(release, now)
