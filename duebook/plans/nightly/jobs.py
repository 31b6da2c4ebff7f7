"""Entry point for the nightly run: retention, reseeding and a refresh of all loan and application tables."""

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from duebook.clock import NOW
from duebook.operators.frames import summarise
from duebook.plans.changes.jobs import queue_all_loans, queue_live_applications
from duebook.plans.intraday.sharding import keep_shards_current
from duebook.plans.retention import archive, orphans, policy, revisions
from duebook.sources.scratch import removing_steps
from duebook.sources.warehouse import Release, Warehouse
from duebook.streaming.refresh import APPLICATIONS, LOANS, refresh

REPORTED_TABLES = (
    "loan_monthly_obs",
    "loan_dataset",
    "drawdown_dataset",
    "lapp_archive",
    "lapp_meta",
    "lead_archive",
    "revision_backup",
)


def _remove_orphans_if_published(release: Release) -> None:
    if release.find("application_dataset") is not None:
        orphans.remove_orphans(release)


def nightly_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Run the nightly jobs in order and return the main tables' row counts. Each job sees earlier jobs' writes.

    Each job's release records the run timestamp. To resume an interrupted run, call this again with the same
    `now`: completed jobs are skipped and streams resume from their checkpoints. If the source tables are
    sharded, the final job merges the day's deliveries into the shards so that the next day's batches can skip them.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)

    def run_once(name: str, job: Callable[..., object], *args: object) -> None:
        if warehouse.position(f"nightly/{name}") != now.isoformat():
            with removing_steps(spark), warehouse.release(
                f"nightly/{name}", now.isoformat()
            ) as release:
                job(release, *args)

    run_once(
        "archive_rejected",
        archive.retire_applications,
        [policy.rejected_rule(now)],
        now,
    )
    run_once("prune_revisions", revisions.prune, now)
    run_once("purge_junk", archive.retire_applications, [policy.junk_rule(now)], now)
    run_once("reseed_loans", queue_all_loans)
    refresh(warehouse, [LOANS], now)
    run_once("archive_leads", archive.retire_leads, policy.LEAD_CUTOFF, now)
    run_once("sweep_orphans", _remove_orphans_if_published)
    run_once("reseed_applications", queue_live_applications)
    refresh(warehouse, [APPLICATIONS], now)
    run_once(
        "archive_incomplete",
        archive.retire_applications,
        [policy.incomplete_rule(now)],
        now,
    )
    run_once("shard_deliveries", keep_shards_current)

    row_counts = (
        summarise(
            warehouse.read(table), [], table_name=f"'{table}'", row_count="count(*)"
        )
        for table in REPORTED_TABLES
    )
    return reduce(DataFrame.unionByName, row_counts)
