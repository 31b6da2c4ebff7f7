"""Month-end job entry points. With `rebuild=False`, jobs use the tables in `output_dir` and read no source data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.clock import AS_OF
from duebook.operators.scope import FULL_SCOPE
from duebook.plans.applications.publishing import ApplicationRebuild
from duebook.plans.loans.jobs import publish_monthly
from duebook.plans.loans.timeline import LoanTasks
from duebook.plans.monthend.reports import build_reports
from duebook.plans.monthend.snapshot import (
    read_snapshot,
    take_snapshot,
    build_loan_history_summary,
)
from duebook.plans.monthend.submission import build_bureau_records
from duebook.session import run_concurrently, spread_over
from duebook.sources.scratch import materialise
from duebook.sources.warehouse import Release, Warehouse


def _publish_loans(release: Release, as_of: date) -> None:
    publish_monthly(release, release.read("loan_entries"), FULL_SCOPE, as_of)


def month_end_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    rebuild: bool = True,
) -> DataFrame:
    """Write six reports from the published loan tables and return the principal-at-risk report."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    if rebuild:
        with warehouse.release() as release:
            _publish_loans(release, as_of)
    with warehouse.release() as release:
        monthly = release.read("loan_monthly_obs")
        tasks = LoanTasks.sharing(spark, monthly.count())
        with spread_over(spark, tasks.count):
            reports = build_reports(monthly, release.read("loan_dataset"), tasks)
            run_concurrently(
                spark,
                *(partial(release.overwrite, name, df) for name, df in reports.items())
            )
    return release.read("principal_at_risk")


def bureau_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    rebuild: bool = True,
) -> DataFrame:
    """Write the credit bureau submission, quarantine incomplete records in `bureau_review`, and return all records."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    if rebuild:
        with warehouse.release() as release:
            run_concurrently(
                spark,
                partial(_publish_loans, release, as_of),
                ApplicationRebuild(release).publish_applicants,
            )
    with warehouse.release() as release:
        tables = map(
            release.read, ("loan_monthly_obs", "loan_dataset", "applicant_dataset")
        )
        records = materialise(build_bureau_records(*tables))
        release.overwrite(
            "bureau_submission", records.filter("problem IS NULL").drop("problem")
        )
        release.overwrite("bureau_review", records.filter("problem IS NOT NULL"))
    return records


def loan_track_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    rebuild: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Take a bucketed snapshot of the loan tables and compare each loan's current position with its history."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    if rebuild:
        with warehouse.release() as release:
            _publish_loans(release, as_of)
    take_snapshot(warehouse, buckets)
    return build_loan_history_summary(*read_snapshot(warehouse))
