"""Test that partition count, rather than partition size, grows with the loan book."""

import re

import pytest

from duebook.catalog import JOBS
from duebook.plans.loans import timeline
from duebook.session import spread_over
from duebook.sources.warehouse import Release
from tests.building import make_instalment_legs, get_physical_plan

WIDE_JOBS = [
    "nightly_run",
    "bureau_submission",
    "loan_monthly_obs",
    "loan_monthly_obs_narrow_dues",
    "loan_track_records",
    "month_end_reports",
    "loan_dataset",
]


@pytest.fixture
def large_book(spark, extract, monkeypatch, settings) -> int:
    """Populate the extract with a loan book that needs three partitions per core and return the partition count."""
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(timeline, "STRETCHES_PER_TASK", 12)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    extract.add(
        loan_entries=[
            row
            for n in range(num_partitions)
            for row in make_instalment_legs(f"L{n}", "2021-01-15", 90, 10)
        ]
    )
    return num_partitions


@pytest.fixture
def fewest_tasks(spark, extract, monkeypatch):
    """Return a function that runs a job until it is about to write `table`.

    The function returns the partition counts of a scan of `source` and of the shuffle with the fewest partitions.
    """
    original_overwrite = Release.overwrite

    def get_partition_counts(job_name: str, table: str, source: str) -> tuple[int, int]:
        def intercept_overwrite(release, name, df):
            if name != table:
                return original_overwrite(release, name, df)
            shuffle_partition_counts = re.findall(
                r"hashpartitioning\(.*, (\d+)\), [A-Z_]+", get_physical_plan(df)
            )
            raise InterruptedError(
                release.read(source).rdd.getNumPartitions(),
                min(map(int, shuffle_partition_counts)),
            )

        monkeypatch.setattr(Release, "overwrite", intercept_overwrite)
        with pytest.raises(InterruptedError) as exc_info:
            JOBS[job_name](spark, extract.path)
        return exc_info.value.args

    return get_partition_counts


def test_daily_aggregates_and_terms_use_as_many_partitions_as_windows(
    large_book, fewest_tasks
):
    assert (
        min(fewest_tasks("loan_monthly_obs", "loan_monthly_obs", "loan_entries"))
        >= large_book
    )


@pytest.mark.parametrize("table", ["loan_monthly_obs", "loan_dataset"])
def test_partitions_scale_with_loan_book_for_both_tables_in_release(
    large_book, fewest_tasks, table
):
    source = "loan_monthly_obs" if table == "loan_dataset" else "loan_entries"
    assert (
        min(fewest_tasks("loan_monthly_obs_narrow_dues", table, source)) >= large_book
    )


def test_report_partitions_scale_with_published_monthly_rows(large_book, fewest_tasks):
    assert (
        min(fewest_tasks("month_end_reports", "roll_rate_matrix", "loan_monthly_obs"))
        >= large_book
    )


def test_partitions_scale_with_loan_book_for_positions_built_from_ledger(
    large_book, fewest_tasks
):
    assert (
        min(fewest_tasks("loan_dataset", "loan_dataset", "loan_entries")) >= large_book
    )


def test_spread_over_preserves_session_config_even_after_failure(spark, settings):
    settings({"spark.sql.files.minPartitionNum": "5"})
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), spread_over(
        spark, 3 * spark.sparkContext.defaultParallelism
    ):
        assert spark.conf.getAll.items() > original_conf.items()
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_spread_over_is_noop_within_default_parallelism(spark):
    original_conf = spark.conf.getAll
    for num_partitions in (None, spark.sparkContext.defaultParallelism):
        with spread_over(spark, num_partitions):
            assert spark.conf.getAll == original_conf
