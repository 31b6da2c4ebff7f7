"""Snapshots of the monthly and latest-month tables, bucketed by loan for loan-level analysis.

The published tables are stored by month and as incremental patches, which suits monthly reports and small refreshes.
Every join or aggregation by loan has to shuffle them, whereas a snapshot incurs that shuffle only once.
"""

import math
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from duebook.functions.dates import epoch_month
from duebook.functions.numbers import sum_money
from duebook.operators.frames import with_columns, project, summarise
from duebook.session import run_concurrently
from duebook.sources.buckets import read_bucketed, write_bucketed
from duebook.sources.warehouse import Release, Warehouse

SNAPSHOT_TABLES = ("loan_monthly_obs", "loan_dataset")
RECENT_MONTHS = 12
# A single task sorts an entire bucket, including every column of the monthly table.
ROWS_PER_BUCKET = 150_000

_LATEST_SNAPSHOT = "loan_snapshot"


def take_snapshot(warehouse: Warehouse, buckets: int | None = None) -> None:
    """Write bucketed copies of `SNAPSHOT_TABLES` from a single release. By default, table size sets the bucket count."""
    version = uuid4().hex
    with warehouse.release(_LATEST_SNAPSHOT, version) as release:
        buckets = buckets or _compute_bucket_count(release)

        def copy_table(name: str) -> None:
            write_bucketed(
                release.read(name),
                _folder(warehouse, version, name),
                "sublan_id",
                buckets,
                ["obs_month"],
            )

        run_concurrently(
            warehouse.spark, *(partial(copy_table, name) for name in SNAPSHOT_TABLES)
        )


def get_snapshot_paths(warehouse: Warehouse) -> list[str]:
    """Return the path of each of the `SNAPSHOT_TABLES` in the latest snapshot."""
    if (version := warehouse.position(_LATEST_SNAPSHOT)) is None:
        raise LookupError(
            f"No snapshot of the loan tables has been taken in {warehouse.output_dir}"
        )
    return [_folder(warehouse, version, name) for name in SNAPSHOT_TABLES]


def read_snapshot(warehouse: Warehouse) -> list[DataFrame]:
    """Read the `SNAPSHOT_TABLES` from the latest snapshot."""
    return [
        read_bucketed(warehouse.spark, path) for path in get_snapshot_paths(warehouse)
    ]


def build_loan_history_summary(monthly: DataFrame, latest: DataFrame) -> DataFrame:
    """Return each loan's current position with a summary of its history. Needs no shuffle when run on a snapshot."""
    position_columns = ("sublan_id", "obs_month", "closing_principal", "dpd_days")
    history = project(
        monthly,
        "sublan_id",
        "bank_receipts",
        then_start="obs_start",
        then_dpd="dpd_days",
    )
    months_ago = f"{epoch_month('obs_start')} - {epoch_month('then_start')}"
    return summarise(
        with_columns(
            latest.select(*position_columns, "obs_start")
            .hint("merge")
            .join(history, "sublan_id"),
            age=months_ago,
        ),
        position_columns,
        months_observed="count(*)",
        months_overdue="count_if(then_dpd > 0)",
        months_worse="count_if(then_dpd > dpd_days)",
        worst_dpd_days="max(then_dpd)",
        recent_worst_dpd_days=f"max(IF(age < {RECENT_MONTHS}, then_dpd, NULL))",
        months_since_overdue="min(IF(then_dpd > 0, age, NULL))",
        recent_receipts=sum_money(f"IF(age < {RECENT_MONTHS}, bank_receipts, 0)"),
    )


def _compute_bucket_count(release: Release) -> int:
    min_buckets = math.ceil(release.read("loan_monthly_obs").count() / ROWS_PER_BUCKET)
    return max(min_buckets, int(release.spark.conf.get("spark.sql.shuffle.partitions")))


def _folder(warehouse: Warehouse, version: str, name: str) -> str:
    return f"{warehouse.output_dir}/_snapshots/{version}/{name}"
