"""Entry points for the streaming jobs.

Each job processes the files added to its source table since its last run with the same
`output_dir`, at most `files_per_batch` per micro-batch, and then returns the cumulative result.

When many rows aggregate to one key, such as legs to a loan, the running aggregate is kept in Spark's
state store. When there are nearly as many keys as rows, that state would duplicate the published
table, so each micro-batch is merged with the table's existing rows instead.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from duebook.clock import NOW
from duebook.functions.dates import minutes_between
from duebook.functions.numbers import sum_money
from duebook.functions.text import literal
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import missing_from, restrict
from duebook.plans.changes import posts, queue
from duebook.sources.extract import read_table, stream_table
from duebook.sources.warehouse import Release, Warehouse
from duebook.streaming import summaries
from duebook.streaming.backlog import work_off_backlog
from duebook.streaming.refresh import APPLICATIONS, LOANS, TARGETS, refresh
from duebook.streaming.sink import process_available_batches


def stream_refresh_loans(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Rebuild the queued loans in the monthly, latest-month and drawdown tables, and summarise each loan."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    refresh(warehouse, [LOANS], now, files_per_batch)
    month_totals_df = summarise(
        warehouse.read("loan_monthly_obs"),
        ["sublan_id"],
        month_rows="count(*)",
        receipts=sum_money("bank_receipts"),
    )
    drawdown_counts_df = summarise(
        warehouse.read("drawdown_dataset"), ["sublan_id"], drawdown_rows="count(*)"
    )
    return project(
        warehouse.read("loan_dataset")
        .join(month_totals_df, "sublan_id")
        .join(drawdown_counts_df, "sublan_id", "left"),
        "sublan_id",
        "obs_month",
        "loan_product",
        "customer_id",
        "loan_status",
        "closing_principal",
        "closing_all_dues",
        "dpd_days",
        "dpd",
        "dpd_movement",
        "nach_status",
        "month_rows",
        drawdown_rows="coalesce(drawdown_rows, 0)",
        total_receipts="receipts",
    )


def stream_refresh_applications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Rebuild the queued applications in the application, personal-data and process tables, and summarise each."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    refresh(warehouse, [APPLICATIONS], now, files_per_batch)
    applications_df = warehouse.read("application_dataset").join(
        warehouse.read("applicant_dataset"), "lapp_id", "left"
    )
    process_totals_df = summarise(
        warehouse.read("process_dataset"),
        ["lapp_id"],
        process_rows="count(*)",
        cost="sum(cost)",
    )
    return project(
        applications_df.join(process_totals_df, "lapp_id", "left"),
        "lapp_id",
        "current_stage",
        "current_status",
        "req_amount",
        "process_id",
        "last_activity_dt",
        "cc_current_outstanding",
        "outbound_calling_count",
        "dataset_timestamp",
        "full_name",
        "mobile_number",
        process_rows="coalesce(process_rows, 0)",
        bureau_cost="coalesce(cost, 0)",
    )


def drain_change_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
    files_per_batch: int | None = None,
    keys_per_batch: int | None = None,
) -> DataFrame:
    """Rebuild and dequeue every queued loan and application, and return the outcome for each key.

    The queue is batched by file or, if `keys_per_batch` is set, by at most that many keys of one type, oldest first.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    if keys_per_batch is None:
        refresh(warehouse, list(TARGETS), now, files_per_batch)
    else:
        work_off_backlog(warehouse, now, keys_per_batch)
    published_key_dfs = (
        project(warehouse.read(table), object_type=literal(object_type), object_id=key)
        for object_type, (key, tables) in TARGETS.items()
        for table in tables
    )
    received_df = read_table(spark, input_dir, "data_changes")
    pending_df = warehouse.read("data_changes")
    return queue.outcomes(
        received_df,
        pending_df,
        reduce(DataFrame.union, published_key_dfs),
        warehouse.read("lapp_meta"),
    )


def _upsert_streaming_aggregate(
    warehouse: Warehouse, table: str, agg_df: DataFrame, key: list[str]
) -> DataFrame:
    """Upsert the aggregate rows that each micro-batch updates, without reading the rest of the table."""
    process_available_batches(
        warehouse,
        table,
        agg_df,
        lambda release, updates_df: release.upsert(table, updates_df, key),
        "update",
    )
    return warehouse.read(table)


def _read_published_rows(
    release: Release, table: str, batch: DataFrame, key: list[str]
) -> DataFrame | None:
    """Read the published rows matching the batch's keys. The key range filter lets the scan skip older files."""
    published_df = release.find(table)
    if published_df is None:
        return None
    min_key, max_key = batch.selectExpr(f"min({key[0]})", f"max({key[0]})").first()
    return restrict(
        published_df.filter(published_df[key[0]].between(min_key, max_key)),
        batch.select(*key).distinct(),
        key,
    )


def _union_with_published(
    release: Release, table: str, batch: DataFrame, key: list[str]
) -> DataFrame:
    """Union the batch with the published rows matching its keys."""
    published_df = _read_published_rows(release, table, batch, key)
    return batch if published_df is None else published_df.unionByName(batch)


def stream_attribute_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert application attributes into a table of current values. Late data never overwrites a newer value."""
    table = "application_attributes"
    key = summaries.ATTRIBUTE_KEY

    def merge_batch(release: Release, batch: DataFrame) -> None:
        combined_df = _union_with_published(
            release, table, summaries.to_attribute_summaries(batch), key
        )
        release.upsert(table, summaries.merge_attribute_summaries(combined_df), key)

    warehouse = Warehouse(spark, input_dir, output_dir)
    process_available_batches(
        warehouse,
        table,
        stream_table(spark, input_dir, "lapp_meta", files_per_batch),
        merge_batch,
    )
    return warehouse.read(table)


def stream_loan_balances(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each loan's principal, dues, receipts and status from new ledger legs."""
    agg_df = summaries.aggregate_loan_balances(
        stream_table(spark, input_dir, "loan_entries", files_per_batch)
    )
    return _upsert_streaming_aggregate(
        Warehouse(spark, input_dir, output_dir), "loan_balances", agg_df, ["sublan_id"]
    )


def stream_application_stage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each application's current stage from out-of-order events, and return it with its idle time."""
    agg_df = summaries.aggregate_application_stages(
        stream_table(spark, input_dir, "process_turnaround", files_per_batch)
    )
    stages_df = _upsert_streaming_aggregate(
        Warehouse(spark, input_dir, output_dir),
        "application_stages",
        agg_df,
        ["lapp_id"],
    )
    return with_columns(
        stages_df,
        idle_minutes=f"greatest({minutes_between('changed_at', literal(now))}, 0)",
    )


def stream_post_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply the CDC feed of inserts, updates and deletes to the table of current posts."""

    def apply_changes(release: Release, changes_df: DataFrame) -> None:
        combined_df = _union_with_published(
            release, "last_post_changes", changes_df, ["post_id"]
        )
        latest_df = release.upsert(
            "last_post_changes", posts.get_latest_changes(combined_df), ["post_id"]
        )
        release.replace(
            "posts",
            posts.get_active_posts(latest_df, release.find("revision_backup")),
            latest_df.select("post_id"),
        )

    warehouse = Warehouse(spark, input_dir, output_dir)
    process_available_batches(
        warehouse,
        "posts",
        stream_table(spark, input_dir, "post_changes", files_per_batch),
        apply_changes,
    )
    return warehouse.read("posts").select(
        "post_id",
        "change_id",
        "changed_at",
        "post_parent",
        "post_type",
        "post_date",
        "post_name",
        "post_title",
    )


def stream_post_change_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Log every insert, update and delete of an edited post, with its half-hour time bucket.

    Changes are deduplicated against the log itself, so duplicates are dropped however late they
    arrive and the stream remains stateless.
    """

    def append_to_log(release: Release, changes_df: DataFrame) -> None:
        logged_df = _read_published_rows(
            release, "post_change_log", changes_df, ["change_id"]
        )
        new_changes_df = missing_from(changes_df.distinct(), logged_df, ["change_id"])
        release.append("post_change_log", posts.build_edit_log(new_changes_df))

    warehouse = Warehouse(spark, input_dir, output_dir)
    process_available_batches(
        warehouse,
        "post_change_log",
        stream_table(spark, input_dir, "post_changes", files_per_batch),
        append_to_log,
    )
    return warehouse.read("post_change_log")
