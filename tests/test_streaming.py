"""Test that streaming jobs produce the same tables regardless of input batching or interruptions."""

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from duebook.plans.retention.jobs import prune_revisions
from duebook.sources.warehouse import Release, Warehouse
from duebook.streaming import jobs
from tests.building import (
    make_application_rows,
    make_attribute_rows,
    make_change_queue_rows,
    make_instalment_legs,
    make_post_change,
    make_receipt_legs,
    rows,
)
from tests.comparing import assert_matches_sql
from tests.odd_rows import generate_edge_case_tables


def fail_on_next_publish(monkeypatch, after_publishing: bool) -> None:
    original_publish = Release.publish

    def failing_publish(release: Release) -> None:
        monkeypatch.setattr(Release, "publish", original_publish)
        if after_publishing:
            original_publish(release)
        raise InterruptedError

    monkeypatch.setattr(Release, "publish", failing_publish)


@pytest.mark.parametrize(
    ("job", "source", "after_publishing"),
    [
        (jobs.stream_attribute_upsert, "lapp_meta", True),
        (jobs.stream_loan_balances, "loan_entries", False),
        (jobs.stream_application_stage, "process_turnaround", True),
        (jobs.stream_post_snapshot, "post_changes", False),
        (jobs.stream_post_change_log, "post_changes", True),
    ],
)
def test_output_matches_sql_after_out_of_order_batches_and_restart(
    spark, extract, output_dir, monkeypatch, job, source, after_publishing
):
    records = generate_edge_case_tables(seed=2)[source]
    Random(0).shuffle(records)
    job(spark, extract.add(**{source: records[0::3]}).path, output_dir)
    extract.add(**{source: records[1::3]}).add(**{source: records[2::3]})

    fail_on_next_publish(monkeypatch, after_publishing)
    with pytest.raises(StreamingQueryException):
        job(spark, extract.path, output_dir, files_per_batch=1)

    assert_matches_sql(
        job(spark, extract.path, output_dir, files_per_batch=1),
        extract.path,
        job.__name__,
    )


def test_processes_late_file_with_old_modification_time(spark, extract, output_dir):
    jobs.stream_loan_balances(
        spark,
        extract.add(loan_entries=make_receipt_legs("A", "2021-06-01", 10)).path,
        output_dir,
    )
    ledger_dir = Path(extract.path) / "loan_entries.parquet"
    existing_files = set(ledger_dir.iterdir())
    extract.add(loan_entries=make_receipt_legs("A", "2020-01-01", 5))
    (late_file,) = set(ledger_dir.iterdir()) - existing_files
    os.utime(late_file, (10**9, 10**9))
    assert rows(
        jobs.stream_loan_balances(spark, extract.path, output_dir), "bank_receipts"
    ) == [(15,)]


def test_late_duplicate_does_not_restore_pruned_revision(spark, extract, output_dir):
    changes = [
        make_post_change(
            n, "insert", f"2021-01-0{n} 12:00", post_parent=9, post_type="revision"
        )
        for n in range(1, 5)
    ]
    prune_revisions(spark, extract.add(post_changes=changes).path, output_dir)
    posts_df = jobs.stream_post_snapshot(
        spark, extract.add(post_changes=changes[:1]).path, output_dir
    )
    assert rows(posts_df, "post_id") == [(2,), (3,), (4,)]


def test_refreshes_only_queued_loans_and_logs_each_refresh_once(
    spark, extract, output_dir, monkeypatch
):
    ledger_rows = [
        row
        for loan_id in "ABC"
        for row in make_instalment_legs(loan_id, "2021-12-01", 90, 10)
    ]
    extract.add(
        loan_entries=ledger_rows,
        data_changes=make_change_queue_rows("sublan", "A", "B", "A", "LAN"),
    )
    fail_on_next_publish(monkeypatch, after_publishing=True)
    with pytest.raises(StreamingQueryException):
        jobs.stream_refresh_loans(spark, extract.path, output_dir)

    backdated_receipts = make_receipt_legs("A", "2021-12-01", 100) + make_receipt_legs(
        "B", "2021-12-01", 100
    )
    extract.add(
        loan_entries=backdated_receipts,
        data_changes=make_change_queue_rows("sublan", "A"),
    )
    loans_df = jobs.stream_refresh_loans(spark, extract.path, output_dir)

    assert rows(loans_df, "sublan_id", "dpd_days", "month_rows", "total_receipts") == [
        ("A", 0, 1, 100),
        ("B", 30, 1, 0),
    ]
    refresh_log_df = Warehouse(spark, extract.path, output_dir).read("loan_refresh_log")
    assert rows(refresh_log_df, "sublan_id") == [("A",), ("A",), ("B",)]


def test_archived_application_keeps_previously_published_rows(
    spark, extract, output_dir
):
    extract.add(
        lapp_meta=make_application_rows("A", full_name="old")
        + make_application_rows("B", full_name="old")
    )
    jobs.stream_refresh_applications(
        spark,
        extract.add(data_changes=make_change_queue_rows("lapp", "A", "B")).path,
        output_dir,
    )

    updates = [
        row
        for lapp_id in "AB"
        for row in make_attribute_rows(
            lapp_id, "lapp", stamp="2021-06-01", full_name="new", lapp_stage="cpv"
        )
    ]
    extract.add(
        lapp_meta=updates + make_attribute_rows("A", "lapp", is_archived="yes"),
        data_changes=make_change_queue_rows("lapp", "A", "B", "C"),
    )
    refreshed_df = jobs.stream_refresh_applications(spark, extract.path, output_dir)

    assert rows(refreshed_df, "lapp_id", "current_stage", "full_name") == [
        ("A", None, "old"),
        ("B", "cpv", "new"),
    ]


def test_dequeues_changes_atomically_with_publish_and_keeps_later_changes(
    spark, extract, output_dir, monkeypatch
):
    extract.add(
        loan_entries=make_instalment_legs("L", "2021-11-01", 90, 10),
        lapp_meta=make_application_rows("A")
        + make_application_rows("old", is_archived="yes"),
        data_changes=make_change_queue_rows("sublan", "L", "L", "LAN", "unknown")
        + make_change_queue_rows("lapp", "A", "old")
        + make_change_queue_rows("post", "L"),
    )
    warehouse = Warehouse(spark, extract.path, output_dir)
    fail_on_next_publish(monkeypatch, after_publishing=True)
    with pytest.raises(StreamingQueryException):
        jobs.drain_change_queue(spark, extract.path, output_dir)
    extract.add(data_changes=make_change_queue_rows("lapp", "A"))
    assert rows(warehouse.read("data_changes"), "object_type", "object_id") == [
        ("lapp", "A"),
        ("post", "L"),
    ]

    assert rows(jobs.drain_change_queue(spark, extract.path, output_dir)) == [
        ("lapp", "A", "refreshed", 2, 0, 2),
        ("lapp", "old", "skipped", 1, 0, 0),
        ("post", "L", "ignored", 0, 1, 0),
        ("sublan", "L", "refreshed", 2, 0, 3),
        ("sublan", "LAN", "skipped", 1, 0, 0),
        ("sublan", "unknown", "empty", 1, 0, 0),
    ]
    assert rows(warehouse.read("loan_refresh_log"), "sublan_id") == [
        ("L",),
        ("unknown",),
    ]
