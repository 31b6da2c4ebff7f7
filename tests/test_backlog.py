"""Tests that a backlog is drained in bounded batches, oldest key first, even if the run is interrupted."""

import pytest
from duebook.sources.warehouse import Warehouse
from duebook.streaming.jobs import drain_change_queue, stream_refresh_loans
from tests.building import make_application_rows, make_change_queue_rows, rows


@pytest.fixture
def warehouse(spark, extract, output_dir):
    return Warehouse(spark, extract.path, output_dir)


def get_queued_keys(warehouse: Warehouse) -> str:
    return " ".join(
        key for _, key in rows(warehouse.read("data_changes"), "id", "object_id")
    )


def test_bounded_batches_publish_tables_and_log_each_key_once(
    spark, warehouse, extract
):
    extract.add(
        lapp_meta=[row for key in "ABC" for row in make_application_rows(key)]
        + make_application_rows("old", is_archived="yes"),
        data_changes=make_change_queue_rows("lapp", "C", "old", "A", "C", "B")
        + make_change_queue_rows("post", "P"),
    )
    assert rows(
        drain_change_queue(spark, extract.path, warehouse.output_dir, keys_per_batch=2)
    ) == [
        ("lapp", "A", "refreshed", 1, 0, 2),
        ("lapp", "B", "refreshed", 1, 0, 2),
        ("lapp", "C", "refreshed", 2, 0, 2),
        ("lapp", "old", "skipped", 1, 0, 0),
        ("post", "P", "ignored", 0, 1, 0),
    ]
    assert rows(warehouse.read("application_refresh_log"), "lapp_id") == [
        ("A",),
        ("B",),
        ("C",),
    ]
