import os
import re
from pathlib import Path
from timeit import repeat
from types import SimpleNamespace

import pytest

from duebook.session import run_concurrently
from duebook.sources import warehouse as warehouse_module
from duebook.sources.extract import SchemaMismatch, validate_schema, read_table
from duebook.sources.scratch import materialise, removing_steps, new_scratch_path
from duebook.sources.warehouse import SourceFilesChanged, Warehouse
from tests.building import (
    Extract,
    make_change_queue_rows,
    make_df,
    get_physical_plan,
    rows,
)


@pytest.fixture
def warehouse(spark, extract, output_dir):
    return Warehouse(spark, extract.path, output_dir)


@pytest.fixture
def table(spark):
    return lambda **values: make_df(
        spark, "key STRING, value INT", list(values.items())
    )


@pytest.mark.parametrize(
    ("patches", "share"),
    [(30, 100), (1, 100), (30, 0)],
    ids=["patched", "merged", "rewritten"],
)
def test_keyed_writes_give_same_result_for_every_compaction_strategy(
    warehouse, table, monkeypatch, patches, share
):
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", patches)
    monkeypatch.setattr(warehouse_module, "MAX_PATCH_SHARE", share)
    with warehouse.release() as release:
        release.overwrite("t", table(a=1, b=1, c=1, d=1))
        release.replace("t", table(a=2), table(a=0, b=0).select("key"))
    with warehouse.release() as release:
        release.upsert("t", table(c=3, e=3), ["key"])
        release.delete("t", table(e=0).select("key"))
        release.append("t", table(b=4))
    assert rows(warehouse.read("t")) == [("a", 2), ("b", 4), ("c", 3), ("d", 1)]

    with warehouse.release() as release:
        release.delete("t", table(any=4).select("value"))
    assert rows(warehouse.read("t")) == [("a", 2), ("c", 3), ("d", 1)]


def test_small_upserts_keep_base_files_and_large_upserts_trigger_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", 1)
    large_df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "id", "xxhash64(id) AS value"
    )

    def get_data_files() -> set[str]:
        return {file for file in warehouse.read("t").inputFiles() if "/rows/" in file}

    with warehouse.release() as release:
        base_files = set(release.overwrite("t", large_df).inputFiles())
        for key in range(3):
            release.upsert("t", large_df.filter(f"id = {key}"), ["id"])
    assert base_files < get_data_files() and len(get_data_files()) == 2

    for _ in range(3):
        with warehouse.release() as release:
            written_files = set(release.upsert("t", large_df, ["id"]).inputFiles())
        assert (
            written_files <= get_data_files() == set(warehouse.read("t").inputFiles())
        )
        assert (
            spark.read.parquet(*get_data_files()).count()
            == warehouse.read("t").count()
            == 20_000
        )


def test_interrupted_job_commits_no_changes(warehouse, table):
    with warehouse.release("job", "first") as release:
        release.overwrite("left", table(a=1))
    with pytest.raises(InterruptedError), warehouse.release("job", "second") as release:
        release.upsert("left", table(a=2), ["key"])
        release.overwrite("right", table(a=2))
        raise InterruptedError

    assert rows(warehouse.read("left")) == [("a", 1)]
    assert warehouse.position("job") == "first"
    with pytest.raises(LookupError):
        warehouse.read("right")


def test_concurrent_write_conflict_rejects_later_commit(warehouse, table):
    with pytest.raises(FileExistsError), warehouse.release() as slow_release:
        slow_release.overwrite("t", table(slow=1))
        with warehouse.release() as fast_release:
            fast_release.overwrite("t", table(fast=1))
    assert rows(warehouse.read("t")) == [("fast", 1)]


def test_reader_snapshot_is_isolated_from_later_writes(warehouse, table):
    with warehouse.release() as release:
        release.overwrite("t", table(a=1))
    snapshot_df = warehouse.read("t")
    with warehouse.release() as release:
        release.overwrite("t", table(a=2))
    assert rows(snapshot_df) == [("a", 1)]


def test_position_is_read_from_latest_release(warehouse):
    for position in map(str, range(20)):
        with warehouse.release("job", position):
            pass
        assert warehouse.position("job") == position


def test_source_table_changes_persist_while_extract_is_append_only(warehouse, extract):
    def delete_object(object_id: str) -> None:
        with warehouse.release() as release:
            release.delete(
                "data_changes",
                release.read("data_changes")
                .filter(f"object_id = '{object_id}'")
                .select("id"),
            )

    extract.add(data_changes=make_change_queue_rows("lapp", "A", "B"))
    delete_object("A")
    extract.add(data_changes=make_change_queue_rows("lapp", "C", "D"))
    assert rows(warehouse.read("data_changes"), "object_id") == [("B",), ("C",), ("D",)]
    delete_object("C")
    assert rows(warehouse.read("data_changes"), "object_id") == [("B",), ("D",)]

    os.utime(next(Path(extract.path, "data_changes.parquet").iterdir()), (10**9, 10**9))
    with pytest.raises(SourceFilesChanged, match="start_afresh"):
        warehouse.read("data_changes")
    warehouse.start_afresh("data_changes")
    assert warehouse.read("data_changes").count() == 4


def test_file_arriving_during_job_is_ingested_exactly_once(warehouse, extract):
    extract.add(data_changes=make_change_queue_rows("lapp", "early"))
    with warehouse.release() as release:
        seen_ids_df = release.read("data_changes").select("id")
        extract.add(data_changes=make_change_queue_rows("lapp", "late"))
        release.delete("data_changes", seen_ids_df)
    assert rows(warehouse.read("data_changes"), "object_id") == [("late",)]


def test_new_files_are_detected_with_special_characters_in_paths(
    spark, tmp_path, output_dir
):
    extract = Extract(tmp_path / "in put+50%é").add(
        data_changes=make_change_queue_rows("lapp", "gone", "kept")
    )
    warehouse = Warehouse(spark, extract.path, output_dir)
    table_dir = Path(extract.path, "data_changes.parquet")
    with warehouse.release() as release:
        release.delete(
            "data_changes",
            release.read("data_changes").filter("object_id = 'gone'").select("id"),
        )
    parquet_bytes = max(table_dir.iterdir(), key=os.path.getsize).read_bytes()
    for num_copies, filename in enumerate(
        ["a b+c.parquet", "it's 100%25.parquet", "x; y=é.parquet"], 1
    ):
        (table_dir / filename).write_bytes(parquet_bytes)
        assert rows(warehouse.read("data_changes"), "object_id") == [
            ("gone",)
        ] * num_copies + [("kept",)] * (num_copies + 1)


def test_planning_time_for_5000_files_is_comparable_to_direct_read(
    spark, warehouse, extract
):
    with warehouse.release() as release:
        release.append(
            "data_changes",
            make_df(spark, "data_changes", make_change_queue_rows("lapp", "A")),
        )
    table_dir = Path(extract.path, "data_changes.parquet")
    empty_parquet_bytes = next(table_dir.iterdir()).read_bytes()
    for i in range(5_000):
        (table_dir / f"delivery-{i}.parquet").write_bytes(empty_parquet_bytes)
    baseline_seconds = min(
        repeat(
            lambda: read_table(spark, extract.path, "data_changes"), number=1, repeat=3
        )
    )
    assert (
        min(repeat(lambda: warehouse.read("data_changes"), number=1, repeat=3))
        < 3 * baseline_seconds + 1
    )


def test_patched_table_uses_broadcast_join_and_is_compacted_above_key_limit(
    spark, warehouse, plain_shuffles, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_REPLACED_KEYS", 10)
    with warehouse.release() as release:
        release.overwrite("t", spark.range(1_000))
        release.delete("t", spark.range(10))
        assert "BroadcastHashJoin" in get_physical_plan(release.read("t"))
        release.delete("t", spark.range(10, 11))
    assert (
        "Join" not in get_physical_plan(warehouse.read("t"))
        and warehouse.read("t").count() == 989
    )


def test_month_filter_prunes_partitions(spark, warehouse, capsys):
    monthly_df = make_df(
        spark,
        "obs_month STRING, sublan_id STRING",
        [("202101", "A"), ("202102", "A"), ("202102", "B")],
    )
    with warehouse.release() as release:
        release.overwrite("loan_monthly_obs", monthly_df)
        release.delete(
            "loan_monthly_obs", monthly_df.filter("sublan_id = 'B'").select("sublan_id")
        )
    february_df = warehouse.read("loan_monthly_obs").filter("obs_month = '202102'")
    assert rows(february_df) == [("202102", "A")]
    february_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*obs_month#\d+ = 202102", capsys.readouterr().out
    )


def test_schema_validation_reports_missing_and_mistyped_columns(spark, tmp_path):
    make_df(spark, "lapp_id STRING, current_bal DOUBLE", []).write.parquet(
        str(tmp_path / "credit_accounts.parquet")
    )
    with pytest.raises(
        SchemaMismatch, match="acct_type is missing.*current_bal is double"
    ):
        validate_schema(spark, str(tmp_path), "credit_accounts")


def test_materialise_writes_to_checkpoint_dir(spark, table):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri) for file in materialise(table(a=1)).inputFiles()
    )


def test_cleanup_removes_only_intermediate_results_created_inside_block(spark, table):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialise(table(a=1))
    paths_before = set(checkpoint_dir.iterdir())
    with removing_steps(spark):
        run_concurrently(
            spark, lambda: materialise(existing_df), lambda: materialise(existing_df)
        )
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "step")
