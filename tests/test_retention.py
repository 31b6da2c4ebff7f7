import json
from datetime import datetime, time, timedelta
from pathlib import Path
from random import Random

import pytest

from duebook.clock import NOW
from duebook.operators.attributes import ITEM_FIELDS
from duebook.plans.retention import jobs
from duebook.plans.retention.revisions import find_prunable_revisions
from duebook.sources.warehouse import Warehouse
from tests.building import (
    make_application_rows,
    make_attribute_rows,
    parse_date,
    make_event,
    make_df,
    parse_datetime,
    make_post_change,
    rows,
)


def make_old_application(lapp_id: str, stage: str, **overrides) -> list[dict]:
    return make_application_rows(
        lapp_id,
        lapp_stage=stage,
        **{"lapp_status": "no-offers", "lapp_datetime": "01-02-2021 10:00:00"}
        | overrides,
    )


def items(records: list[dict]) -> list[tuple]:
    return sorted(
        (
            (record["object_id"], *(record[field] for field in ITEM_FIELDS))
            for record in records
        ),
        key=repr,
    )


APPLICATIONS = {
    "abandoned": make_old_application("abandoned", "incomplete-application", note=None),
    "declined": make_old_application("declined", "rejected")
    + make_attribute_rows("declined", "co_applicant", lapp_id="other") * 2,
    "spam": make_old_application("spam", "junk"),
    "undated": make_old_application("undated", "junk", lapp_datetime="yesterday"),
}


@pytest.fixture
def warehouse(spark, extract, output_dir):
    extract.add(
        lapp_meta=[row for records in APPLICATIONS.values() for row in records],
        process_turnaround=[
            make_event(lapp_id, "2021-03-01 23:59") for lapp_id in APPLICATIONS
        ],
    )
    published_rows = [
        (lapp_id, "no", "stage", NOW) for lapp_id in (*APPLICATIONS, "orphan")
    ]
    schema = "lapp_id STRING, is_archived STRING, current_stage STRING, dataset_timestamp TIMESTAMP_NTZ"
    warehouse = Warehouse(spark, extract.path, output_dir)
    with warehouse.release() as release:
        release.overwrite(
            "applicant_dataset",
            release.overwrite(
                "application_dataset", make_df(spark, schema, published_rows)
            ),
        )
    return warehouse


def get_job_args(warehouse: Warehouse) -> tuple:
    return warehouse.spark, warehouse.input_dir, warehouse.output_dir


def test_retention_run_is_idempotent_and_archives_are_restorable(warehouse):
    jobs.application_retention_run(*get_job_args(warehouse))
    attributes_df = jobs.application_retention_run(*get_job_args(warehouse))

    assert rows(
        attributes_df.filter("object_id <> 'undated'"),
        "object_id",
        "meta_key",
        "meta_value",
    ) == [
        ("abandoned", "is_archived", "yes"),
        ("abandoned", "lapp_id", "abandoned"),
        ("declined", "is_archived", "yes"),
        ("declined", "lapp_id", "declined"),
    ]
    archive_rows = rows(
        warehouse.read("lapp_archive"), "lapp_id", "item_count", "purged_rows"
    )
    assert archive_rows == [("abandoned", 5, 0), ("declined", 6, 0), ("spam", 0, 4)]
    archived_flags = rows(
        warehouse.read("application_dataset"), "lapp_id", "is_archived"
    )
    assert archived_flags == [
        ("abandoned", "yes"),
        ("declined", "no"),
        ("orphan", "no"),
        ("undated", "no"),
    ]
    assert warehouse.read("applicant_dataset").count() == 5
    restored_df = jobs.restore_archived_applications(*get_job_args(warehouse))
    assert sorted(rows(restored_df), key=repr) == items(
        APPLICATIONS["abandoned"] + APPLICATIONS["declined"]
    )


def test_cutoff_is_inclusive_and_archived_keys_are_skipped(warehouse, extract):
    assert jobs.archive_rejected_applications(
        *get_job_args(warehouse), cutoff=parse_date("2021-02-28")
    ).isEmpty()
    initial_rows = rows(
        jobs.archive_rejected_applications(
            *get_job_args(warehouse), cutoff=parse_date("2021-03-01"), flag_table=True
        )
    )
    assert rows(
        warehouse.read("application_dataset").filter("is_archived = 'yes'"), "lapp_id"
    ) == [("declined",)]

    extract.add(
        lapp_meta=make_attribute_rows(
            "declined", "lapp", note="back in a newer extract"
        )
    )
    assert (
        rows(jobs.archive_rejected_applications(*get_job_args(warehouse)))
        == initial_rows
    )
    remaining_df = warehouse.read("lapp_meta").filter("object_id = 'declined'")
    assert rows(remaining_df, "meta_key") == [("is_archived",), ("lapp_id",), ("note",)]


def test_ingestion_is_idempotent_and_does_not_restore_deleted_rows(warehouse, extract):
    initial_rows = rows(
        jobs.ingest_attribute_deliveries(*get_job_args(warehouse)),
        "object_id",
        "meta_key",
    )
    late_rows = make_old_application("spam", "junk")
    extract.add(
        lapp_meta=late_rows + make_old_application("new", "junk"),
        process_turnaround=[make_event("new", "2021-03-01")],
    )
    expected = sorted(
        initial_rows + [(row["object_id"], row["meta_key"]) for row in late_rows]
    )
    for _ in range(2):
        assert (
            rows(
                jobs.ingest_attribute_deliveries(*get_job_args(warehouse)),
                "object_id",
                "meta_key",
            )
            == expected
        )
    assert rows(warehouse.read("lapp_archive"), "lapp_id") == [
        ("abandoned",),
        ("declined",),
        ("new",),
        ("spam",),
    ]


def test_orphans_are_deleted_from_both_published_tables(warehouse):
    assert rows(jobs.sweep_orphan_applications(*get_job_args(warehouse))) == [
        ("orphan", "stage", NOW)
    ]
    for table_name in ("application_dataset", "applicant_dataset"):
        assert rows(warehouse.read(table_name), "lapp_id") == [
            (lapp_id,) for lapp_id in APPLICATIONS
        ]


def test_archive_leads_with_limit_processes_oldest_first(spark, extract, output_dir):
    lead_dates = {
        "older": "20190101",
        "old": "2020-07-01 23:00:00",
        "recent": "20200702",
    }
    leads = {
        lead_id: make_attribute_rows(
            lead_id, "lead", lead_id=lead_id, lead_date=lead_date
        )
        for lead_id, lead_date in lead_dates.items()
    }
    extract.add(lead_meta=[row for records in leads.values() for row in records])

    assert rows(
        jobs.archive_leads(spark, extract.path, output_dir, limit=1), "lead_id"
    ) == [("older",)]
    assert rows(
        jobs.archive_leads(spark, extract.path, output_dir, limit=1), "lead_id"
    ) == [("old",), ("older",)]

    leads_df = jobs.lead_dataset(spark, extract.path, output_dir)
    assert rows(leads_df, "lead_date", "is_archived") == [
        (parse_date("2019-01-01"), "yes"),
        (parse_date("2020-07-01"), "yes"),
        (parse_date("2020-07-02"), "no"),
    ]
    restored_df = jobs.restore_archived_leads(
        spark, extract.path, output_dir, leads=["old"], table="lead_archive"
    )
    assert rows(restored_df) == items(leads["old"])


def test_prior_lead_archive_is_restored_and_audited(spark, extract, output_dir):
    # The payloads are synthetic, and most are deliberately malformed.
    item_json = r'{"meta_value": "a \"b\"\n\u00e9", "extra": [1], "coll_id": "Lead ", "coll_type": "form", "meta_key": "x"}'
    decoded_value = 'a "b"\né'
    malformed_payloads = [
        None,
        " ",
        item_json,
        f"[{item_json}, {{",
        f"[{item_json}]]",
        f"[{item_json}, null]",
        '["{}"]',
    ]
    payloads = {
        "gone": f"[{item_json}, {{}}]",
        "left": f"[{item_json}]",
        "sound": " [ ] ",
        "unmarked": "[]",
    }
    payloads |= {f"bad{i}": payload for i, payload in enumerate(malformed_payloads)}
    marked_ids = ("left", "lost", "sound")
    marker_rows = [
        row
        for lead_id in marked_ids
        for row in make_attribute_rows(
            lead_id, "lead", lead_id=lead_id, is_archived="Yes"
        )
    ]
    extract.add(
        prior_lead_archive=[
            {"lead_id": lead_id, "lead_meta": payload}
            for lead_id, payload in payloads.items()
        ],
        lead_meta=marker_rows
        + make_attribute_rows("left", "lead", x=decoded_value, y=None) * 2
        + make_attribute_rows("unmarked", "notes", x="1"),
    )

    assert rows(jobs.restore_archived_leads(spark, extract.path, output_dir)) == [
        ("gone", None, None, None, None),
        ("gone", "Lead ", "form", "x", decoded_value),
        ("left", "Lead ", "form", "x", decoded_value),
    ]
    review_df = Warehouse(spark, extract.path, output_dir).read("lead_archive_review")
    assert [
        payload for _, payload in rows(review_df, "lead_id", "lead_meta")
    ] == malformed_payloads
    assert rows(jobs.lead_archive_audit(spark, extract.path)) == [
        *((f"bad{i}", "unreadable", 0, 0, 0) for i in range(len(malformed_payloads))),
        ("gone", "archive_only", 2, 0, 0),
        ("left", "leftovers", 1, 4, 2),
        ("lost", "missing", 0, 0, 0),
        ("sound", "sound", 0, 0, 0),
        ("unmarked", "unmarked", 0, 1, 1),
    ]


def set_up_interrupted_runs(extract) -> None:
    """Add an application in each state that an interrupted archive or purge run can leave behind."""
    valid_payload = json.dumps(
        [
            {
                "coll_id": "LAPP",
                "coll_type": "form",
                "meta_key": "name",
                "meta_value": "Made Up",
            }
        ]
    )
    cases = {
        "trash": ("Junk ", None, {"lapp_stage": "junk", "name": "Made Up"}),
        "revived": ("junk", None, {"lapp_stage": "cpv"}),
        "purged": ("junk", None, None),
        "left": ("rejected", valid_payload, {"is_archived": "yes", "name": "Made Up"}),
        "unmarked": ("junk", valid_payload, {"is_archived": "no", "name": "Made Up"}),
        "edited": (
            "rejected",
            valid_payload,
            {"is_archived": "yes", "name": "Renamed"},
        ),
        "cut off": (
            "rejected",
            valid_payload[:-9],
            {"is_archived": "yes", "name": "Other"},
        ),
        "sound": (None, "[]", {"is_archived": "yes"}),
        "gone": (None, valid_payload, None),
    }
    for lapp_id, (stage, payload, live_attributes) in cases.items():
        record = {"lapp_id": lapp_id, "lapp_stage": stage, "lapp_meta": payload}
        extract.add(
            prior_lapp_archive=[record],
            lapp_meta=(
                make_application_rows(lapp_id, **live_attributes)
                if live_attributes
                else []
            ),
        )
    extract.add(
        lapp_meta=make_application_rows("lost", is_archived="yes")
        + make_attribute_rows("left", "lapp", name="Made Up")
    )


def test_leftovers_are_erased_only_without_data_loss(warehouse, extract):
    set_up_interrupted_runs(extract)
    audit_rows = rows(jobs.application_archive_audit(*get_job_args(warehouse)))
    erasure_rows = rows(jobs.erase_retention_leftovers(*get_job_args(warehouse)))
    assert [
        finding + outcome[1:]
        for finding, outcome in zip(audit_rows, erasure_rows, strict=True)
    ] == [
        ("cut off", "unreadable", 0, 1, 1, "held", 0, 3),
        ("edited", "leftovers", 1, 1, 1, "held", 0, 3),
        ("gone", "archive_only", 1, 0, 0, "none", 0, 0),
        ("left", "leftovers", 1, 2, 0, "cleared", 2, 2),
        ("lost", "missing", 0, 0, 0, "held", 0, 2),
        ("purged", "purged", 0, 0, 0, "none", 0, 0),
        ("revived", "unpurged", 0, 2, 2, "held", 0, 2),
        ("sound", "sound", 0, 0, 0, "none", 0, 2),
        ("trash", "unpurged", 0, 3, 3, "erased", 3, 0),
        ("unmarked", "unmarked", 1, 1, 0, "cleared", 2, 2),
    ]
    assert rows(warehouse.read("erasure_review")) == [
        finding
        for finding, outcome in zip(audit_rows, erasure_rows)
        if outcome[1] == "held"
    ]
    all_versions_df = warehouse.spark.read.parquet(
        f"{warehouse.output_dir}/lapp_meta/rows"
    )
    assert (
        all_versions_df.filter("meta_value = 'Made Up'").isEmpty()
        and warehouse.read("folders_to_delete").isEmpty()
    )

    states = dict(
        rows(
            jobs.application_archive_audit(*get_job_args(warehouse)), "lapp_id", "state"
        )
    )
    assert [states[lapp_id] for lapp_id in ("trash", "left", "unmarked")] == [
        "purged",
        "sound",
        "sound",
    ]
    files_before = warehouse.read("lapp_meta").inputFiles()
    assert rows(
        jobs.erase_retention_leftovers(*get_job_args(warehouse)), "sum(removed_rows)"
    ) == [(0,)]
    assert (
        warehouse.read("lapp_meta").inputFiles() == files_before
        and warehouse.read("folders_to_delete").isEmpty()
    )


def test_erasure_lists_all_folders_still_containing_deleted_rows(warehouse, extract):
    extract.add(
        lapp_meta=[row for i in range(40) for row in make_application_rows(f"idle {i}")]
    )
    jobs.archive_rejected_applications(*get_job_args(warehouse))
    jobs.purge_junk_applications(*get_job_args(warehouse))
    jobs.erase_retention_leftovers(*get_job_args(warehouse), table="lapp_archive")

    folders_to_delete = [
        folder for (folder,) in rows(warehouse.read("folders_to_delete"))
    ]
    retained_folders = set(
        map(str, Path(warehouse.output_dir, "lapp_meta", "rows").iterdir())
    ) - set(folders_to_delete)
    assert rows(warehouse.spark.read.parquet(*retained_folders)) == rows(
        warehouse.read("lapp_meta")
    )
    assert (
        not warehouse.spark.read.parquet(*folders_to_delete)
        .filter("object_id = 'spam'")
        .isEmpty()
    )


def test_only_registry_rows_of_expired_tables_are_deleted(spark, extract, output_dir):
    expiry_dates = {
        "gone": "2021-12-31 17:59:59",
        "just in time": "2021-12-31 18:00:00",
        "undated": "never",
    }
    registry_rows = [
        row
        for name, expires_at in expiry_dates.items()
        for row in make_attribute_rows(
            name, "x", "marketing_table", expiry_date=expires_at
        )
    ]
    extract.add(
        lookup_meta=registry_rows
        + make_attribute_rows("gone", "scheme", "scheme", squad="red")
    )

    jobs.expire_marketing_tables(spark, extract.path, output_dir)

    warehouse = Warehouse(spark, extract.path, output_dir)
    assert rows(warehouse.read("expired_tables")) == [("gone",)]
    assert rows(warehouse.read("lookup_meta"), "object_id", "meta_key") == [
        ("gone", "squad"),
        ("just in time", "expiry_date"),
        ("undated", "expiry_date"),
    ]


def prune_sequentially(child_posts: list[tuple], keep: int) -> list[int]:
    remaining = {post_id: post_date for post_id, _, _, post_date in child_posts}
    pruned_ids = []
    for post_id, _, post_type, post_date in sorted(child_posts):
        midnight = datetime.combine(post_date, time())
        newer_count = sum(other_date > midnight for other_date in remaining.values())
        if (
            post_type == "revision"
            and post_date < parse_datetime("2021-12-01")
            and newer_count > keep
        ):
            del remaining[post_id]
            pruned_ids.append(post_id)
    return pruned_ids


@pytest.mark.parametrize("keep", [0, 1, 3])
def test_pruning_matches_sequential_reference_implementation(spark, keep):
    rng, posts, expected = Random(keep), [], []
    for parent_id in range(3000):
        hours = rng.choice([[0], [0, 12], [0, 0, 0, 9, 15]])
        num_days, post_types = rng.choice([2, 4, 8]), ["revision"] * rng.choice(
            [3, 30]
        ) + ["attachment"]
        child_posts = [
            (
                parent_id * 100 + i,
                parent_id,
                rng.choice(post_types),
                parse_datetime("2021-11-24") + offset,
            )
            for i in range(rng.randint(1, 14))
            for offset in [
                timedelta(days=rng.randrange(num_days), hours=rng.choice(hours))
            ]
        ]
        posts += child_posts
        expected += prune_sequentially(child_posts, keep)
    posts += [
        (-i, None, "revision", parse_datetime("2021-01-01 12:00")) for i in range(1, 9)
    ]

    posts_df = make_df(
        spark,
        "post_id BIGINT, post_parent BIGINT, post_type STRING, post_date TIMESTAMP_NTZ",
        posts,
    )
    assert [
        post_id for (post_id,) in rows(find_prunable_revisions(posts_df, NOW, keep))
    ] == expected


def test_rerunning_pruning_does_not_duplicate_backups(spark, extract, output_dir):
    revision_fields = {"post_parent": 9, "post_type": "revision"}
    extract.add(
        post_changes=[
            make_post_change(n, "insert", f"2021-01-0{n} 12:00", **revision_fields)
            for n in range(1, 6)
        ]
    )
    jobs.prune_revisions(spark, extract.path, output_dir)
    assert rows(jobs.prune_revisions(spark, extract.path, output_dir), "post_id") == [
        (1,),
        (2,),
    ]
    assert rows(
        Warehouse(spark, extract.path, output_dir).read("posts"), "post_id"
    ) == [(3,), (4,), (5,)]
