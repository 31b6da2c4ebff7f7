from duebook.clock import AS_OF
from duebook.plans.applications import events, jobs
from duebook.plans.applications.fields import get_live_applications, build_typed_fields
from tests.building import (
    make_application_rows,
    make_attribute_rows,
    make_event,
    make_df,
    rows,
)


def test_invalid_numbers_become_zero_and_missing_values_become_null(spark):
    meta_rows = [
        *make_application_rows(
            "in range",
            req_tenure="239",
            crif_score="998",
            dob="2000-12-31",
            fixed_income="1234567",
        ),
        *make_application_rows(
            "out of range",
            req_tenure="240",
            crif_score="999",
            dob="2001-01-01",
            fixed_income="none",
        ),
        *make_application_rows("unstated", dob=" "),
    ]
    typed_df = get_live_applications(
        make_df(spark, "lapp_meta", meta_rows), build_typed_fields(AS_OF)
    )
    assert rows(
        typed_df, "lapp_id", "requested_tenure", "crif_score", "age", "fixed_income"
    ) == [
        ("in range", 239, 998, 21, 123456),
        ("out of range", 0, 0, 0, 0),
        ("unstated", None, None, None, None),
    ]


def test_reentered_stage_spans_first_entry_to_last_exit(spark):
    stage_by_hour = {
        "09": "credit-appraisal",
        "10": "credit-decision",
        "11": "Credit-Appraisal ",
        "12": "cpv",
    }
    event_rows = [
        make_event("A", f"2021-01-01 {hour}:00", stage)
        for hour, stage in stage_by_hour.items()
    ]
    event_rows += [
        make_event("A", "2021-01-01 13:00", stage, "lapp_stage_work_started")
        for stage in ("cpv", "credit-approval")
    ]
    stage_times_df = events.compute_stage_times(
        make_df(spark, "process_turnaround", event_rows)
    )
    assert rows(
        stage_times_df,
        "process_name",
        "hour(initiated_dt)",
        "hour(work_started_dt)",
        "hour(completion_dt)",
    ) == [
        ("Appraisal", 9, 9, 12),
        ("Decisioning", 10, 10, 11),
        ("Ops", 12, 13, None),
    ]


def test_rebuild_leaves_archived_and_unselected_applications_unchanged(
    spark, extract, output_dir
):
    extract.add(
        lapp_meta=[
            row
            for lapp_id in "ABC"
            for row in make_application_rows(lapp_id, full_name="old")
        ]
    )
    jobs.applicant_dataset(spark, extract.path, output_dir)
    name_updates = [
        row
        for lapp_id in "ABCD"
        for row in make_attribute_rows(
            lapp_id, "lapp", stamp="2021-06-01", full_name="new"
        )
    ]
    extract.add(
        lapp_meta=name_updates + make_attribute_rows("A", "lapp", is_archived="Yes")
    )

    partial_rebuild_df = jobs.applicant_dataset(
        spark, extract.path, output_dir, applications=["A", "B", "D"]
    )
    assert rows(partial_rebuild_df, "lapp_id", "full_name") == [
        ("A", "old"),
        ("B", "new"),
        ("C", "old"),
        ("D", "new"),
    ]
    full_rebuild_df = jobs.applicant_dataset(spark, extract.path, output_dir)
    assert rows(full_rebuild_df, "lapp_id", "full_name") == [
        ("A", "old"),
        ("B", "new"),
        ("C", "new"),
        ("D", "new"),
    ]
