"""Funnel milestones, stage timings and bureau pulls derived from the application event log."""

from pyspark.sql import DataFrame

from duebook.functions.text import first_match, matches_label, is_in, is_blank, label
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import with_next_event_time

STATUS_CHANGE_EVENT = "lapp_status_change"
WORK_STARTED_EVENT = "lapp_stage_work_started"

# The stages in which staff work on an application, keyed by their name in the process table.
WORK_STAGES = {
    "Appraisal": "credit-appraisal",
    "Decisioning": "credit-decision",
    "Ops": "cpv",
    "Approval": "credit-approval",
}

# The price of one report from each credit bureau.
BUREAU_PRICES = {"cibil": 49, "crif": 22}

# Process names whose rows are deleted on rebuild. The last three are legacy pull types that no longer get a record.
REBUILT_PROCESSES = (
    *WORK_STAGES,
    *BUREAU_PRICES,
    "cibil_trace",
    "crif_trace",
    "EXTCibil",
)

# The status change that marks each milestone.
_MILESTONE_CONDITIONS = {
    "rate_checked_dt": "status = 'rate-checked'",
    "offer_availed_dt": "stage = 'incomplete-application' AND status = 'availed-offer'",
    "doc_uploaded_dt": "stage = 'incomplete-application' AND status = 'docs-uploaded'",
    "form_completed_dt": "status = 'form-completed'",
    "orig_login_dt": "stage = 'credit-appraisal'",
    "decision_init_dt": "stage = 'credit-decision'",
    "decision_completion_time": "status = 'credit-documentation-initiated'",
    "ops_init_dt": "stage = 'cpv'",
    "documentation_init_time": "status = 'waiting-for-documentation'",
    "approval_init_dt": "stage = 'credit-approval'",
    "approval_done_dt": "status = 'active'",
    "rejected_dt": "stage = 'rejected'",
}


def get_application_events(turnaround_df: DataFrame) -> DataFrame:
    """Return the events that have an application id, adding `is_change` and normalised `stage` and `status`."""
    return with_columns(
        turnaround_df.filter(f"NOT {is_blank('lapp_id')}"),
        is_change=matches_label("process_type", STATUS_CHANGE_EVENT),
        stage=label("process_stage"),
        status=label("process_status"),
    )


def compute_milestones(turnaround_df: DataFrame) -> DataFrame:
    """Return each application's first and last activity times, and the time of each milestone's first logged change."""

    def first_change_expr(column: str, condition: str) -> str:
        return f"min_by({column}, IF(is_change AND {condition}, id, NULL))"

    return summarise(
        get_application_events(turnaround_df),
        ["lapp_id"],
        first_activity_dt="min(process_dt)",
        last_activity_dt="max(process_dt)",
        **{
            name: first_change_expr("process_dt", condition)
            for name, condition in _MILESTONE_CONDITIONS.items()
        },
        rejected_by=first_change_expr(
            "updated_by", _MILESTONE_CONDITIONS["rejected_dt"]
        ),
    )


def compute_stage_times(turnaround_df: DataFrame) -> DataFrame:
    """Return the entry, work start and completion times for each application and work stage.

    A stage ends at the first status change after its own last one, so a stage that was visited
    twice spans both visits.
    """
    events_df = get_application_events(turnaround_df).filter("process_dt IS NOT NULL")
    is_work_started = matches_label("process_type", WORK_STARTED_EVENT)
    stages_df = summarise(
        events_df.filter(
            f"{is_in('stage', WORK_STAGES.values())} AND (is_change OR {is_work_started})"
        ),
        ["lapp_id", "stage"],
        entry="min(IF(is_change, struct(id, process_id, updated_by, process_stage, process_status), NULL))",
        initiated_dt="min(IF(is_change, process_dt, NULL))",
        last_change_dt="max(IF(is_change, process_dt, NULL))",
        picked_up_dt=f"min(IF({is_work_started}, process_dt, NULL))",
    ).selectExpr(
        "lapp_id", "stage", "entry.*", "initiated_dt", "last_change_dt", "picked_up_dt"
    )
    return project(
        with_next_event_time(
            stages_df,
            events_df.filter("is_change"),
            "lapp_id",
            "process_dt",
            "last_change_dt",
            "left_dt",
        ),
        "lapp_id",
        process_name=first_match(
            {name: is_in("stage", [stage]) for name, stage in WORK_STAGES.items()}
        ),
        process_id="process_id",
        updated_by="updated_by",
        process_type="process_stage",
        process_subtype="process_status",
        completed="IF(left_dt IS NULL, 0, 1)",
        initiated_dt="initiated_dt",
        work_started_dt="coalesce(picked_up_dt, initiated_dt)",
        completion_dt="left_dt",
    )


def deduplicate_bureau_pulls(turnaround_df: DataFrame) -> DataFrame:
    """Deduplicate paid bureau pulls, keeping the first logged record, and add `vendor` and `cost`."""
    pulls_df = summarise(
        turnaround_df.filter(matches_label("process_type", *BUREAU_PRICES)),
        ["lapp_id", "process_id", f"{label('process_type')} AS vendor"],
        updated_by="min_by(updated_by, id)",
        process_dt="min_by(process_dt, id)",
    )
    price_cases = " ".join(
        f"WHEN '{vendor}' THEN {price}" for vendor, price in BUREAU_PRICES.items()
    )
    return with_columns(pulls_df, cost=f"CASE vendor {price_cases} END")


def build_process_records(turnaround_df: DataFrame) -> DataFrame:
    """Build the process table rows: one per bureau pull and one per work stage of each application."""
    pulls_df = project(
        deduplicate_bureau_pulls(get_application_events(turnaround_df)),
        "lapp_id",
        "process_id",
        "updated_by",
        process_name="vendor",
        process_type="'Bureau'",
        process_subtype="string(NULL)",
        completed="1",
        cost="cost",
        vendor="vendor",
        **dict.fromkeys(
            ("initiated_dt", "work_started_dt", "completion_dt"), "process_dt"
        ),
    )
    return pulls_df.unionByName(
        compute_stage_times(turnaround_df), allowMissingColumns=True
    ).selectExpr("lapp_id AS object_id", "*")
