"""Audit trail of attribute writes. Uses two as-of joins to handle any number of writes per application or attribute."""

from pyspark.sql import DataFrame

from duebook.functions.text import first_match, matches_label, label
from duebook.operators.asof import asof_join
from duebook.operators.frames import project
from duebook.plans.applications.events import STATUS_CHANGE_EVENT
from duebook.sources.scratch import materialise

_WRITE_COLUMNS = (
    "object_id",
    "coll_id",
    "meta_key",
    "meta_value",
    "updated_by",
    "stamp",
)


def build_edit_trail(lapp_meta: DataFrame, turnaround: DataFrame) -> DataFrame:
    """Return each write with the previous value, the application's stage at write time and its next stage.

    Previous values come from strictly earlier timestamps. A status change tied with a write is treated as preceding it.
    """
    join_keys = {
        "object_id": "object_id",
        "collection": label("coll_id"),
        "attribute": label("meta_key"),
    }
    history = project(lapp_meta, "stamp", "meta_value", **join_keys)
    writes = materialise(
        asof_join(
            lapp_meta.select(*_WRITE_COLUMNS),
            history,
            join_keys,
            "stamp",
            "stamp",
            {"previous": "<"},
        )
    )

    status_changes = turnaround.filter(
        matches_label("process_type", STATUS_CHANGE_EVENT)
    )
    status_changes = status_changes.select(
        "lapp_id", "process_dt", "id", "process_stage"
    )
    directions = {"entered": "<=", "upcoming": ">"}
    return project(
        asof_join(
            writes,
            status_changes,
            {"lapp_id": "object_id"},
            "stamp",
            "process_dt",
            directions,
            ties=["id"],
        ),
        *_WRITE_COLUMNS,
        previous_value="previous.meta_value",
        edit=first_match(
            {"new": "previous IS NULL", "same": "previous.meta_value <=> meta_value"},
            "changed",
        ),
        stage="entered.process_stage",
        stage_dt="entered.process_dt",
        next_stage="upcoming.process_stage",
        next_stage_dt="upcoming.process_dt",
    )
