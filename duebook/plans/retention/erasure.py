"""Delete rows left behind by earlier retention runs, without losing data that is missing from the archive."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.functions.text import first_match, matches_label
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import follow
from duebook.plans.retention.archive import archive_markers
from duebook.plans.retention.audit import (
    AUDIT_COLUMNS,
    is_retained_attribute,
    reconcile_applications,
)
from duebook.sources.scratch import materialise
from duebook.sources.warehouse import Release

REPORT = "erasure_report"
REVIEW = "erasure_review"
FOLDERS = "folders_to_delete"

_ACTION_CONDITIONS = {
    # An application that has left the junk stage since its purge began is active again and must not be erased.
    "erased": f"state = 'unpurged' AND {matches_label('live_stage', 'junk')}",
    "cleared": "state IN ('leftovers', 'unmarked') AND unsaved_rows = 0",
    "none": "state IN ('sound', 'purged', 'archive_only')",
}


def erase_leftovers(release: Release, archive: DataFrame, now: datetime) -> DataFrame:
    """Delete leftover rows from the store, then write and return the `REPORT` table for all audited applications.

    After compaction, the store's current folders contain no rows deleted by this or any earlier job. Superseded
    folders may still contain them and are listed in `FOLDERS`. Applications that cannot be safely cleaned up are
    left unchanged and listed in `REVIEW`, without their attribute values.
    """
    lapp_meta = release.read("lapp_meta")
    audited = materialise(
        with_columns(
            reconcile_applications(archive, lapp_meta),
            action=first_match(_ACTION_CONDITIONS, "held"),
        )
    )
    changed = audited.filter("action IN ('erased', 'cleared')")
    retained = _build_retained_rows(lapp_meta, changed, now)
    if not changed.isEmpty():
        retained = release.replace("lapp_meta", retained, changed.select("object_id"))
    release.compact("lapp_meta")

    superseded_folders = pa.table(
        {"folder": pa.array(release.superseded("lapp_meta"), pa.string())}
    )
    release.overwrite(FOLDERS, release.spark.createDataFrame(superseded_folders))
    release.overwrite(
        REVIEW,
        project(
            audited.filter("action = 'held'"), "object_id AS lapp_id", *AUDIT_COLUMNS
        ),
    )

    with_counts = audited.join(
        summarise(retained, ["object_id"], left_rows="count(*)"), "object_id", "left"
    )
    remaining_expr = (
        "IF(action IN ('erased', 'cleared'), coalesce(left_rows, 0), live_rows)"
    )
    removed_expr = (
        f"live_rows + int(action = 'cleared' AND state = 'unmarked') - {remaining_expr}"
    )
    report = project(
        with_counts,
        "object_id AS lapp_id",
        "action",
        removed_rows=removed_expr,
        remaining_rows=remaining_expr,
    )
    return release.overwrite(REPORT, report)


def _build_retained_rows(
    lapp_meta: DataFrame, changed: DataFrame, now: datetime
) -> DataFrame:
    """Return the ID and archived flag rows of cleared applications, with a new flag row for unmarked ones."""
    cleared = project(
        changed.filter("action = 'cleared'"),
        "object_id",
        is_marked="state <> 'unmarked'",
    )
    id_and_flag_rows = follow(
        lapp_meta.filter(is_retained_attribute("lapp")), cleared, ["object_id"]
    )
    retained = id_and_flag_rows.filter(
        f"is_marked OR NOT {matches_label('meta_key', 'is_archived')}"
    ).drop("is_marked")
    return retained.unionByName(
        archive_markers(cleared.filter("NOT is_marked"), "lapp", now)
    )
