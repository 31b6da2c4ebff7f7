"""Reconcile application and lead archives against the live attribute store."""

from pyspark.sql import DataFrame

from duebook.functions.text import first_match, matches_label, label
from duebook.operators.attributes import (
    ITEM_FIELDS,
    pivot_all_objects,
    attributes_from_keys,
    with_parsed_items,
)
from duebook.operators.frames import project, summarise
from duebook.sources.scratch import materialise

AUDIT_COLUMNS = ("state", "archived_items", "leftover_rows", "unsaved_rows")

_STATE_CONDITIONS = {
    "missing": "is_stub IS NULL",
    "unpurged": "is_stub AND row_count IS NOT NULL",
    "purged": "is_stub",
    "unreadable": "archived_items IS NULL",
    "archive_only": "row_count IS NULL",
    "unmarked": "is_marked IS NOT TRUE",
    "leftovers": "leftover_rows > 0",
}


def is_retained_attribute(collection: str) -> str:
    """Return a SQL predicate for the attribute rows retained after archiving: the object ID and archived flag."""
    return f"({matches_label('coll_id', collection)} AND {matches_label('meta_key', f'{collection}_id', 'is_archived')})"


def reconcile_leads(archive: DataFrame, lead_meta: DataFrame) -> DataFrame:
    """Run `reconcile_archive` for leads, which are never purged."""
    return reconcile_archive(archive, lead_meta, "lead", is_stub="false")


def reconcile_applications(archive: DataFrame, lapp_meta: DataFrame) -> DataFrame:
    """Run `reconcile_archive` for applications. A purge leaves a stub record with stage `junk` and no payload."""
    return reconcile_archive(
        archive,
        lapp_meta,
        "lapp",
        is_stub=f"{matches_label('lapp_stage', 'junk')} AND lapp_meta IS NULL",
    )


def reconcile_archive(
    archive: DataFrame, attributes: DataFrame, collection: str, is_stub: str
) -> DataFrame:
    """Return `AUDIT_COLUMNS`, `live_rows` and `live_stage` for each `object_id` in the archive or flagged as archived.

    `leftover_rows` counts the live rows that should have been deleted: every row of a purged object, otherwise all
    but the ID and archived flag. `unsaved_rows` counts the leftover rows with no matching archived item; deleting
    those would lose data.
    """
    parsed_archive = with_parsed_items(archive, f"{collection}_meta")
    stage_key = f"{collection}_stage"
    archive_records = materialise(
        project(
            parsed_archive,
            "items",
            object_id=f"{collection}_id",
            is_stub=f"({is_stub}) IS TRUE",
        )
    )
    live_objects = project(
        pivot_all_objects(
            attributes,
            attributes_from_keys("is_archived", stage_key, coll_id=collection),
        ),
        "object_id",
        "row_count",
        is_marked=matches_label("is_archived.value", "yes"),
        live_stage=f"{stage_key}.value",
    )
    live_items = project(
        attributes.filter(f"NOT {is_retained_attribute(collection)}"),
        "object_id",
        *ITEM_FIELDS,
        is_live="true",
    )
    item_counts = summarise(
        live_items.unionByName(
            project(archive_records, "object_id", "inline(items)", is_live="false")
        ),
        [
            "object_id",
            *(f"{label(name)} AS {name}" for name in ITEM_FIELDS[:-1]),
            "meta_value",
        ],
        live_rows="count_if(is_live)",
        is_unsaved="every(is_live)",
    )
    leftover_counts = summarise(
        item_counts,
        ["object_id"],
        leftover_rows="sum(live_rows)",
        unsaved_rows="sum(IF(is_unsaved, live_rows, 0))",
    )
    archive_counts = project(
        archive_records,
        "object_id",
        "is_stub",
        archived_items="bigint(array_size(items))",
    )
    joined = archive_counts.join(
        live_objects.join(leftover_counts, "object_id", "left"), "object_id", "full"
    )
    return project(
        joined.filter("is_stub IS NOT NULL OR is_marked"),
        "object_id",
        "live_stage",
        live_rows="coalesce(row_count, 0)",
        state=first_match(_STATE_CONDITIONS, otherwise="sound"),
        archived_items="coalesce(archived_items, 0)",
        **{
            name: f"coalesce(IF(is_stub, row_count, {name}), 0)"
            for name in ("leftover_rows", "unsaved_rows")
        },
    )
