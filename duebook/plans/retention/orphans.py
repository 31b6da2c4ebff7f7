"""Find and delete published applications whose source record no longer exists."""

from pyspark.sql import DataFrame

from duebook.functions.text import matches_label
from duebook.operators.joins import missing_from
from duebook.sources.scratch import materialise
from duebook.sources.warehouse import Release


def find_orphans(applications: DataFrame, lapp_meta: DataFrame) -> DataFrame:
    """Return unarchived applications with no `lapp_id` attribute row. The attribute's value is not checked."""
    id_attributes = lapp_meta.filter(
        f"{matches_label('meta_key', 'lapp_id')} AND {matches_label('coll_id', 'lapp')}"
    )
    unarchived = applications.filter(matches_label("is_archived", "no"))
    orphans = missing_from(
        unarchived,
        id_attributes.select("object_id").distinct(),
        {"object_id": "lapp_id"},
    )
    return orphans.select("lapp_id", "current_stage", "dataset_timestamp")


def remove_orphans(release: Release) -> DataFrame:
    """Delete orphaned applications from the application and personal-data tables and return them."""
    orphans = materialise(
        find_orphans(release.read("application_dataset"), release.read("lapp_meta"))
    )
    for table in ("application_dataset", "applicant_dataset"):
        release.delete(table, orphans.select("lapp_id"))
    return orphans
