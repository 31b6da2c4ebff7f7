"""CDC feed for website posts. Each record is a full row image of one post and may be late or duplicated."""

from pyspark.sql import DataFrame

from duebook.functions.dates import half_hour_key
from duebook.functions.numbers import leading_integer
from duebook.functions.text import matches_label
from duebook.operators.aggregates import deduplicate_by_key
from duebook.operators.frames import project
from duebook.operators.joins import missing_from


def get_latest_changes(post_changes: DataFrame) -> DataFrame:
    """Return the latest change per post. Deletes are kept as tombstones so late-arriving changes can't restore a post."""
    return deduplicate_by_key(
        post_changes, ["post_id"], ["changed_at", "change_id"], last=True
    )


def get_active_posts(
    latest_changes: DataFrame, revision_backup: DataFrame | None
) -> DataFrame:
    """Filter the output of `get_latest_changes` to posts that have not been deleted or moved to the backup."""
    return missing_from(
        latest_changes.filter("op <> 'delete'").drop("op"),
        revision_backup,
        ["change_id"],
    )


def build_edit_log(post_changes: DataFrame) -> DataFrame:
    """Return one row per editor recorded in each change. `post_changes` must already be deduplicated."""
    edits = post_changes.selectExpr("*", "inline(postmeta)").filter(
        matches_label("meta_key", "_edit_last")
    )
    return project(
        edits,
        "change_id",
        stamp=half_hour_key("changed_at"),
        post_id="post_id",
        activity="'changed'",
        post_type="'post'",
        post_name="left(post_name, 255)",
        post_title="left(post_title, 255)",
        last_edited=f"coalesce({leading_integer('meta_value')}, 0)",
    )
