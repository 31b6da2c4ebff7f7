"""Prune old revisions of website posts.

The rule is defined sequentially: old revisions are processed in ID order, and a revision is pruned
if more than `keep` remaining children of its parent are dated after the start of its day. Define a
post's `level` as the latest date whose midnight is strictly before the post's timestamp. The result
then has a closed form that avoids iterating over each parent's children:

- Pruning leaves at least `keep` posts at or above any level that had that many, so the top `keep`
  children by level are protected. Ties favour the posts that are processed last or not at all.
- Every other old revision counts the protected posts plus itself and is pruned, unless it is dated
  exactly at midnight and therefore does not count itself.
- Such a midnight revision is retained only if all other unprotected posts above its level were
  pruned before it is processed. This holds for at most one level per parent: the highest level with
  a midnight revision that is processed after all of those posts.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from duebook.functions.text import matches_label, literal
from duebook.operators.aggregates import top_k_per_key
from duebook.operators.frames import with_columns, summarise
from duebook.operators.joins import lookup, missing_from, restrict
from duebook.operators.series import SeriesWindow
from duebook.plans.changes.posts import get_latest_changes, get_active_posts
from duebook.sources.scratch import materialise
from duebook.sources.warehouse import Release

REVISIONS_TO_KEEP = 3


def find_prunable_revisions(
    posts: DataFrame, now: datetime, keep: int = REVISIONS_TO_KEEP
) -> DataFrame:
    """Return the `post_id` of each revision to prune. Revisions become eligible one month after their post date."""
    children = with_columns(
        posts.filter("post_parent IS NOT NULL"),
        is_old=f"{matches_label('post_type', 'revision')} AND date(post_date) <= add_months({literal(now.date())}, -1)",
        at_midnight="post_date = CAST(date(post_date) AS TIMESTAMP_NTZ)",
        level="date(post_date - INTERVAL 1 MICROSECOND)",
    )
    protected = top_k_per_key(
        children,
        ["post_parent"],
        "level DESC, is_old AND NOT at_midnight, post_id DESC",
        keep,
    )
    unprotected = missing_from(children, protected, ["post_id"])

    processing_order = "struct(NOT is_old AS never, post_id)"
    levels = summarise(
        unprotected,
        ["post_parent", "level"],
        last_turn=f"max({processing_order})",
        last_midnight_turn=f"max(IF(is_old AND at_midnight, {processing_order}, NULL))",
    )
    levels = with_columns(
        levels,
        last_turn_above=SeriesWindow(["post_parent"], "level DESC").before(
            "max(last_turn)"
        ),
    )
    exempt_levels = summarise(
        levels.filter(
            "coalesce(last_midnight_turn > last_turn_above, last_midnight_turn IS NOT NULL)"
        ),
        ["post_parent"],
        level="max(level)",
        spared_after="max_by(last_turn_above, level)",
        is_sparing="true",
    )
    is_exempt = f"at_midnight AND is_sparing IS NOT NULL AND coalesce({processing_order} > spared_after, true)"
    candidates = lookup(
        unprotected.filter("is_old"), exempt_levels, ["post_parent", "level"]
    )
    return candidates.filter(f"NOT ({is_exempt})").select("post_id")


def prune(release: Release, now: datetime, keep: int = REVISIONS_TO_KEEP) -> None:
    """Append prunable revisions to the backup table, then overwrite the posts table without them."""
    posts = materialise(
        get_active_posts(
            get_latest_changes(release.read("post_changes")),
            release.find("revision_backup"),
        )
    )
    pruned = release.append(
        "revision_backup",
        restrict(posts, find_prunable_revisions(posts, now, keep), ["post_id"]),
    )
    release.overwrite("posts", missing_from(posts, pruned, ["post_id"]))
