"""Tests that a refresh keeps the cluster utilised and avoids unnecessary shuffles and sorts of wide rows."""

from duebook.operators import scope
from duebook.plans.loans.jobs import bounce_metrics
from tests.building import get_physical_plan, rows


def test_scope_copy_shuffles_only_when_keys_exceed_broadcast_limit(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scope, "FEW_KEYS", 1)
    monkeypatch.setattr(scope, "MAX_BROADCAST_KEYS", 3)
    monkeypatch.setattr(scope, "materialise", lambda df: df)
    for num_keys, expect_shuffle in ((3, False), (4, True)):
        copied_df = scope.Scope(spark.range(num_keys)).copy(
            spark.range(10).toDF("key"), "key"
        )
        assert ("hashpartitioning" in get_physical_plan(copied_df)) == expect_shuffle
        assert rows(copied_df) == [(key,) for key in range(num_keys)]


def test_monthly_bounce_rollup_avoids_object_hash_aggregate(spark, extract):
    assert "ObjectHashAggregate" not in get_physical_plan(
        bounce_metrics(spark, extract.path)
    )
