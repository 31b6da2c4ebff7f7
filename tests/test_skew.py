"""Tests that salted joins automatically distribute hot keys and return the same rows as unsalted joins."""

from functools import partial

import pytest

from duebook.catalog import JOBS
from duebook.operators import joins, skew
from duebook.operators.frames import project
from duebook.operators.skew import find_hot_keys, salt_expr
from duebook.plans.applications.squads import route_to_squads
from duebook.plans.loans.terms import build_product_terms
from duebook.session import run_concurrently
from tests.building import (
    make_application_rows,
    make_attribute_rows,
    make_df,
    get_max_partition_fraction,
    get_physical_plan,
    rows,
)
from tests.comparing import assert_matches_sql

JOIN_FUNCTIONS = [joins.lookup, joins.follow, joins.restrict, joins.missing_from]

# Together, these jobs cover foreign-key lookups and all four join functions.
JOBS_WITH_JOINS = [
    "scheme_loan_terms",
    "verification_steps",
    "stage_turnaround",
    "prune_revisions",
]


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows have join key 7 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 5003 END"
    )
    return project(spark.range(0, 36_000, numPartitions=4), "id", link=key_expr)


@pytest.fixture
def table(spark):
    """Return a lookup table of the odd keys plus null, with a narrower key type than the fact table."""
    return project(
        spark.range(-1, 5003, 2, numPartitions=2),
        key="int(nullif(id, -1))",
        value="id * 10",
    )


@pytest.mark.parametrize("join", JOIN_FUNCTIONS)
def test_salting_distributes_hot_key_evenly_without_aqe(
    plain_shuffles, facts, table, join
):
    unsalted_df, salted_df = (
        join(facts, table, {"key": "link"}, salted=is_salted)
        for is_salted in (False, True)
    )
    assert salted_df.columns == unsalted_df.columns and rows(salted_df) == rows(
        unsalted_df
    )
    assert get_max_partition_fraction(unsalted_df) > 1 / 3
    assert get_max_partition_fraction(salted_df) < 2.5 / 24


def test_salting_distributes_hot_key_when_skewed_side_is_broadcast(
    plain_shuffles, facts, table
):
    joined_df = joins.follow(
        facts.hint("broadcast"), table, {"key": "link"}, salted=True
    )
    assert (
        "BuildLeft" in get_physical_plan(joined_df)
        and get_max_partition_fraction(joined_df) < 3.5 / 24
    )


def test_salted_join_shuffles_each_side_once(plain_shuffles, facts, table):
    assert (
        get_physical_plan(
            joins.follow(facts, table, {"key": "link"}, salted=True)
        ).count("Exchange")
        == 2
    )


@pytest.mark.parametrize(
    "setting", ["spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"]
)
def test_join_is_salted_by_default_only_when_aqe_skew_join_is_disabled(
    settings, facts, table, setting
):
    for value, is_salted in (("TRUE", False), ("false", True)):
        settings({setting: value})
        assert (
            "piece" in get_physical_plan(joins.lookup(facts, table, {"key": "link"}))
        ) == is_salted


def test_streaming_join_skips_hot_key_detection(spark, plain_shuffles, table):
    stream_df = project(spark.readStream.format("rate").load(), link="value")
    assert joins.lookup(stream_df, table, {"key": "link"}).columns == ["link", "value"]


def test_squad_routing_distributes_skewed_city_across_partitions(spark, plain_shuffles):
    application_rows = [
        row
        for n in range(3_000)
        for row in make_application_rows(f"A{n}", loan_city=f"city {n % 3 and n}")
    ]
    cities_df = make_df(
        spark,
        "lookup_meta",
        make_attribute_rows("City 0", "loan_city", "term", squad="metro"),
    )
    routed_df = route_to_squads(
        make_df(spark, "lapp_meta", application_rows), cities_df
    )
    assert rows(routed_df.groupBy("squad").count()) == [("", 2_000), ("metro", 1_000)]
    assert get_max_partition_fraction(routed_df) < 3 / 24


def test_customer_lookup_distributes_skewed_account_across_partitions(
    spark, plain_shuffles
):
    terms = make_attribute_rows("large", "lan", customer_id="holder")
    for n in range(3_000):
        terms += make_attribute_rows(
            f"L{n}",
            "sublan",
            "core",
            product_id="P",
            lan_id=f"account {n}" if n % 3 else "large",
        )
    loans_df = build_product_terms(make_df(spark, "sublan", terms)).select(
        "sublan_id", "customer_id"
    )
    assert loans_df.filter("customer_id = 'holder'").count() == 1_000
    assert get_max_partition_fraction(loans_df) < 3 / 24


def test_jobs_match_reference_sql_when_most_join_keys_are_salted(
    spark, odd_dir, settings, monkeypatch
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    for name, value in {
        "LEAST_HOT_ROWS": 1,
        "HOT_SHARE": 1 / 256,
        "PIECE_SHARE": 1 / 512,
    }.items():
        monkeypatch.setattr(skew, name, value)

    def check_job(job_name: str) -> None:
        assert_matches_sql(JOBS[job_name](spark, odd_dir), odd_dir, job_name)

    run_concurrently(
        spark, *(partial(check_job, job_name) for job_name in JOBS_WITH_JOINS)
    )


def test_only_hot_key_rows_are_replicated(plain_shuffles, facts, table):
    hot_keys = find_hot_keys(facts, "link")
    assert len(hot_keys) == 2
    assert rows(table.filter(f"{hot_keys.pieces('key')} > 1"), "key") == [(None,), (7,)]


def test_unskewed_or_empty_input_is_not_salted(plain_shuffles, facts, table):
    for unskewed_df in (facts.filter("link <> 7"), facts.filter("id < 0")):
        assert "piece" not in get_physical_plan(
            joins.lookup(unskewed_df, table, {"key": "link"}, salted=True)
        )


def test_salting_distributes_duplicate_rows_with_composite_keys(spark, plain_shuffles):
    duplicates_df = project(
        spark.range(0, 6_000, numPartitions=60),
        kind="'a'",
        link="7",
        note="map('unhashable', 1)",
    )
    lookup_df = project(
        spark.range(10), kind="'a'", link="int(id DIV 2 + 5)", value="id"
    )
    joined_df = joins.follow(
        duplicates_df, lookup_df, ["kind", "link"], salted=True
    ).drop("note")
    assert rows(joined_df.groupBy("value").count()) == [(4, 6_000), (5, 6_000)]
    assert get_max_partition_fraction(joined_df) < 0.2


def test_salt_is_deterministic_when_task_retry_reorders_rows(facts):
    def collect_salts(df):
        return rows(df, "id", salt_expr(df, "16"))

    assert collect_salts(facts) == collect_salts(
        facts.sortWithinPartitions(facts.id.desc())
    )
