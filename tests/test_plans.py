"""Tests of the physical plan properties that affect performance at scale."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame

from duebook.catalog import JOBS
from duebook.operators import scope
from duebook.operators.scope import Scope
from duebook.plans.loans import terms
from duebook.sources.extract import read_table, read_tables


@pytest.fixture
def plan_of(spark, sample_dir, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(job_or_df: str | DataFrame) -> str:
        (
            JOBS[job_or_df](spark, sample_dir)
            if isinstance(job_or_df, str)
            else job_or_df
        ).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(params=[100, 1_000], ids=["joined", "filtered"])
def either_narrowing(request, monkeypatch):
    monkeypatch.setattr(scope, "FEW_KEYS", request.param)


def get_operators_per_scan(plan: str, table: str) -> list[list[str]]:
    """Return the chain of operators from each scan of the table up to the plan root, starting with the scan."""
    operators_by_depth, chains = {}, []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        operators_by_depth = {
            ancestor_depth: ancestor
            for ancestor_depth, ancestor in operators_by_depth.items()
            if ancestor_depth < depth
        } | {depth: operator}
        if operator.startswith("FileScan") and f"/{table}.parquet" in operator:
            chains.append(list(reversed(operators_by_depth.values())))
    return chains


def find_first_operator(operators: list[str], pattern: str) -> str:
    return re.search(pattern, "\n".join(operators)).group()


def assert_filtered_before_aggregation(plan: str, *tables: str) -> None:
    aggregate_or_filter_pattern = (
        r"Aggregate|LeftSemi|\b(object|reference|lapp)_id#\d+ IN"
    )
    for table in tables:
        first_operators = {
            find_first_operator(operators, aggregate_or_filter_pattern)
            for operators in get_operators_per_scan(plan, table)
        }
        assert first_operators and "Aggregate" not in first_operators, table


def test_legs_are_aggregated_by_day_then_shuffled_by_loan_once(plan_of):
    plan = plan_of("monthly_balances")
    assert [
        re.sub(r"#\d+", "", partition_keys)
        for partition_keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ] == [
        "sublan_id",
        "entry_date, sublan_id",
    ]
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "sublan_id",
        "entry_date",
        "account",
        "head",
        "debit",
        "credit",
    ]


def test_dues_add_only_the_moratorium_shuffle(plan_of):
    plan = plan_of("relevant_principal")
    assert plan.count("Exchange") == 3
    assert "SortAggregate" not in plan
    assert "IsNotNull(subgroup)" in plan


@pytest.mark.usefixtures("either_narrowing")
def test_large_loan_batch_filters_related_tables_before_pivot(
    spark, sample_dir, plan_of
):
    source_dfs = read_tables(spark, sample_dir, *terms.SOURCE_KEYS)
    existing_keys = [
        key
        for (key,) in source_dfs[0]
        .filter("coll_id = 'sublan'")
        .select("object_id")
        .distinct()
        .take(500)
    ]
    batch_scope = Scope.of(
        spark,
        [*existing_keys, *(f"unknown {n}" for n in range(500 - len(existing_keys)))],
        "sublan_id",
    )
    plan = plan_of(terms.build_all_terms(*source_dfs, batch_scope))
    assert_filtered_before_aggregation(plan, "sublan", "sublan_collection", "lapp_meta")


def test_top_n_per_city_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("top_overdue_loans"))
