import random
from collections import Counter

import pytest

from duebook.llm import jobs
from duebook.llm.mixing import (
    MixBudget,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
)
from tests.building import make_df, rows
from tests.llm import brute_force
from tests.llm.building import DOCUMENTS_SCHEMA, add_conflicting_columns

WEIGHTS = {"hot": 1, "middling": 2, "tiny": 3, None: 2}
MAX_DOC_LENGTH = 30


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    sources = (
        ["hot"] * 500
        + ["middling"] * 150
        + ["tiny"] * 6
        + [None] * 60
        + ["unweighted"] * 20
    )
    records = [
        (n, "word\t" * rng.randint(0, MAX_DOC_LENGTH), None, source, None)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, None, "hot", None),
        (None, "no id", None, "tiny", None),
        *[(901, "twice", None, None, None)] * 2,
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, records + edge_cases)


@pytest.fixture(scope="module")
def weights(spark):
    return make_df(
        spark, "source STRING, weight INT", [*WEIGHTS.items(), ("absent", 5)]
    )


@pytest.fixture(scope="module")
def plan(docs, weights):
    return plan_mix(add_conflicting_columns(docs), weights).collect()


def total(plan: list, column: str) -> Counter:
    sums = Counter()
    for row in plan:
        sums[row.source] += row[column]
    return sums


def test_caps_targets_and_redistributes_excess(docs, plan):
    sizes = total(plan, "size")
    assert len(plan) == docs.count()
    assert all(
        (row.size, row.source_size)
        == (len(brute_force.split_words(row.text)), sizes[row.source])
        for row in plan
    )
    expected = brute_force.compute_mixture_targets(sizes, WEIGHTS) | {"unweighted": 0}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert expected["tiny"] == 3 * sizes["tiny"] and expected[None] == 3 * sizes[None]


def test_each_source_approximates_its_target_and_samples_documents_evenly(plan):
    sampled_sizes = total(plan, "taken")
    assert (
        0
        <= sum(row.size for row in plan) - sum(sampled_sizes.values())
        < MAX_DOC_LENGTH
    )
    assert all(
        abs(sampled_sizes[row.source] - row.target) <= MAX_DOC_LENGTH
        and row.taken <= 3 * row.size
        for row in plan
    )
    for source in WEIGHTS:
        copy_counts = [
            len(row.positions) for row in plan if row.source == source and row.size
        ]
        assert max(copy_counts) - min(copy_counts) <= 1


@pytest.mark.parametrize("long_words", [0, 100_000])
def test_mix_matches_sequential_weighted_fair_queueing(spark, long_words):
    # Two sources have the same weight and document sizes, so all their virtual finish times tie.
    records = [
        (n, "word " * (4 if n % 3 else n), None, "abc"[n % 3], None)
        for n in range(1, 61)
    ]
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [*records, (0, "word " * long_words, None, "a", None)]
    )
    equal_weights = make_df(
        spark, "source STRING, weight INT", [(source, 1) for source in "abc"]
    )
    key_expr = "struct(doc_id, source, xxhash64(text))"
    sort_keys_expr = f"transform(array(0, 1, 2), epoch -> shiftrightunsigned(xxhash64(0, epoch, {key_expr}), 1)) AS draws"
    plan = plan_mix(docs, equal_weights).selectExpr("*", sort_keys_expr).collect()

    queue, cumulative_sizes = [], Counter()
    for _, sort_key, row in sorted(
        (*epoch_and_key, row)
        for row in plan
        if row.size
        for epoch_and_key in enumerate(row.draws)
    ):
        cumulative_sizes[row.source] += row.size
        queue.append((cumulative_sizes[row.source] / row.target, sort_key, row))
    expected = {row.doc_id: [] for row in plan}
    end_offset = 0
    for _, _, row in sorted(queue):
        if (end_offset := end_offset + row.size) <= total(plan, "size").total():
            expected[row.doc_id].append(end_offset - row.size)
    assert {row.doc_id: row.positions for row in plan} == expected


@pytest.mark.parametrize("share", [0.1, 0.5])
def test_mix_prefix_preserves_source_proportions(plan, share):
    prefix_end = share * sum(row.size for row in plan)
    prefix_sizes = Counter()
    for row in plan:
        prefix_sizes[row.source] += row.size * sum(
            position < prefix_end for position in row.positions
        )
    assert all(
        abs(prefix_sizes[row.source] - share * row.target) <= 2 * MAX_DOC_LENGTH
        for row in plan
    )


def test_mix_follows_plan_regardless_of_partitioning(docs, weights, plan, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    mixed_df = mix_sources(add_conflicting_columns(docs).repartition(5), weights)
    expected_order = sorted(
        ((position, row.doc_id) for row in plan for position in row.positions),
        key=lambda pair: pair[0],
    )
    assert mixed_df.columns == add_conflicting_columns(docs).columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id in expected_order
    ]


def test_assigns_round_robin_weights_in_code_point_order_with_nulls_last(spark):
    sources = make_df(
        spark, "source STRING", [("b",), (None,), ("Z",), ("é",), ("b",), ("",)]
    )
    assert dict(rows(assign_round_robin_weights(sources, (1, 2, 3)))) == {
        "": 1,
        "Z": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_empty_input_returns_empty_plan(docs, weights):
    assert plan_mix(docs.limit(0), weights, MixBudget(share=2)).isEmpty()


def test_sample_mix_meets_targets(spark, sample_dir):
    plan = jobs.source_mix(spark, sample_dir).collect()
    sizes = total(plan, "size")
    sampled_sizes = total(plan, "taken")
    expected = brute_force.compute_mixture_targets(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted(sizes))}
    )
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert sampled_sizes == pytest.approx(expected, abs=max(row.size for row in plan))
