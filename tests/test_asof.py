"""Test as-of joins, RANGE frames and period aggregates against nested loops and native Spark windows and joins."""

import operator
import re
from random import Random

import pytest

from duebook.operators.aggregates import Tally
from duebook.operators.asof import (
    Look,
    asof_join,
    asof_aggregate,
    with_running_range_aggregates,
)
from duebook.operators.frames import with_columns, project
from duebook.operators.ranges import aggregate_by_period
from tests.building import make_df, get_max_partition_fraction, get_physical_plan, rows

COMPARISONS = {"<": operator.lt, "<=": operator.le, ">=": operator.ge, ">": operator.gt}
KEYS = ["hot"] * 8 + [None, "", "it's", "a", "b", "c"]
AGGREGATIONS = {
    "total": Tally("sum", "amount"),
    "least_gain": Tally("min", "amount", "amount > 0"),
}


def generate_random_rows(
    seed: int, num_rows: int, times: range = range(-6, 7)
) -> list[tuple]:
    """Return random (id, key, time, amount) rows with many ties and some nulls."""
    rng = Random(seed)
    return [
        (
            row_id,
            rng.choice([*KEYS, f"only in {seed}"]),
            rng.choice([None, *times]),
            rng.randint(-9, 9),
        )
        for row_id in rng.sample(range(num_rows), num_rows)
    ]


@pytest.fixture
def table(spark):
    return lambda records: make_df(
        spark, "id INT, key STRING, time INT, amount INT", records
    ).coalesce(3)


@pytest.mark.parametrize("slice_rows", [1, 30, 10**9])
def test_backward_and_forward_asof_joins_match_nested_loop(table, slice_rows):
    left_rows = generate_random_rows(1, 200) * 2
    right_rows = generate_random_rows(2, 150)

    def find_nearest_id(key, asof_time, comparison):
        candidates = [
            (time, row_id)
            for row_id, right_key, time, _ in right_rows
            if None not in (key, asof_time, time)
            and right_key == key
            and COMPARISONS[comparison](time, asof_time)
        ]
        return (max if "<" in comparison else min)(candidates, default=(None, None))[1]

    matches = {
        f"match_{index}": comparison for index, comparison in enumerate(COMPARISONS)
    }
    joined_df = asof_join(
        table(left_rows),
        table(right_rows),
        ["key"],
        "time",
        "time",
        matches,
        ["id"],
        slice_rows,
    )
    expected = [
        (
            row_id,
            *(
                find_nearest_id(key, asof_time, comparison)
                for comparison in COMPARISONS
            ),
        )
        for row_id, key, asof_time, _ in left_rows
    ]
    assert rows(joined_df, "id", *(f"{name}.id" for name in matches)) == sorted(
        expected
    )


def test_asof_aggregate_supports_arbitrary_aggregations_with_composite_key(table):
    left_rows = generate_random_rows(3, 200)
    right_rows = generate_random_rows(4, 300)

    def find_matching_rows(key, parity, asof_time):
        return [
            (row_id, amount)
            for row_id, right_key, time, amount in right_rows
            if None not in (key, asof_time, time)
            and (right_key, row_id % 2) == (key, parity)
            and time <= asof_time + 1
        ]

    aggregations = {
        "total": Look("<=", AGGREGATIONS["total"]),
        "last_posted": Look("<=", Tally("max", "struct(id, amount)")),
    }
    join_keys = {"key": "key", "parity": "id % 2"}
    result_df = asof_aggregate(
        table(left_rows),
        with_columns(table(right_rows), parity="id % 2"),
        join_keys,
        "time + 1",
        "time",
        aggregations,
        5,
    )
    matches_by_id = {
        row_id: find_matching_rows(key, row_id % 2, asof_time)
        for row_id, key, asof_time, _ in left_rows
    }
    expected = [
        (row_id, sum(amount for _, amount in matches), max(matches, default=None))
        for row_id, matches in matches_by_id.items()
    ]
    assert rows(result_df, "id", "total", "last_posted") == sorted(expected)


@pytest.mark.parametrize(
    "moment",
    [
        "date_add(DATE '1970-01-01', time)",
        # These timestamps span the hour that repeats when DST ends in the session time zone.
        "timestamp_seconds(1636264800 + time * 900.000001)",
        "TIMESTAMP_NTZ '2021-03-14 02:00:00' + INTERVAL '15' MINUTE * time",
        "time / 3D",
    ],
)
def test_slicing_supports_date_timestamp_and_numeric_time_columns(table, moment):
    left_df, right_df = (
        with_columns(table(generate_random_rows(seed, 100)), moment=moment)
        for seed in (5, 6)
    )
    results = [
        rows(
            asof_join(
                left_df,
                right_df,
                ["key"],
                time_col,
                time_col,
                {"next": ">"},
                ["id"],
                slice_rows,
            ),
            "id",
            "next.id",
        )
        for time_col, slice_rows in (("time", 10**9), ("moment", 2))
    ]
    assert results[0] == results[1]


def test_asof_join_preserves_left_columns_and_handles_empty_inputs(table):
    base_df = table(generate_random_rows(7, 5))
    left_df = with_columns(
        base_df, **{"side": "'mine'", "a.b": "1", "slice": "map(1, 2)"}
    )
    joined_df = asof_join(
        left_df, base_df.limit(0), ["key"], "time", "time", {"last": "<"}
    )
    assert (
        joined_df.columns == [*left_df.columns, "last"]
        and rows(joined_df, "side", "last") == [("mine", None)] * 5
    )
    assert asof_join(
        left_df.limit(0), base_df, ["key"], "time", "time", {"last": "<"}
    ).isEmpty()
    with pytest.raises(ValueError, match="Unknown comparisons"):
        asof_join(left_df, base_df, ["key"], "time", "time", {"same": "="})


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("slice_rows", [3, 10**9])
def test_running_aggregates_with_ties_match_native_range_window(
    table, descending, slice_rows
):
    source_df = with_columns(
        table(generate_random_rows(8, 300) * 2), batch="nullif(id % 3, 0)"
    )
    order_by = ", ".join(
        f"{name} {'DESC' if descending else 'ASC'}" for name in ("time", "batch")
    )
    window = f"OVER (PARTITION BY key ORDER BY {order_by} RANGE UNBOUNDED PRECEDING)"
    expected_df = with_columns(
        source_df,
        **{
            name: f"{aggregation.of_rows()} {window}"
            for name, aggregation in AGGREGATIONS.items()
        },
    )
    result_df = with_running_range_aggregates(
        source_df, ["key"], ["time", "batch"], AGGREGATIONS, descending, slice_rows
    )
    assert result_df.dtypes == expected_df.dtypes and rows(result_df) == rows(
        expected_df
    )


@pytest.mark.parametrize("time", ["id", "0L"], ids=["distinct times", "one tie"])
def test_skewed_key_is_distributed_across_partitions(spark, plain_shuffles, time):
    skewed_df = project(
        spark.range(0, 20_000, numPartitions=2),
        "id",
        key="IF(id % 2 = 0, -1, id)",
        time=time,
        amount="1",
    )
    assert (
        get_max_partition_fraction(
            asof_join(
                skewed_df,
                skewed_df,
                ["key"],
                "time",
                "time",
                {"next": ">="},
                slice_rows=100,
            )
        )
        < 0.13
    )
    assert (
        get_max_partition_fraction(
            with_running_range_aggregates(
                skewed_df, ["key"], ["time"], AGGREGATIONS, slice_rows=100
            )
        )
        < 0.13
    )

    totals_df = aggregate_by_period(
        skewed_df,
        skewed_df,
        ["key"],
        "time - 9000",
        "time + 9000",
        "time",
        AGGREGATIONS,
    )
    assert get_max_partition_fraction(totals_df) < 0.13
    assert totals_df.filter("id = 10000").first().total == (
        9_001 if time == "id" else 10_000
    )
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(totals_df))


@pytest.mark.parametrize(
    "moment",
    [
        "{}",
        "date_add(DATE '1970-01-01', {})",
        "timestamp_seconds({} * 1000.5)",
        "TIMESTAMP_NTZ '2021-03-14 02:00:00' + INTERVAL '7' MINUTE * {}",
    ],
)
def test_aggregates_over_overlapping_periods_match_theta_join(table, moment):
    periods = generate_random_rows(9, 150, range(-40, 40)) * 2
    facts = generate_random_rows(10, 400, range(-40, 40))

    def compute_expected_aggregates(key, period_start, length):
        amounts_in_period = [
            amount
            for _, fact_key, time, amount in facts
            if None not in (key, period_start, time)
            and fact_key == key
            and period_start <= time <= period_start + length
        ]
        return sum(amounts_in_period), min(
            (amount for amount in amounts_in_period if amount > 0), default=None
        )

    start_expr = moment.format("time")
    end_expr = moment.format("(time + amount * amount - 4)")
    result_df = aggregate_by_period(
        table(periods),
        table(facts),
        ["key"],
        start_expr,
        end_expr,
        start_expr,
        AGGREGATIONS,
    )
    expected = [
        (row_id, *compute_expected_aggregates(key, period_start, amount**2 - 4))
        for row_id, key, period_start, amount in periods
    ]
    assert rows(result_df, "id", *AGGREGATIONS) == sorted(expected)


def test_aggregate_by_period_handles_empty_inputs_and_rejects_mixed_types(table):
    df = table(generate_random_rows(11, 3))
    assert (
        rows(
            aggregate_by_period(
                df, df.limit(0), ["key"], "0", "9", "time", AGGREGATIONS
            ),
            *AGGREGATIONS,
        )
        == [(0, None)] * 3
    )
    assert aggregate_by_period(
        df.limit(0), df, ["key"], "0", "9", "time", AGGREGATIONS
    ).isEmpty()
    with pytest.raises(TypeError, match="int, int, date"):
        aggregate_by_period(
            df, df, ["key"], "0", "9", "DATE '2021-01-01'", AGGREGATIONS
        )
