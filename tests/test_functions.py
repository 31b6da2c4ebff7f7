from datetime import date
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from duebook.functions import numbers
from duebook.functions.text import literal
from tests.building import make_df


def test_amounts_round_trip_through_cents(spark):
    amounts = [Decimal(text) for text in ("0.01", "-0.29", "9999999999.99", "0")]
    round_trip_expr = numbers.from_cents(numbers.to_cents("amount"))
    result_df = make_df(
        spark, "amount DECIMAL(12,2)", [(amount,) for amount in amounts]
    ).selectExpr(round_trip_expr)
    assert [amount for (amount,) in result_df.collect()] == amounts


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=1, max_size=20))
@example(["it's", "back\\slash\\", "${spark.app.name}", "\\u0041", "'); --"])
def test_strings_round_trip_through_sql_literals(spark, texts):
    assert (
        list(spark.range(1, numPartitions=1).selectExpr(*map(literal, texts)).first())
        == texts
    )
