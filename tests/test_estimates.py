"""Tests that the approximate reports stay within their error bounds."""

from collections import defaultdict
from math import ceil, floor

import pytest

from duebook.plain_sql import resolve_sql_dependencies
from duebook.plans.funnel import jobs
from tests.comparing import run_sql

DURATIONS_SQL = """
-- uses: stage_turnaround
SELECT process_name, unnest([strftime(initiated_dt, '%Y%m'), 'all']) AS obs_month,
    date_sub('minute', initiated_dt, completion_dt) AS minutes
FROM stage_turnaround WHERE completion_dt IS NOT NULL
"""

PEOPLE_SQL = """
-- uses: contacts, attribute_rows
SELECT strftime(min(stamp), '%Y%m') AS obs_month, mobile_number[-10:] AS person
FROM contacts c JOIN attribute_rows r ON r.store = c.object_type AND r.object_id = c.object_id
WHERE is_valid
GROUP BY c.object_type, c.object_id, mobile_number
"""


@pytest.fixture(params=["odd rows", "large sample"])
def input_dir(request, odd_dir, data_dir):
    return odd_dir if request.param == "odd rows" else str(data_dir / "sf0.1")


def test_approx_percentiles_are_within_one_percent_rank_error(spark, input_dir):
    durations = defaultdict(list)
    for row in run_sql(input_dir, resolve_sql_dependencies(DURATIONS_SQL)).to_pylist():
        durations[row["process_name"], row["obs_month"]].append(row["minutes"])

    report = jobs.approx_turnaround_percentiles(spark, input_dir).collect()

    assert sorted((row.process_name, row.obs_month) for row in report) == sorted(
        durations
    )
    for row in report:
        sorted_durations = sorted(durations[row.process_name, row.obs_month])
        assert row.completed == len(sorted_durations)
        for percentile in (50, 90, 99):
            min_rank = floor((percentile - 1) * len(sorted_durations) / 100)
            max_rank = ceil((percentile + 1) * len(sorted_durations) / 100)
            assert (
                row[f"p{percentile}_minutes"]
                in sorted_durations[max(min_rank, 1) - 1 : max_rank]
            )


def test_approx_distinct_applicants_are_within_five_percent(spark, input_dir):
    applicants_by_month = defaultdict(list)
    for row in run_sql(input_dir, resolve_sql_dependencies(PEOPLE_SQL)).to_pylist():
        applicants_by_month[row["obs_month"]].append(row["person"])

    report = sorted(jobs.approx_distinct_applicants(spark, input_dir).collect())

    assert [(row.obs_month, row.contacts) for row in report] == [
        (month, len(applicants_by_month[month]))
        for month in sorted(applicants_by_month)
    ]
    cumulative_applicants = set()
    for row in report:
        cumulative_applicants.update(applicants_by_month[row.obs_month])
        assert row.people == pytest.approx(
            len(set(applicants_by_month[row.obs_month])), rel=0.05, abs=3
        )
        assert row.people_to_date == pytest.approx(
            len(cumulative_applicants), rel=0.05, abs=3
        )
