"""Application processing metrics: bureau fees and turnaround times."""

from pyspark.sql import DataFrame

from duebook.functions.dates import month_key, minutes_between
from duebook.functions.text import is_blank
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.series import SeriesWindow
from duebook.plans.applications.events import (
    deduplicate_bureau_pulls,
    compute_stage_times,
)

# A pull within this many days of the previous one is a repeat, as the earlier report could have been reused.
REPEAT_WINDOW_DAYS = 30

PERCENTILES = (50, 90, 99)

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def compute_bureau_pull_costs(turnaround: DataFrame) -> DataFrame:
    """Aggregate bureau pulls and cost by month and vendor, with counts of external (no application) and repeat pulls.

    Every pull after the first in a day is a repeat, so the window only needs to sort daily aggregates.
    """
    daily_pulls = summarise(
        deduplicate_bureau_pulls(turnaround).filter("process_dt IS NOT NULL"),
        ["lapp_id", "vendor", "date(process_dt) AS day"],
        pulls="count(*)",
        cost="sum(cost)",
        first_pull="min(process_dt)",
        last_pull="max(process_dt)",
    )
    gap = f"first_pull - {SeriesWindow(['lapp_id', 'vendor'], 'day').previous('last_pull')}"
    daily_pulls = with_columns(
        daily_pulls,
        is_external=is_blank("lapp_id"),
        fresh=f"IF({gap} <= INTERVAL {REPEAT_WINDOW_DAYS} DAYS, 0, 1)",
    )
    return summarise(
        daily_pulls,
        [f"{month_key('day')} AS obs_month", "vendor"],
        pulls="sum(pulls)",
        external_pulls="sum(IF(is_external, pulls, 0))",
        repeat_pulls="sum(IF(is_external, 0, pulls - fresh))",
        cost="sum(cost)",
    )


def compute_turnaround_percentiles(turnaround: DataFrame) -> DataFrame:
    """Compute approximate percentiles of completed stage durations in minutes, by month and with an `all` rollup."""
    durations = project(
        compute_stage_times(turnaround).filter("completion_dt IS NOT NULL"),
        "process_name",
        minutes=minutes_between("initiated_dt", "completion_dt"),
        obs_month=f"explode(array({month_key('initiated_dt')}, 'all'))",
    )
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    percentiles_expr = (
        f"percentile_approx(minutes, array({quantiles}), {_PERCENTILE_ACCURACY})"
    )
    return summarise(
        durations,
        ["process_name", "obs_month"],
        completed="count(*)",
        **{
            f"p{percentile}_minutes": f"{percentiles_expr}[{index}]"
            for index, percentile in enumerate(PERCENTILES)
        },
    )
