"""Registry of job entry points, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook.plans.adhoc import jobs as adhoc
from duebook.plans.applications import jobs as applications
from duebook.plans.callcentre import jobs as callcentre
from duebook.plans.changes import jobs as changes
from duebook.plans.drawdowns import jobs as drawdowns
from duebook.plans.funnel import jobs as funnel
from duebook.plans.intraday import jobs as intraday
from duebook.plans.ledger import jobs as ledger
from duebook.plans.loans import jobs as loans
from duebook.plans.monthend import jobs as monthend
from duebook.plans.nightly import jobs as nightly
from duebook.plans.portfolio import jobs as portfolio
from duebook.plans.retention import jobs as retention
from duebook.plans.risk import jobs as risk
from duebook.streaming import jobs as streaming

_MODULES = (
    loans,
    ledger,
    drawdowns,
    applications,
    callcentre,
    changes,
    retention,
    streaming,
    intraday,
    nightly,
    portfolio,
    monthend,
    funnel,
    risk,
    adhoc,
)

# An entry point is a public function in a `jobs` module whose signature starts with these parameters.
_LEADING_PARAMETERS = ["spark", "input_dir"]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == _LEADING_PARAMETERS
}
