"""Feature engineering for model training and scoring. Features are scaled so that 0 is a typical value."""

from datetime import date

from pyspark.sql import DataFrame

from duebook.functions.dates import month_key
from duebook.functions.text import first_match, group_label, matches_label
from duebook.operators.aggregates import Tally, aggregate_by_key
from duebook.operators.frames import with_columns, project
from duebook.operators.series import SeriesWindow
from duebook.plans.applications.fields import (
    get_live_applications,
    parsed_field,
    build_typed_fields,
)
from duebook.plans.loans.legs import (
    DIRECT_DEBIT,
    DUES_CHANGE,
    match_labels,
    prepare_loan_legs,
)
from duebook.plans.loans.measures import BILLING_TALLIES

_MONTH_WINDOW = SeriesWindow(["sublan_id"], "obs_start")

_PRIOR_BOUNCES = f"coalesce({_MONTH_WINDOW.before('sum(bounced)')}, 0)"
_PRIOR_DEBIT_MONTHS = _MONTH_WINDOW.before("count(*)")

BOUNCE_FEATURES = (
    # Log odds of the loan's historical bounce rate, smoothed towards a 20% prior when there is little history.
    f"ln(4 * ({_PRIOR_BOUNCES} + 0.4D) / ({_PRIOR_DEBIT_MONTHS} - {_PRIOR_BOUNCES} + 1.6D))",
    f"log1p({_PRIOR_DEBIT_MONTHS})",
    _MONTH_WINDOW.previous("bounced", "0"),
    _MONTH_WINDOW.over("lag(bounced, 2, 0)"),
    # A credit line with many debits per month is more likely to have at least one bounce.
    f"log1p({_MONTH_WINDOW.previous('debit_legs', '0')})",
    "IF(opening_dues > 0, 1, 0)",
    "log1p(coalesce(greatest(opening_dues, 0) / usual_instalment, 0))",
)

# Job types are hashed into a fixed number of one-hot buckets, so a new type does not change the feature layout.
_JOB_HASH_BUCKETS = 16

_HAS_CIBIL = "cibil_score >= 300"
_HAS_CRIF = "crif_score >= 300"

APPROVAL_FEATURES = (
    f"IF({_HAS_CIBIL}, (cibil_score - 700) / 100, 0)",
    f"IF({_HAS_CIBIL}, 0, 1)",
    "IF(cibil_score IS NULL, 1, 0)",
    f"IF({_HAS_CRIF}, (crif_score - 700) / 100, 0)",
    f"IF({_HAS_CRIF}, 0, 1)",
    "IF(fixed_income > 0, ln(fixed_income / 40000), 0)",
    "IF(fixed_income > 0, 0, 1)",
    "IF(req_amount > 0, ln(req_amount / 150000), 0)",
    "IF(requested_tenure > 0, ln(requested_tenure / 24), 0)",
    "IF(age > 0, (age - 35) / 10, 0)",
    *(f"IF(job_slot = {bucket}, 1, 0)" for bucket in range(_JOB_HASH_BUCKETS)),
)


def _to_feature_array(features: tuple[str, ...]) -> str:
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def build_debit_examples(entries: DataFrame) -> DataFrame:
    """Build one example per loan and month with a direct debit. Features use only ledger legs from earlier months."""
    aggregations = {
        "debit_legs": Tally("sum", "1", match_labels(txn_set=DIRECT_DEBIT)),
        "bounce_legs": Tally(
            "sum", "1", match_labels(txn_set=DIRECT_DEBIT, entry_set="Bounce")
        ),
        "dues_change": DUES_CHANGE,
        "billed": BILLING_TALLIES["billed"],
    }
    loan_months = with_columns(
        aggregate_by_key(
            prepare_loan_legs(entries),
            ["sublan_id", "trunc(entry_date, 'MM') AS obs_start"],
            aggregations,
        ),
        bounced="IF(bounce_legs > 0, 1, 0)",
        opening_dues=_MONTH_WINDOW.before("sum(dues_change)"),
        usual_instalment=_MONTH_WINDOW.before("avg(IF(billed > 0, billed, NULL))"),
    )
    return project(
        loan_months.filter("debit_legs > 0"),
        "sublan_id",
        obs_month=month_key("obs_start"),
        bounced="bounced",
        features=_to_feature_array(BOUNCE_FEATURES),
    )


def build_application_examples(lapp_meta: DataFrame, as_of: date) -> DataFrame:
    """Build one example per live application with a date. `outcome` is 1 if disbursed, 0 if rejected, else null."""
    fields = {
        **build_typed_fields(as_of),
        "job_slot": parsed_field(
            lambda job_type: f"pmod(xxhash64({group_label(job_type)}), {_JOB_HASH_BUCKETS})",
            "job_type",
        ),
        "outcome": parsed_field(
            lambda stage: first_match(
                {
                    1: matches_label(stage, "disbursed"),
                    0: matches_label(stage, "rejected"),
                }
            ),
            "lapp_stage",
        ),
    }
    applications = get_live_applications(lapp_meta, fields).filter(
        "lapp_datetime IS NOT NULL"
    )
    return project(
        applications,
        "lapp_id",
        "outcome",
        applied_on="date(lapp_datetime)",
        features=_to_feature_array(APPROVAL_FEATURES),
    )
