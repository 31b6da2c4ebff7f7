"""Four business rules exposed as functions for ad hoc Spark SQL.

    mobile_validity(number)              'valid' or 'invalid', never null
    shift_date_key(date_text, days)      year-first date string shifted by `days`, as yyyyMMdd; null if unparseable
    lookback_date_key(days)              the as-of date minus `days`, as yyyyMMdd
    choose_squad(status, city, scheme)   the delivery squad, or '' if no rule matches

These are SQL UDFs built from the same expressions that the jobs use. Spark inlines them into the calling query,
where the two squad lookups become joins, so they run no Python and work in any clause.
"""

from datetime import date

from pyspark.sql import DataFrame

from duebook.functions.dates import day_key, shift_day_key
from duebook.functions.phones import validity
from duebook.functions.text import label, literal
from duebook.plans.applications.squads import (
    get_city_squads,
    get_scheme_squads,
    squad_for_status,
)

# The temporary views that `choose_squad` reads.
SCHEME_VIEW = "squads_by_scheme"
CITY_VIEW = "squads_by_city"


def register_rule_functions(lookup_meta_df: DataFrame, as_of: date) -> None:
    """Create or replace the rule functions and their lookup views in the session of `lookup_meta_df`."""
    get_scheme_squads(lookup_meta_df).createOrReplaceTempView(SCHEME_VIEW)
    get_city_squads(lookup_meta_df).createOrReplaceTempView(CITY_VIEW)
    squad_expr = f"""coalesce(
        {squad_for_status("status")},
        (SELECT max(by_scheme) FROM {SCHEME_VIEW} known WHERE known.object_id = choose_squad.scheme),
        (SELECT max(by_city) FROM {CITY_VIEW} known WHERE known.city = {label("choose_squad.city")}),
        '')"""
    function_bodies = {
        "mobile_validity(number STRING)": validity("number"),
        "shift_date_key(date_text STRING, days INT)": shift_day_key(
            "date_text", "days"
        ),
        "lookback_date_key(days INT)": day_key(f"date_sub({literal(as_of)}, days)"),
        "choose_squad(status STRING, city STRING, scheme STRING)": squad_expr,
    }
    for signature, body in function_bodies.items():
        lookup_meta_df.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {body}"
        )
