"""Entry points for ad hoc SQL queries and reports."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.clock import AS_OF
from duebook.functions.text import matches_label
from duebook.operators.attributes import pivot_all_objects, attributes_from_keys
from duebook.operators.frames import project
from duebook.plans.adhoc.rules import register_rule_functions
from duebook.sources.extract import read_table
from duebook.sources.warehouse import Release, Warehouse

_WORKLOAD_ATTRIBUTES = (
    "lapp_stage",
    "lapp_status",
    "loan_city",
    "req_scheme_id",
    "mobile_number",
    "lapp_date",
)

_WORKLOAD_QUERY = """
WITH judged AS (
    SELECT
        lower(rtrim(choose_squad(lapp_status, loan_city, req_scheme_id))) AS squad,
        lower(rtrim(coalesce(lapp_stage, ''))) AS stage,
        mobile_validity(mobile_number) = 'valid' AS is_reachable,
        shift_date_key(lapp_date, 0) >= lookback_date_key({lookback_days}) AS is_recent,
        shift_date_key(lapp_date, {ageing_days}) <= lookback_date_key(0) AS is_old
    FROM {applications}
)
SELECT
    squad,
    stage,
    count(*) AS applications,
    count_if(is_reachable) AS reachable,
    count_if(is_recent) AS recent,
    count_if(is_recent AND is_old) AS ageing,
    count_if(is_recent AND is_old AND is_reachable) AS ageing_reachable
FROM judged
GROUP BY squad, stage
"""


def run_sql(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    query: str,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run a Spark SQL `query` over the source and published tables, with the business rules available as functions.

    The functions are mobile_validity(number), shift_date_key(date_text, days), lookback_date_key(days) and
    choose_squad(status, city, scheme). Each table named in the query is registered as a temporary view, and all
    are read from the same release.
    """
    release = Release(Warehouse(spark, input_dir, output_dir))
    register_rule_functions(release.read("lookup_meta"), as_of)
    for name in set(re.findall(r"\w+", query.lower())):
        if (table_df := release.find(name)) is not None:
            table_df.createOrReplaceTempView(name)
    return spark.sql(query)


def squad_workload(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = 30,
    ageing_days: int = 15,
) -> DataFrame:
    """Count non-archived applications by squad and stage, including how many are recent, ageing and reachable by phone.

    The report is a SQL query built on the business rule functions, which remain registered in the session afterwards.
    """
    register_rule_functions(read_table(spark, input_dir, "lookup_meta"), as_of)
    attributes = attributes_from_keys(
        *_WORKLOAD_ATTRIBUTES, "is_archived", coll_id="lapp"
    )
    applications_df = pivot_all_objects(
        read_table(spark, input_dir, "lapp_meta"), attributes
    )
    unarchived_df = applications_df.filter(
        f"{matches_label('is_archived.value', 'yes')} IS NOT TRUE"
    )
    values_df = project(
        unarchived_df, **{name: f"{name}.value" for name in _WORKLOAD_ATTRIBUTES}
    )
    return spark.sql(
        _WORKLOAD_QUERY,
        applications=values_df,
        lookback_days=lookback_days,
        ageing_days=ageing_days,
    )
