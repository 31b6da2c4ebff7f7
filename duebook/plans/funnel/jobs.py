"""Entry points for the funnel reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.clock import AS_OF
from duebook.plans.funnel import conversion, operations, people
from duebook.sources.extract import read_table, read_tables


def funnel_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the applications that reached each funnel step, by month and marketing source."""
    return conversion.build_application_funnel(
        *read_tables(spark, input_dir, "lapp_meta", "process_turnaround")
    )


def lead_conversion(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report conversion from leads to applications and disbursed loans, by lead month and marketing source."""
    tables = read_tables(
        spark, input_dir, "lead_meta", "lapp_meta", "sublan", "loan_entries"
    )
    return conversion.build_lead_funnel(*tables, as_of)


def bureau_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the monthly cost of credit bureau pulls per vendor, including the number of repeat pulls."""
    return operations.compute_bureau_pull_costs(
        read_table(spark, input_dir, "process_turnaround")
    )


def approx_turnaround_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate median and tail turnaround times per processing stage and month."""
    return operations.compute_turnaround_percentiles(
        read_table(spark, input_dir, "process_turnaround")
    )


def approx_distinct_applicants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of applicants and leads, identified by phone number."""
    return people.estimate_distinct_people(
        *read_tables(spark, input_dir, "lapp_meta", "lead_meta")
    )


def applicant_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group applications and leads that are linked, directly or transitively, by phone, email or tax number."""
    return people.build_identity_groups(
        *read_tables(spark, input_dir, "lapp_meta", "lead_meta")
    )
