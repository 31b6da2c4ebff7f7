"""Entry points for the portfolio reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.clock import AS_OF
from duebook.plans.drawdowns.records import describe
from duebook.plans.portfolio import arrears, earnings, recovery
from duebook.sources.extract import read_table, read_tables


def portfolio_delinquency(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return portfolio loan counts, principal and overdue amounts by month, delinquency bucket and movement."""
    return arrears.compute_delinquency_mix(
        arrears.build_bucketed_months(
            read_table(spark, input_dir, "loan_entries"), as_of
        )
    )


def roll_rate_matrix(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the monthly share of loans and principal that rolled between each pair of delinquency buckets."""
    return arrears.compute_roll_rates(
        arrears.build_bucketed_months(
            read_table(spark, input_dir, "loan_entries"), as_of
        )
    )


def roll_rate_projection(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF, months_ahead: int = 12
) -> DataFrame:
    """Forecast the monthly delinquency mix of open loans from historical roll rates."""
    return arrears.project_delinquency_mix(
        read_table(spark, input_dir, "loan_entries"), as_of, months_ahead
    )


def vintage_curves(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the share of loans ever more than 30 or 90 days past due, by disbursal cohort and months on book."""
    return arrears.compute_vintage_curves(
        read_table(spark, input_dir, "loan_entries"), as_of
    )


def delinquency_spells(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each continuous period in which a loan had overdue instalments, with its peak severity and cure status."""
    return arrears.find_delinquency_spells(
        read_table(spark, input_dir, "loan_entries"), as_of
    )


def collection_efficiency(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly collections against overdue and newly billed instalments, and the number of loans with a bounce."""
    return recovery.compute_collection_efficiency(
        read_table(spark, input_dir, "loan_entries"), as_of
    )


def _load_loan_positions(spark: SparkSession, input_dir: str, as_of: date) -> DataFrame:
    return recovery.compute_loan_positions(
        *read_tables(spark, input_dir, "loan_entries", "sublan", "lapp_meta"), as_of
    )


def customer_exposure(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's exposure and worst delinquency across their open loans."""
    return recovery.compute_customer_exposure(
        _load_loan_positions(spark, input_dir, as_of)
    )


def top_overdue_loans(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    per_city: int = recovery.LOANS_PER_CITY,
) -> DataFrame:
    """Return the open loans with the largest overdue instalments in each city, for field collection."""
    return recovery.get_top_overdue_loans(
        _load_loan_positions(spark, input_dir, as_of), per_city
    )


def income_by_product(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly disbursals, income and annualised interest yield by lending partner and product."""
    months = earnings.build_monthly_earnings(
        *read_tables(spark, input_dir, "loan_entries", "sublan"), as_of
    )
    return earnings.compute_income_and_yield(months)


def dealer_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return drawdown volume, subvention and direct-debit outcomes by dealer and disbursal month."""
    return earnings.compute_dealer_performance(
        describe(read_table(spark, input_dir, "loan_entries"))
    )


def loan_realised_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each closed loan's realised annual yield from its cash flows."""
    return earnings.compute_realised_yields(
        read_table(spark, input_dir, "loan_entries")
    )
