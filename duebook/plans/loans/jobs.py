"""Entry points of the loan observation jobs.

A loan's observation period runs from its first ledger leg through its last closure, or through the
as-of date if it is still open.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.clock import AS_OF
from duebook.operators.scope import Keys, Scope
from duebook.plans.loans import (
    daily,
    debits,
    delinquency,
    history,
    measures,
    observations,
    terms,
)
from duebook.plans.loans.legs import LEG_COLUMNS, NARROW_DUES, STANDARD_DUES, DuesRules
from duebook.plans.loans.timeline import PERIOD, LoanTasks, Section, build_monthly_table
from duebook.session import spread_over
from duebook.sources.extract import read_table, read_tables
from duebook.sources.warehouse import Release, Warehouse


def publish_monthly(
    release: Release,
    entries: DataFrame,
    scope: Scope,
    as_of: date,
    rules: DuesRules = STANDARD_DUES,
) -> None:
    """Replace the in-scope loans' rows in the monthly and latest-month tables, using their legs in `entries`."""
    with _scoped_observations(release, entries, scope, as_of, rules) as monthly_obs:
        written_obs = release.replace("loan_monthly_obs", monthly_obs, scope.keys)
        release.replace(
            "loan_dataset",
            observations.latest_observations(written_obs, as_of),
            scope.keys,
        )


@contextmanager
def _scoped_observations(
    release: Release,
    entries: DataFrame,
    scope: Scope,
    as_of: date,
    rules: DuesRules,
    latest_only: bool = False,
) -> Iterator[DataFrame]:
    """Yield the in-scope loans' observations. Write them inside the block to size parallelism to the loan book."""
    tasks = LoanTasks.sized_for(entries, as_of)
    with spread_over(release.spark, tasks.count):
        yield observations.monthly_observations(
            entries, _load_terms(release, scope), as_of, rules, latest_only, tasks
        )


def _load_terms(release: Release, scope: Scope) -> DataFrame:
    return terms.build_all_terms(
        *(release.read_by(name, key) for name, key in terms.SOURCE_KEYS.items()), scope
    )


def read_scoped_ledger(release: Release, scope: Scope) -> DataFrame:
    """Read the in-scope loans' legs for reuse by several consumers, pruned to the columns the loan tables need."""
    return scope.copy(
        release.read_by("loan_entries", "sublan_id"), "sublan_id", LEG_COLUMNS
    )


def loan_monthly_obs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    loans: Keys = None,
    rules: DuesRules = STANDARD_DUES,
) -> DataFrame:
    """Publish monthly observations for all loans, or rebuild only `loans`, and return the overview columns."""
    scope = Scope.of(spark, loans, "sublan_id")
    with Warehouse(spark, input_dir, output_dir).release() as release:
        with _scoped_observations(
            release, read_scoped_ledger(release, scope), scope, as_of, rules
        ) as monthly_obs:
            release.replace("loan_monthly_obs", monthly_obs, scope.keys)
    return release.read("loan_monthly_obs").selectExpr(*observations.OVERVIEW_COLUMNS)


def loan_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    loans: Keys = None,
    rules: DuesRules = STANDARD_DUES,
) -> DataFrame:
    """Publish each loan's latest monthly observation as its current position, and return the overview columns."""
    scope = Scope.of(spark, loans, "sublan_id")
    with Warehouse(spark, input_dir, output_dir).release() as release:
        with _scoped_observations(
            release,
            read_scoped_ledger(release, scope),
            scope,
            as_of,
            rules,
            latest_only=True,
        ) as latest_obs:
            release.replace("loan_dataset", latest_obs, scope.keys)
    return release.read("loan_dataset").selectExpr(*observations.OVERVIEW_COLUMNS)


def loan_monthly_obs_narrow_dues(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    loans: Keys = None,
) -> DataFrame:
    """Publish the monthly and latest-month tables together using `NARROW_DUES`: three dues accounts, no waivers."""
    scope = Scope.of(spark, loans, "sublan_id")
    with Warehouse(spark, input_dir, output_dir).release() as release:
        publish_monthly(
            release, read_scoped_ledger(release, scope), scope, as_of, NARROW_DUES
        )
    return release.read("loan_monthly_obs").selectExpr(*observations.OVERVIEW_COLUMNS)


def loan_daily_obs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    loans: Keys = None,
    rules: DuesRules = STANDARD_DUES,
) -> DataFrame:
    """Overwrite the daily observation table with one row per loan and day, for all loans or only `loans`."""
    with Warehouse(spark, input_dir, output_dir).release() as release:
        entries = read_scoped_ledger(release, Scope.of(spark, loans, "sublan_id"))
        return release.overwrite(
            "loan_daily_obs", daily.build_daily_observations(entries, as_of, rules)
        )


def _load_monthly_table(
    spark: SparkSession, input_dir: str, as_of: date, *sections: Section
) -> DataFrame:
    return build_monthly_table(
        read_table(spark, input_dir, "loan_entries"), as_of, sections
    )


def loan_months(spark: SparkSession, input_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each loan's observation months; the last one ends at closure or the as-of date."""
    return _load_monthly_table(spark, input_dir, as_of, PERIOD)


def monthly_balances(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return sanction, utilisation, bank receipts, excess and opening principal per loan and month."""
    return _load_monthly_table(spark, input_dir, as_of, measures.BALANCES)


def monthly_charges(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return running totals of the seven fees and penalties, and each month's new penalty dues."""
    return _load_monthly_table(spark, input_dir, as_of, measures.CHARGES)


def monthly_income(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return four interest and three fee income measures per loan and month; insurance income is cumulative."""
    return _load_monthly_table(
        spark, input_dir, as_of, measures.INCOME, measures.INSURANCE_INCOME
    )


def monthly_instalments(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the instalments billed each month, split into interest and principal, with running totals."""
    return _load_monthly_table(spark, input_dir, as_of, measures.INSTALMENTS)


def loan_milestones(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the sanction, first disbursal, first instalment and latest receipt dates as of each month end."""
    return _load_monthly_table(spark, input_dir, as_of, history.MILESTONES)


def loan_status_history(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each loan's month-end status, final status, and closure date, mode and amount."""
    return _load_monthly_table(spark, input_dir, as_of, history.STATUS)


def schedule_asof(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the repayment schedule in effect at each month end: the last posted one dated on or before it."""
    return _load_monthly_table(spark, input_dir, as_of, history.SCHEDULE)


def moratorium_flags(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag the months in which each loan had a payment holiday, and whether it ever had one."""
    return _load_monthly_table(spark, input_dir, as_of, history.HOLIDAYS)


def bounce_metrics(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    point_in_time: bool = False,
) -> DataFrame:
    """Return failed direct debit metrics per loan and month: a flag, leg counts and the first bounce month.

    With `point_in_time`, a late fee does not backfill the first bounce month into earlier months.
    """
    return _load_monthly_table(
        spark,
        input_dir,
        as_of,
        debits.BOUNCES_AS_KNOWN if point_in_time else debits.BOUNCES,
    )


def bounce_metrics_point_in_time(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return failed direct debit metrics as of each month end, without look-ahead bias, for backtests."""
    return bounce_metrics(spark, input_dir, as_of, point_in_time=True)


def last_debit_outcome(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the outcome and date of each month's last direct debit, or null if the month has none."""
    return _load_monthly_table(spark, input_dir, as_of, debits.LAST_DEBIT)


def monthly_dues_rollup(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each month's opening and closing dues, with no grace period, and the amount knocked off (settled)."""
    return _load_monthly_table(spark, input_dir, as_of, delinquency.MONTH_END)


def graced_month_end(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return month-end days past due, principal and overdue amounts, counting payments by the 2nd of the next month."""
    return _load_monthly_table(spark, input_dir, as_of, delinquency.GRACE)


def dpd_buckets(spark: SparkSession, input_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each month's delinquency bucket, the previous month's bucket, and the movement between them."""
    return _load_monthly_table(spark, input_dir, as_of, delinquency.DELINQUENCY)


def loan_quality(spark: SparkSession, input_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each month's asset classification, from Standard to Doubtful."""
    return _load_monthly_table(spark, input_dir, as_of, delinquency.ASSET_QUALITY)


def relevant_principal(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return, for each month, the principal outstanding as of the loan's last fully paid instalment."""
    return _load_monthly_table(spark, input_dir, as_of, delinquency.RELEVANT_PRINCIPAL)


def daily_closing_balances(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the closing principal and dues balances per loan and day."""
    return daily.compute_daily_closing_balances(
        read_table(spark, input_dir, "loan_entries"), as_of
    )


def daily_additions(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each day's instalments, charges and waivers, and the instalments deferred by a payment holiday."""
    return daily.compute_daily_additions(
        read_table(spark, input_dir, "loan_entries"), as_of
    )


def dues_waterfall(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Split each day's unpaid balance into penalties, holiday adjustment, overdue instalments and primary dues."""
    return daily.compute_daily_waterfall(
        read_table(spark, input_dir, "loan_entries"), as_of
    )


def days_past_due(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each day's overdue principal, overdue interest and days past due, allocating payments FIFO."""
    return daily.compute_daily_overdue(
        read_table(spark, input_dir, "loan_entries"), as_of
    )


def loan_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return product and scheme loan terms in one table, including city, security, mandate and agreement."""
    loans = terms.build_all_terms(
        *read_tables(spark, input_dir, *terms.SOURCE_KEYS)
    ).filter("has_terms")
    return loans.selectExpr(
        "sublan_id",
        f"{terms.LOAN_KIND_EXPR} AS product_or_scheme",
        *terms.PUBLISHED_TERMS,
    )


def product_loan_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the typed terms of product loans, from their attributes, product JSON and parent account."""
    return terms.build_product_terms(read_table(spark, input_dir, "sublan"))


def scheme_loan_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the typed terms of the older scheme loans, from their attributes, scheme and application."""
    return terms.build_scheme_terms(
        *read_tables(spark, input_dir, "sublan", "lookup_meta", "lapp_meta")
    )


def mandate_and_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each loan's direct debit mandate, signed agreement and dealer terms."""
    return terms.build_mandate_terms(
        *read_tables(spark, input_dir, "sublan", "sublan_collection")
    )


def loan_end_dates(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each loan's expected end date per month, from its schedule with a fallback to its terms."""
    return observations.expected_end_dates(
        *read_tables(spark, input_dir, "loan_entries", "sublan"), as_of
    )
