"""Entry points of the statement, repayment and control jobs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.clock import AS_OF, NOW
from duebook.operators import series
from duebook.operators.merges import insert_missing
from duebook.operators.scope import Keys, Scope
from duebook.plans.changes.queue import changed_loans
from duebook.plans.ledger import (
    bounces,
    controls,
    reconciliation,
    repayments,
    restructuring,
    statements,
)
from duebook.session import run_concurrently
from duebook.sources.extract import validate_schema, read_table, read_tables
from duebook.sources.scratch import materialise
from duebook.sources.warehouse import Warehouse


def ledger_statement(
    spark: SparkSession, input_dir: str, loans: Keys = None
) -> DataFrame:
    """Return the ledger legs of `loans`, defaulting to the loans in the change queue."""
    if loans is None:
        loans = changed_loans(read_table(spark, input_dir, "data_changes"))
    return statements.list_legs(
        read_table(spark, input_dir, "loan_entries"),
        Scope.of(spark, loans, "sublan_id"),
    )


def daily_balance_statement(
    spark: SparkSession, input_dir: str, now: datetime = NOW, loans: Keys = None
) -> DataFrame:
    """Return ledger legs with the principal, instalment dues, dues and excess balances after each posting date.

    Covers all loans unless `loans` is given.
    """
    entries = Scope.of(spark, loans, "sublan_id").narrow(
        read_table(spark, input_dir, "loan_entries"), "sublan_id"
    )
    return statements.with_daily_balances(entries, now)


def month_calendar(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert any missing months in the ledger's date range into the calendar table, and return the table."""
    with Warehouse(spark, input_dir, output_dir).release() as release:
        months = series.build_month_calendar(release.read("loan_entries"), "entry_date")
        return release.overwrite(
            "month_calendar",
            insert_missing(release.find("month_calendar"), months, ["obs_month"]),
        )


def instalments_left(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loans: Keys = None,
) -> DataFrame:
    """Publish instalments with running totals, and return the unpaid ones.

    Covers all loans unless `loans` is given.
    """
    scope = Scope.of(spark, loans, "sublan_id")
    with Warehouse(spark, input_dir, output_dir).release() as release:
        legs = repayments.get_repayment_legs(
            scope.narrow(release.read_by("loan_entries", "sublan_id"), "sublan_id")
        )
        instalments = release.replace(
            "instalment_totals", repayments.compute_instalment_totals(legs), scope.keys
        )
        return release.replace(
            "instalments_left",
            repayments.find_unpaid_instalments(instalments, legs),
            scope.keys,
        )


def repayment_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loans: Keys = None,
) -> DataFrame:
    """Publish and return each loan's totals of receipts, fully paid instalments and unpaid instalments.

    Covers all loans unless `loans` is given. Also publishes the underlying regular receipts, with running
    totals, and the excess receipts.
    """
    scope = Scope.of(spark, loans, "sublan_id")
    with Warehouse(spark, input_dir, output_dir).release() as release:
        entries = scope.narrow(
            release.read_by("loan_entries", "sublan_id"), "sublan_id"
        )
        legs = repayments.get_repayment_legs(entries)
        summary, *_ = run_concurrently(
            spark,
            lambda: release.replace(
                "repayment_summary",
                repayments.summarise_repayments(entries, legs),
                scope.keys,
            ),
            lambda: release.replace(
                "receipt_totals", repayments.compute_receipt_totals(legs), scope.keys
            ),
            lambda: release.replace(
                "excess_receipts", repayments.get_excess_receipts(legs), scope.keys
            ),
        )
        return summary


def restructuring_pack(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
    loans: Keys = None,
) -> DataFrame:
    """Write statements, unpaid instalments and repayment summaries for `loans`, and return the amounts owed.

    Defaults to open loans that are over 90 days past due. Each run overwrites the previous pack.
    """
    scope = Scope.of(spark, loans, "sublan_id")
    with Warehouse(spark, input_dir, output_dir).release() as release:
        entries = scope.copy(release.read_by("loan_entries", "sublan_id"), "sublan_id")
        arrears = restructuring.compute_current_arrears(entries, now.date())
        if loans is None:
            arrears = materialise(
                arrears.filter(
                    f"NOT is_closed AND dpd_days > {restructuring.DPD_THRESHOLD}"
                )
            )
            entries = Scope(arrears.select("sublan_id")).copy(entries, "sublan_id")
        legs = repayments.get_repayment_legs(entries)
        unpaid_instalments = repayments.find_unpaid_instalments(
            repayments.compute_instalment_totals(legs), legs
        )
        summary, published_unpaid, _ = run_concurrently(
            spark,
            lambda: release.overwrite(
                "pack_repayment_summary", repayments.summarise_repayments(entries, legs)
            ),
            lambda: release.overwrite("pack_instalments_left", unpaid_instalments),
            lambda: release.overwrite(
                "pack_daily_balance_statement",
                statements.with_daily_balances(entries, now),
            ),
        )
    return restructuring.compute_amounts_owed(
        entries, arrears, summary, published_unpaid
    )


def instalment_settlement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each instalment with the receipt that settled it and the number of days late."""
    return repayments.settle_instalments(
        repayments.get_repayment_legs(read_table(spark, input_dir, "loan_entries"))
    )


def ledger_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report unbalanced or duplicate entry sets, and write their legs to the review table.

    Raises `SchemaMismatch` if a ledger column is missing or has the wrong type.
    """
    validate_schema(spark, input_dir, "loan_entries")
    with Warehouse(spark, input_dir, output_dir).release() as release:
        entries = release.read("loan_entries")
        candidate_legs = materialise(
            controls.get_entry_set_legs(
                entries, materialise(controls.find_candidate_invalid_sets(entries))
            )
        )
        invalid_sets = release.overwrite(
            "ledger_faults", controls.find_invalid_entry_sets(candidate_legs)
        )
        release.overwrite(
            "ledger_review",
            controls.get_entry_set_legs(candidate_legs, invalid_sets, "problem"),
        )
        return invalid_sets


def ledger_trial_balance(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the monthly trial balance of the whole loan book by head and account."""
    return controls.compute_trial_balance(
        read_table(spark, input_dir, "loan_entries"), as_of
    )


def backdated_restatements(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the month-end principal and receipts restated by back-dated postings after the month ended."""
    return controls.find_restated_month_ends(
        read_table(spark, input_dir, "loan_entries"), as_of
    )


def bounce_recovery(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each failed direct debit with the loan's status at the time and recoveries within 7, 30 and 90 days."""
    return bounces.compute_bounce_recoveries(
        read_table(spark, input_dir, "loan_entries"), as_of
    )


def loan_source_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the ledger with the loan terms.

    Reports missing loans, mismatched sanction amounts and accounts, and broken foreign key references.
    """
    table_names = (
        "loan_entries",
        "sublan",
        "sublan_collection",
        "lookup_meta",
        "lapp_meta",
    )
    return reconciliation.reconcile_loans(*read_tables(spark, input_dir, *table_names))
