"""Entry points for the drawdown jobs."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.scope import Keys, Scope
from duebook.plans.drawdowns import records
from duebook.sources.extract import read_table
from duebook.sources.warehouse import Release, Warehouse


def drawdown_register(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each credit line's drawdowns, numbered by ID, with their opening date and amount."""
    return records.register(read_table(spark, input_dir, "loan_entries"))


def drawdown_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each drawdown's dates, amounts and dealer from all transactions that reference it."""
    drawdowns = records.describe(read_table(spark, input_dir, "loan_entries"))
    return drawdowns.select("sublan_id", "drawdown_id", *records.FACT_COLUMNS)


def drawdown_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loans: Keys = None,
    dry_run: bool = False,
) -> DataFrame:
    """Publish drawdown records for all loans, or rebuild only those for `loans`, and return the new rows.

    If `dry_run` is set, return the rows without publishing them.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    scope = Scope.of(spark, loans, "sublan_id")
    drawdowns = records.full_records(
        scope.copy(Release(warehouse).read_by("loan_entries", "sublan_id"), "sublan_id")
    )
    if dry_run:
        return drawdowns
    with warehouse.release() as release:
        return release.replace("drawdown_dataset", drawdowns, scope.keys)
