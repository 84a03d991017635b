"""Queries that run the data quality checks on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.plans.inputs import read_enriched_lines, read_staging, read_stored_model
from rosterflow.plans.model import HISTORY, POST
from rosterflow.quality import integrity, losses, rosters, staging
from rosterflow.sources.tables import read_table


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report which fields the sheets contain each month and how many header variants each has."""
    return rosters.header_drift(read_table(spark, folder, "sheet_rows"))


def file_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pay period and trusted-source flags derived from each file name."""
    return rosters.file_periods(read_table(spark, folder, "roster_lines"))


def control_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each file's control total with the sum of its valid lines."""
    return rosters.check_control_totals(read_table(spark, folder, "roster_lines"))


def parse_hire_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each distinct hire date string is parsed."""
    return rosters.profile_hire_date_parsing(read_table(spark, folder, "roster_lines"))


def date_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Detect which files use month-first hire dates."""
    return rosters.detect_date_order(read_table(spark, folder, "roster_lines"))


def swapped_hire_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return hire dates in month-first files that are misparsed as day-first, with the corrected date."""
    return rosters.swapped_hire_dates(read_table(spark, folder, "roster_lines"))


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each text column of the staging table by period."""
    return staging.column_profile(read_staging(spark, folder))


def frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names, branches and titles that appear on at least 1% of all lines."""
    return staging.frequent_keys(read_staging(spark, folder))


def duplicate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return employees listed more than once in a month, with the excess amount paid."""
    return staging.duplicate_payments(read_staging(spark, folder))


def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly salaries that are far from the employee's median salary."""
    return staging.salary_outliers(read_staging(spark, folder))


def payments_before_hire(spark: SparkSession, folder: str) -> DataFrame:
    """Return employees paid for periods that ended before their earliest recorded hire date."""
    return staging.payments_before_hire(read_staging(spark, folder))


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of files in the same period that have at least 90% of their employees in common."""
    return staging.resent_files(read_staging(spark, folder))


def audit_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Return a reproducible 2% sample of lines, stratified by period and branch."""
    return staging.audit_sample(read_staging(spark, folder), seed)


def employees_left_out(spark: SparkSession, folder: str) -> DataFrame:
    """Return the employees dropped by the model load, with the reason."""
    return losses.employees_left_out(read_enriched_lines(spark, folder))


def staging_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile line counts and amounts between staging and the fact table."""
    return losses.fact_reconciliation(read_enriched_lines(spark, folder))


def stored_model_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the integrity violations in the stored employee and history tables."""
    return integrity.find_violations(
        read_stored_model(spark, folder, "employee", HISTORY, POST)
    )
