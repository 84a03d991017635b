"""Jobs that write the staging table and quarantine rejected rows."""

from pyspark.sql import DataFrame

from rosterflow.plans.backfill import build_master
from rosterflow.plans.screening import kept_lines, rejected_lines
from rosterflow.plans.staging import stage
from rosterflow.profile import DEFAULT_PROFILE, Profile
from rosterflow.sources.scratch import materialize
from rosterflow.sources.warehouse import Transaction, Warehouse

STAGING = "staging"
REJECTED_LINES = "rejected_lines"


def write_staging(transaction: Transaction, staging: DataFrame) -> DataFrame:
    """Replace the staging table, partitioned by period to allow partition pruning."""
    return transaction.replace(STAGING, staging, partition_by=["fecha"])


def build_staging(
    warehouse: Warehouse, roster: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Validate, cast and backfill a roster, replace the staging table, and return the written rows.

    If no line passes validation, the existing table is left unchanged.
    """
    valid_lines = kept_lines(roster, profile)
    staging = stage(
        valid_lines,
        materialize(build_master(valid_lines, profile=profile), "master"),
        profile,
    )
    if valid_lines.isEmpty():
        return staging.limit(0)
    with warehouse.transaction() as transaction:
        return write_staging(transaction, staging)


def quarantine_lines(
    warehouse: Warehouse, roster: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> None:
    """Replace `REJECTED_LINES` with the roster rows that fail validation."""
    with warehouse.transaction() as transaction:
        transaction.replace(REJECTED_LINES, rejected_lines(roster, profile))
