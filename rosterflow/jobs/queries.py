"""Dry runs of the jobs on a folder of Parquet tables. Each writes to its own scratch warehouse."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.jobs import (
    duplicates,
    journal,
    register,
    restatement,
    staging,
)
from rosterflow.jobs.recovery import simulate_recovery
from rosterflow.plans.inputs import read_enriched_lines, read_staging, read_stored_model
from rosterflow.plans.model import HISTORY, MODEL_TABLES, POST, denormalize_details
from rosterflow.plans.screening import validate_roster
from rosterflow.profile import DEFAULT_PROFILE
from rosterflow.sources import inbox
from rosterflow.sources.database import Database
from rosterflow.sources.listing import list_folder
from rosterflow.sources.scratch import create_scratch_folder, create_scratch_warehouse
from rosterflow.sources.tables import LINEAGE_COLUMNS, read_table
from rosterflow.sources.warehouse import Warehouse


def screen_roster_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid rows, and return every roster row's validation result and amount."""
    roster = read_table(spark, folder, "roster_lines")
    staging.quarantine_lines(create_scratch_warehouse(spark), roster)
    return validate_roster(roster).select(
        *LINEAGE_COLUMNS, "cleaned", "verdict", "amount"
    )


def build_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staging table from the roster lines, and return it as written."""
    roster = read_table(spark, folder, "roster_lines")
    return staging.build_staging(create_scratch_warehouse(spark), roster)


def apply_late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly pay from on-time lines, upsert late-arriving ones, and return the changes."""
    warehouse = create_scratch_warehouse(spark)
    lines = read_staging(spark, folder)
    restatement.write_monthly_pay(warehouse, lines.filter(~restatement.is_late()))
    restated = restatement.upsert_monthly_pay(
        warehouse, lines.filter(restatement.is_late())
    )
    return restatement.pay_changes(warehouse.read(restatement.MONTHLY_PAY), restated)


def append_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Append new employees to the stored ones, and return the whole table."""
    warehouse = create_scratch_warehouse(spark)
    before = register.initialize_register(
        warehouse, read_table(spark, folder, "stored_employees")
    )
    register.append_employees(warehouse, read_enriched_lines(spark, folder))
    changes = register.diff_registers(before, warehouse.read(register.REGISTER))
    is_new = F.col("stored_id").isNull().alias("added")
    return changes.select("name", "gender", "status", "hire_date", is_new, "id")


def upsert_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stored employees from staging, and return the action taken for each."""
    warehouse = create_scratch_warehouse(spark)
    before = register.initialize_register(
        warehouse, read_table(spark, folder, "stored_employees")
    )
    register.upsert_employees(warehouse, read_enriched_lines(spark, folder))
    changes = register.diff_registers(before, warehouse.read(register.REGISTER))
    return changes.select(
        "name", "stored_id", "gender", "status", "hire_date", "action"
    )
