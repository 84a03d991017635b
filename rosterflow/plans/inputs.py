"""Read the inputs for plans, checks and reports from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.plans.careers import payroll_facts
from rosterflow.plans.dimensions import enrich_lines
from rosterflow.plans.model import DETAIL, HISTORY, POST, Model
from rosterflow.plans.screening import kept_lines
from rosterflow.sources.tables import read_table

# Maps each model table to the name of its exported Parquet table.
STORED_TABLES = {
    "division": "stored_divisions",
    "type_employee": "stored_employee_types",
    "department": "stored_departments",
    "position": "stored_positions",
    POST: "stored_posts",
    "employee": "stored_employees",
    HISTORY: "stored_history",
    "payroll": "stored_payrolls",
    DETAIL: "stored_payments",
}

# Tables describing employees and their posts, excluding the payroll and payment tables.
STAFF_TABLES = tuple(
    table for table in STORED_TABLES if table not in ("payroll", DETAIL)
)


def read_valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the roster lines in `folder` that pass validation."""
    return kept_lines(read_table(spark, folder, "roster_lines"))


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staging lines in `folder`."""
    return read_table(spark, folder, "staging_lines")


def read_enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staging lines in `folder` and enrich them with person and post columns."""
    return enrich_lines(
        read_staging(spark, folder), read_table(spark, folder, "branches")
    )


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build payroll facts from the staging lines in `folder`."""
    return payroll_facts(read_enriched_lines(spark, folder))


def read_stored_model(spark: SparkSession, folder: str, *tables: str) -> Model:
    """Read the given tables of the model exported to `folder`, defaulting to `STAFF_TABLES`."""
    return {
        table: read_table(spark, folder, STORED_TABLES[table])
        for table in tables or STAFF_TABLES
    }
