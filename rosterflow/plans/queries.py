"""Queries that run the payroll transformations on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.plans import careers, dimensions, model
from rosterflow.plans.inputs import (
    read_facts,
    read_valid_lines,
    read_enriched_lines,
    read_staging,
    read_stored_model,
)
from rosterflow.profile import Profile
from rosterflow.sources.scratch import materialize
from rosterflow.sources.tables import LINEAGE_COLUMNS, read_table


def name_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the divisions, employment categories and job titles."""
    return dimensions.name_dimensions(read_staging(spark, folder))


def dim_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return the departments of each known branch and division."""
    return dimensions.departments(read_enriched_lines(spark, folder))


def bridge_department_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post (a job title within a department) with its base salary."""
    return dimensions.posts(read_enriched_lines(spark, folder)).select(
        "post.*", "base_salary"
    )


def dim_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pay periods with their Spanish labels."""
    return dimensions.payrolls(read_staging(spark, folder))


def dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per employee: current post and category, gender, hire date and active flag."""
    return careers.employees(read_enriched_lines(spark, folder)).select(
        *careers.EMPLOYEE_COLUMNS
    )


def dim_employee_by_known_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the employee dimension, using each employee's latest non-blank category."""
    employees = careers.employees(
        read_enriched_lines(spark, folder), Profile(fall_back_on_category=True)
    )
    return employees.select(*careers.EMPLOYEE_COLUMNS)


def position_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's posts with their effective date ranges."""
    return careers.position_history(read_enriched_lines(spark, folder)).select(
        *careers.HISTORY_COLUMNS
    )


def position_history_by_branch_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position history, matching lines to branches by name instead of id."""
    branches = read_table(spark, folder, "branches")
    lines = dimensions.resolve_post_by_branch_name(
        read_enriched_lines(spark, folder), branches
    )
    return careers.position_history(lines).select(*careers.HISTORY_COLUMNS)


def fact_payroll_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post, post start date and amount paid for each employee and pay date."""
    return read_facts(spark, folder).drop("gender", "hire_date")


def resolve_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staging line's surrogate keys in the stored model and its first failed lookup."""
    return model.resolve_keys(
        read_enriched_lines(spark, folder), read_stored_model(spark, folder)
    )


def stored_interval_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored history interval in effect on each staging line's date."""
    stored_model = read_stored_model(spark, folder, "employee", model.HISTORY)
    return model.match_lines_to_intervals(read_staging(spark, folder), stored_model)
