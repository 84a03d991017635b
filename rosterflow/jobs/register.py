"""The employee register: a standalone table with no foreign keys to posts or categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import first_matching_label
from rosterflow.operators.keys import find_new_rows, with_new_ids
from rosterflow.plans import careers
from rosterflow.plans.merges import EMPLOYEE_ATTRIBUTES, refreshed_employees
from rosterflow.profile import DEFAULT_PROFILE, Profile
from rosterflow.sources.scratch import materialize
from rosterflow.sources.warehouse import Warehouse

REGISTER = "employee_register"
REGISTER_SCHEMA = (
    "id bigint, name string, gender string, status boolean, hire_date date"
)


def initialize_register(warehouse: Warehouse, employees: DataFrame) -> DataFrame:
    """Replace the register with a copy of an employee table, and return it."""
    with warehouse.transaction() as transaction:
        return transaction.replace(
            REGISTER, employees.select("id", "name", *EMPLOYEE_ATTRIBUTES)
        )


def _build_new_employees(people: DataFrame, register: DataFrame) -> DataFrame:
    eligible = people.filter("admitted").withColumnRenamed("active", "status")
    new_employees = find_new_rows(eligible, register, ["name"], unique=True)
    return with_new_ids(new_employees, register).select(*register.columns)


def append_employees(
    warehouse: Warehouse, lines: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> None:
    """Append new employees from `enrich_lines` output with unused ids. No rows are updated."""
    with warehouse.transaction() as transaction:
        register = transaction.read(REGISTER, REGISTER_SCHEMA)
        transaction.append(
            REGISTER, _build_new_employees(careers.people(lines, profile), register)
        )


def upsert_employees(
    warehouse: Warehouse, lines: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> None:
    """Insert new employees and update stale ones."""
    people = materialize(
        careers.people(lines, profile).drop("post", "category"), "people"
    )
    with warehouse.transaction() as transaction:
        register = transaction.read(REGISTER, REGISTER_SCHEMA)
        refreshed = refreshed_employees(register, people)
        transaction.replace(
            REGISTER, refreshed.unionByName(_build_new_employees(people, register))
        )


def diff_registers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `after` with each row's id in `before` (`stored_id`) and change type (`action`)."""
    attributes = F.struct(*EMPLOYEE_ATTRIBUTES)
    previous = before.select(
        "id", F.col("id").alias("stored_id"), attributes.alias("old")
    )
    action = first_matching_label(
        [
            ("inserted", F.col("stored_id").isNull()),
            ("updated", ~attributes.eqNullSafe(F.col("old"))),
        ],
        "unchanged",
    )
    return after.join(previous, "id", "left").withColumn("action", action).drop("old")
