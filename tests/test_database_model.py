"""Tests for loading into an externally managed schema, using an embedded database."""

import uuid

import pytest
from pyspark.sql import functions as F
from rosterflow.plans.model import HISTORY
from rosterflow.sources.database import Database
from tests.support import collect_sorted_rows, settings

# Externally managed tables, with narrower types than ours and their own constraints.
EXISTING_TABLE_SCHEMAS = {
    "branch": "name VARCHAR(40)",
    "division": "name VARCHAR(40)",
    "type_employee": "description VARCHAR(40)",
    "department": """name VARCHAR(40), branch_id BIGINT REFERENCES branch,
        division_id BIGINT REFERENCES division""",
    "position": "name VARCHAR(40)",
    "department_position": """department_id BIGINT REFERENCES department,
        position_id BIGINT REFERENCES position, base_salary DECIMAL(12, 2)""",
    "employee": """name VARCHAR(40), gender CHAR(1),
        type_employee_id BIGINT REFERENCES type_employee,
        department_position_id BIGINT REFERENCES department_position, status BOOLEAN,
        hire_date DATE, badge VARCHAR(9) DEFAULT 'none'""",
    "employee_position_history": """employee_id BIGINT REFERENCES employee,
        department_position_id BIGINT REFERENCES department_position,
        start_date DATE, end_date DATE, salary DECIMAL(12, 2)""",
    "payroll": "payroll_date DATE UNIQUE, description VARCHAR(40)",
}
PAYROLL_DETAIL_DDL = """CREATE TABLE payroll_detail (
    payroll_id BIGINT REFERENCES payroll, employee_id BIGINT REFERENCES employee,
    employee_position_history_id BIGINT REFERENCES employee_position_history,
    salary DECIMAL(12, 2) CHECK (salary > 0), deductions DECIMAL(12, 2),
    PRIMARY KEY (payroll_id, employee_id))"""


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def create_existing_tables(spark, database, id_type="BIGINT"):
    ddl = [
        f"CREATE TABLE {name} (id BIGINT PRIMARY KEY, {columns})"
        for name, columns in EXISTING_TABLE_SCHEMAS.items()
    ]
    typed_ddl = (
        statement.replace("BIGINT", id_type) for statement in [*ddl, PAYROLL_DETAIL_DDL]
    )
    database.execute(spark, *typed_ddl, "INSERT INTO branch VALUES (1, 'NORTE')")


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_sparse_ids_are_read_into_balanced_partitions(spark, database):
    ids_df = spark.range(6000).select(
        (F.col("id") + F.col("id") % 2 * 2**50).alias("id")
    )
    database.create("numbers", ids_df.coalesce(1), ["id"])
    result_df = database.read_by_range(spark, "numbers", "id")
    assert (
        collect_sorted_rows(result_df) == collect_sorted_rows(ids_df)
        and get_max_partition_rows(result_df) <= 1500
    )
