"""The input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterflow.profile import ROSTER_FIELDS

# A line's source file and row number. Rows that match on both columns are duplicates.
LINEAGE_COLUMNS = ("source_file", "source_row")

# The source file's arrival time. Steps that do not use it pass it through when present.
ARRIVAL_COLUMN = "received_at"

_LINEAGE_SCHEMA = "source_file string, source_row bigint"

SCHEMAS = {
    "workbooks": "source_file string, received_at timestamp, content binary",
    "sheet_rows": f"{_LINEAGE_SCHEMA}, cells array<string>",
    "roster_lines": ", ".join(
        [_LINEAGE_SCHEMA, *(f"{field} string" for field in ROSTER_FIELDS)]
    ),
    "staging_lines": (
        f"{_LINEAGE_SCHEMA}, cantidad bigint, sucursal string, direccion string, departamento string, "
        "nombres string, apellidos string, posicion string, sueldo_nominal decimal(18,2), "
        "estatus string, genero string, fecha date, fecha_contratacion date, received_at timestamp"
    ),
    "branches": "id bigint, name string",
    "stored_divisions": "id bigint, name string",
    "stored_employee_types": "id bigint, description string",
    "stored_departments": "id bigint, name string, branch_id bigint, division_id bigint",
    "stored_positions": "id bigint, name string",
    "stored_posts": (
        "id bigint, department_id bigint, position_id bigint, base_salary decimal(18,2)"
    ),
    "stored_employees": (
        "id bigint, name string, gender string, type_employee_id bigint, "
        "department_position_id bigint, status boolean, hire_date date"
    ),
    "stored_history": (
        "id bigint, employee_id bigint, department_position_id bigint, "
        "start_date date, end_date date, salary decimal(18,2)"
    ),
    "stored_payrolls": "id bigint, payroll_date date, description string",
    "stored_payments": (
        "payroll_id bigint, employee_id bigint, employee_position_history_id bigint, "
        "salary decimal(18,2), deductions decimal(18,2)"
    ),
}
SCHEMAS["retyped_lines"] = SCHEMAS["staging_lines"]


def get_arrival_columns(df: DataFrame) -> list[str]:
    """Return `[ARRIVAL_COLUMN]` if the DataFrame has that column, otherwise an empty list."""
    return [ARRIVAL_COLUMN] if ARRIVAL_COLUMN in df.columns else []


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet` with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def write_table(df: DataFrame, folder: str, table: str) -> None:
    """Write a table to the path used by `read_table`. Fails if the path already exists."""
    df.write.parquet(f"{folder}/{table}.parquet")


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for a DataFrame without triggering a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame whose plan lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).filter("false")
