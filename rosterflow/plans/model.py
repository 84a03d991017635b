"""The nine payroll model tables, and lookups between their surrogate keys and natural keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.numbers import MONEY_TOTAL
from rosterflow.functions.people import full_name
from rosterflow.functions.text import first_matching_label
from rosterflow.operators.intervals import intervals_as_of
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.keys import id_by_key
from rosterflow.operators.snapshots import distinct_dates
from rosterflow.plans.staging import deduplicate_lines
from rosterflow.sources.scratch import materialize
from rosterflow.sources.tables import LINEAGE_COLUMNS, SCHEMAS

# Maps table names to DataFrames. Each function reads only the tables it needs.
Model = Mapping[str, DataFrame]

POST = "department_position"
HISTORY = "employee_position_history"
DETAIL = "payroll_detail"
HISTORY_LINK = "employee_position_history_id"


@dataclass(frozen=True)
class ModelTable:
    """A table's schema, natural key and foreign keys (mapped to the tables they reference)."""

    schema: str
    key: tuple[str, ...]
    links: Mapping[str, str] = field(default_factory=dict)


# Listed in load order.
MODEL_TABLES = {
    "division": ModelTable(SCHEMAS["stored_divisions"], ("name",)),
    "type_employee": ModelTable(SCHEMAS["stored_employee_types"], ("description",)),
    "department": ModelTable(
        SCHEMAS["stored_departments"],
        ("branch_id", "division_id", "name"),
        {"division_id": "division"},
    ),
    "position": ModelTable(SCHEMAS["stored_positions"], ("name",)),
    POST: ModelTable(
        SCHEMAS["stored_posts"],
        ("department_id", "position_id"),
        {"department_id": "department", "position_id": "position"},
    ),
    "employee": ModelTable(
        SCHEMAS["stored_employees"],
        ("name",),
        {"type_employee_id": "type_employee", "department_position_id": POST},
    ),
    HISTORY: ModelTable(
        SCHEMAS["stored_history"],
        ("employee_id", "start_date"),
        {"employee_id": "employee", "department_position_id": POST},
    ),
    "payroll": ModelTable(SCHEMAS["stored_payrolls"], ("payroll_date",)),
    DETAIL: ModelTable(
        SCHEMAS["stored_payments"],
        ("payroll_id", "employee_id"),
        {"payroll_id": "payroll", "employee_id": "employee", HISTORY_LINK: HISTORY},
    ),
}

# Tables with an `id` surrogate key.
NUMBERED_TABLES = tuple(table for table in MODEL_TABLES if table != DETAIL)


def id_columns(table: str) -> dict[str, str]:
    """Map a table's surrogate key and foreign key columns to the tables whose ids they hold."""
    primary_key = {"id": table} if table in NUMBERED_TABLES else {}
    return primary_key | dict(MODEL_TABLES[table].links)


def used_ids(model: Model) -> DataFrame:
    """Return every `id` used as a primary or foreign key, with the `table_name` it belongs to.

    Foreign keys are included so that a new row is never assigned the id of a dangling reference.
    """

    def unpivot_ids(table: str) -> DataFrame:
        ids = model[table].select(
            *(F.col(c).alias(target) for c, target in id_columns(table).items())
        )
        return ids.unpivot([], ids.columns, "table_name", "id")

    return reduce(DataFrame.union, map(unpivot_ids, model))


def division_ids(model: Model) -> DataFrame:
    """Return a lookup from `division` to `division_id`."""
    return id_by_key(model["division"], "division_id", division="name")


def category_ids(model: Model) -> DataFrame:
    """Return a lookup from `category` to `type_employee_id`."""
    return id_by_key(model["type_employee"], "type_employee_id", category="description")


def department_ids(model: Model) -> DataFrame:
    """Return a lookup from `branch_id`, `division_id` and `department` to `department_id`."""
    natural_key = {
        "branch_id": "branch_id",
        "division_id": "division_id",
        "department": "name",
    }
    return id_by_key(model["department"], "department_id", **natural_key)


def position_ids(model: Model) -> DataFrame:
    """Return a lookup from `title` to `position_id`."""
    return id_by_key(model["position"], "position_id", title="name")


def employee_ids(model: Model) -> DataFrame:
    """Return a lookup from `name` to `employee_id`."""
    return id_by_key(model["employee"], "employee_id", name="name")


def payroll_ids(model: Model) -> DataFrame:
    """Return a lookup from `fecha` to `payroll_id`, broadcast since there are few pay dates."""
    return F.broadcast(id_by_key(model["payroll"], "payroll_id", fecha="payroll_date"))


def with_post_keys(df: DataFrame, model: Model) -> DataFrame:
    """Add the surrogate keys for `division`, `department` and `title`, or null where unmatched."""
    df = lookup_join(df, division_ids(model), ["division"])
    df = lookup_join(
        df, department_ids(model), ["branch_id", "division_id", "department"]
    )
    return lookup_join(df, position_ids(model), ["title"])


def denormalize_posts(model: Model) -> DataFrame:
    """Return each stored post's `department_position_id`, `base_salary` and natural key `post`.

    Posts with no matching department, division or position are dropped.
    """

    def rename_dimension_columns(table: str, name_alias: str) -> DataFrame:
        return model[table].withColumnsRenamed(
            {"id": f"{table}_id", "name": name_alias}
        )

    return (
        model[POST]
        .join(rename_dimension_columns("department", "department"), "department_id")
        .join(rename_dimension_columns("division", "division"), "division_id")
        .join(rename_dimension_columns("position", "title"), "position_id")
        .select(
            F.col("id").alias("department_position_id"),
            F.struct("branch_id", "division", "department", "title").alias("post"),
            "base_salary",
        )
    )


def denormalize_history(model: Model) -> DataFrame:
    """Join each history interval to its employee and post attributes."""
    categories = model["type_employee"].toDF("type_employee_id", "category")
    employees = (
        model["employee"]
        .join(categories, "type_employee_id", "left")
        .withColumnsRenamed({"id": "employee_id", "status": "active"})
        .drop("type_employee_id", "department_position_id")
    )
    with_posts = model[HISTORY].join(
        denormalize_posts(model), "department_position_id", "left"
    )
    return with_posts.join(employees, "employee_id")


def denormalize_details(model: Model) -> DataFrame:
    """Join the payroll details to their dimensions, returning one row per payment."""
    intervals = denormalize_history(model).withColumnRenamed("id", HISTORY_LINK)
    return (
        model[DETAIL]
        .join(model["payroll"].withColumnRenamed("id", "payroll_id"), "payroll_id")
        .join(intervals.drop("salary"), [HISTORY_LINK, "employee_id"])
        .select(
            "payroll_date",
            "name",
            "description",
            "gender",
            "category",
            "active",
            "hire_date",
            "start_date",
            "end_date",
            "post.*",
            "base_salary",
            "salary",
            "deductions",
        )
    )


def resolve_keys(lines: DataFrame, model: Model) -> DataFrame:
    """Look up surrogate keys for `enrich_lines` output; `failed_at` names the first failed lookup."""
    key_by_lookup = {
        "branch": "branch_id",
        "division": "division_id",
        "department": "department_id",
        "position": "position_id",
        "post": "post_id",
        "category": "type_employee_id",
    }
    renamed = lines.withColumnsRenamed(
        {
            "direccion": "division",
            "departamento": "department",
            "posicion": "title",
            "estatus": "category",
        }
    )
    post_key = MODEL_TABLES[POST].key
    post_ids = id_by_key(
        model[POST], "post_id", **{column: column for column in post_key}
    )
    resolved = lookup_join(with_post_keys(renamed, model), post_ids, post_key)
    resolved = lookup_join(resolved, category_ids(model), ["category"])
    resolved = lookup_join(resolved, employee_ids(model), ["name"])
    failed_at = first_matching_label(
        (lookup, F.col(key).isNull()) for lookup, key in key_by_lookup.items()
    )
    # Deduplicate after the lookups, once a few ids have replaced the wide string columns.
    deduplicated = deduplicate_lines(resolved, *key_by_lookup.values(), "employee_id")
    return deduplicated.withColumn("failed_at", failed_at)


def match_lines_to_intervals(staging: DataFrame, model: Model) -> DataFrame:
    """Match each line of a stored employee to the history interval in effect on its date.

    `covering` counts the intervals that contain the date. If several do, the latest is used.
    """
    lines = staging.select(*LINEAGE_COLUMNS, full_name(), "fecha", "sueldo_nominal")
    periods = distinct_dates(staging, "fecha").scalar()
    value_columns = ["department_position_id", "salary"]
    timelines = intervals_as_of(
        model[HISTORY], "employee_id", periods, value_columns
    ).hint("merge")
    employee_timelines = materialize(
        employee_ids(model).join(timelines, "employee_id", "left"), "timelines"
    )
    salary_change = F.col("sueldo_nominal") - F.col("held.row.salary")
    return (
        lookup_join(lines, employee_timelines, ["name"], "inner")
        .withColumn("held", F.try_element_at("held", "fecha"))
        .select(
            *LINEAGE_COLUMNS,
            "employee_id",
            F.coalesce("held.covering", F.lit(0)).alias("covering"),
            F.col("held.row.id").alias("history_id"),
            F.col("held.row.department_position_id").alias("post_id"),
            "held.row.start_date",
            salary_change.cast(MONEY_TOTAL).alias("salary_change"),
        )
        .distinct()
    )
