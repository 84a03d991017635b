"""Enrich staging lines with organisational attributes and build the dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.numbers import branch_code
from rosterflow.functions.people import full_name
from rosterflow.functions.periods import period_label
from rosterflow.functions.text import has_text
from rosterflow.operators.joins import lookup_join
from rosterflow.plans.staging import RAW_POST_COLUMNS
from rosterflow.profile import DEFAULT_PROFILE, Profile


def enrich_lines(staging_df: DataFrame, branches: DataFrame) -> DataFrame:
    """Add the derived columns that the model needs to each staging line. No lines are dropped.

    - `name`: the person's full name.
    - `branch_id`: the id of the branch matching the code in `sucursal`, or null if unmatched.
    - `post`: a struct of `branch_id`, `division`, `department` and `title`. It is null unless
      the branch is matched, division and department are not blank, and the title is non-null
      (an empty title is allowed).
    - `complete`: whether the line has both a post and a category.
    """
    branch_lookup_df = branches.select(
        F.col("id").alias("_code"), F.col("id").alias("branch_id")
    )
    with_code_df = staging_df.withColumn("_code", branch_code(F.col("sucursal")))
    has_post = (
        F.col("branch_id").isNotNull()
        & has_text(F.col("direccion"))
        & has_text(F.col("departamento"))
        & F.col("posicion").isNotNull()
    )
    post = F.struct(
        "branch_id",
        F.col("direccion").alias("division"),
        F.col("departamento").alias("department"),
        F.col("posicion").alias("title"),
    )
    derived_columns = {
        "name": full_name(),
        "post": F.when(has_post, post),
        "complete": has_post & F.col("estatus").isNotNull(),
    }
    return (
        lookup_join(with_code_df, branch_lookup_df, ["_code"])
        .drop("_code")
        .withColumns(derived_columns)
    )


def resolve_post_by_branch_name(lines_df: DataFrame, branches: DataFrame) -> DataFrame:
    """Replace `post` with the one found by matching `sucursal` against branch names.

    Only posts returned by `posts` can match. If several branches match, the lowest id is used.
    """
    branch_names_df = branches.select(
        F.col("id").alias("branch_id"), F.col("name").alias("sucursal")
    )
    post_lookup_df = (
        posts(lines_df)
        .select("post", "post.*")
        .join(branch_names_df, "branch_id")
        .groupBy("sucursal", "division", "department", "title")
        .agg(F.min("post"))
        .toDF(*RAW_POST_COLUMNS, "post")
    )
    return lookup_join(lines_df.drop("post"), post_lookup_df, RAW_POST_COLUMNS)


def distinct_names(
    staging_df: DataFrame, column: str, drop_empty: bool = False
) -> DataFrame:
    """Return the distinct non-null values of `column` as `name`, without normalising them."""
    value = F.col(column)
    is_valid = has_text(value) if drop_empty else value.isNotNull()
    return staging_df.filter(is_valid).select(value.alias("name")).distinct()


def divisions(staging_df: DataFrame) -> DataFrame:
    """Return the distinct divisions, including those on lines with an unknown branch."""
    return distinct_names(staging_df, "direccion", drop_empty=True)


def employee_types(staging_df: DataFrame) -> DataFrame:
    """Return the distinct employment categories as `description`. Empty strings are kept."""
    return distinct_names(staging_df, "estatus").toDF("description")


def positions(staging_df: DataFrame) -> DataFrame:
    """Return the distinct job titles. Empty strings are kept."""
    return distinct_names(staging_df, "posicion")


def name_dimensions(staging_df: DataFrame) -> DataFrame:
    """Return `divisions`, `employee_types` and `positions` in long format, using a single scan."""
    dimensions_df = staging_df.select(
        F.nullif("direccion", F.lit("")).alias("division"),
        F.col("estatus").alias("type_employee"),
        F.col("posicion").alias("position"),
    )
    return (
        dimensions_df.unpivot([], dimensions_df.columns, "dimension", "name")
        .dropna()
        .distinct()
    )


def departments(lines_df: DataFrame) -> DataFrame:
    """Return the distinct departments for each known branch and division."""
    departments_df = lines_df.select(
        "branch_id",
        F.col("direccion").alias("division"),
        F.col("departamento").alias("department"),
    )
    has_names = has_text(F.col("division")) & has_text(F.col("department"))
    return departments_df.filter(F.col("branch_id").isNotNull() & has_names).distinct()


def posts(lines_df: DataFrame) -> DataFrame:
    """Return each `post` with its minimum salary, including zero, as `base_salary`."""
    with_post_df = lines_df.filter(F.col("post").isNotNull())
    return with_post_df.groupBy("post").agg(
        F.min("sueldo_nominal").alias("base_salary")
    )


def payrolls(staging_df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Return the distinct pay periods with their labels."""
    periods_df = staging_df.select(F.col("fecha").alias("payroll_date")).distinct()
    return periods_df.withColumn(
        "description", period_label(F.col("payroll_date"), profile)
    )


def catalogue(lines_df: DataFrame) -> DataFrame:
    """Pre-aggregate lines so that all dimension tables can be built from a single scan."""
    dimension_columns = [
        "branch_id",
        "direccion",
        "departamento",
        "posicion",
        "post",
        "estatus",
        "fecha",
    ]
    return lines_df.groupBy(*dimension_columns).agg(
        F.min("sueldo_nominal").alias("sueldo_nominal")
    )
