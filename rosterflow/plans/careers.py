"""Build employees, post history and payroll facts from the output of `enrich_lines`.

The data is skewed: a placeholder name can account for a third of all lines. Lines are therefore
reduced to one row per person and period, with map-side aggregation, before any per-person window.
Those windows determine both whether someone is an employee and which interval covers each month,
so employees, history and facts never need to be joined to each other.

Building runs takes several consecutive aggregations. In that case only hot names are
pre-aggregated, and all lines are then repartitioned by person in a single shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterflow.functions.numbers import to_money
from rosterflow.functions.people import gender_code
from rosterflow.functions.text import has_text
from rosterflow.operators.intervals import close_intervals, collapse_runs, mark_runs
from rosterflow.operators.joins import fits_broadcast, repartition_by_key
from rosterflow.operators.snapshots import latest
from rosterflow.plans.staging import LINE_ORDER
from rosterflow.profile import DEFAULT_PROFILE, Profile
from rosterflow.sources.scratch import materialize
from rosterflow.sources.tables import LINEAGE_COLUMNS

EMPLOYEE_COLUMNS = ("name", "gender", "category", "post.*", "active", "hire_date")
HISTORY_COLUMNS = ("name", "start_date", "post.*", "end_date", "salary")


def _career_window(date_column: str) -> WindowSpec:
    person_window = Window.partitionBy("name").orderBy(date_column)
    return person_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def latest_non_blank(column: str) -> Column:
    """Return an aggregate for the latest value of `column` that is neither null nor empty."""
    return latest(column, LINE_ORDER, where=has_text(F.col(column)))


def personal_details() -> list[Column]:
    """Return aggregates for a person's latest non-blank `gender` and earliest `hire_date`."""
    return [
        gender_code(latest_non_blank("genero")).alias("gender"),
        F.min("fecha_contratacion").alias("hire_date"),
    ]


def last_period(staging_df: DataFrame) -> Column:
    """Return the table's latest period as a scalar subquery."""
    return staging_df.agg(F.max("fecha")).scalar()


def _ranked_person_attributes() -> dict[str, Column]:
    """Return person attribute expressions, encoded so that `max` selects the value to keep."""

    def with_sort_key(value: Column) -> Column:
        return F.struct(*LINE_ORDER, value.alias("value"))

    return {
        "newest": with_sort_key(F.struct("post", "estatus")),
        "known_category": F.when(
            has_text(F.col("estatus")), with_sort_key(F.col("estatus"))
        ),
        "known_gender": F.when(
            has_text(F.col("genero")), with_sort_key(F.col("genero"))
        ),
        "seniority": -F.unix_date("fecha_contratacion"),
    }


def people(lines_df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Return one record per name, with the `post` and `category` from the person's latest line.

    A person is `admitted` to the model if they have both, and `active` if on the latest payroll.
    Only the category can fall back to an earlier line, and only if the profile enables it.
    """
    return _aggregate_people(lines_df, _ranked_person_attributes(), profile)


def people_from_runs(
    runs_df: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Compute `people` from the output of `post_runs_with_attributes`, without rescanning lines."""
    return _aggregate_people(
        runs_df, {name: F.col(name) for name in _ranked_person_attributes()}, profile
    )


def _aggregate_people(
    df: DataFrame, attributes: Mapping[str, Column], profile: Profile
) -> DataFrame:
    people_df = df.groupBy("name").agg(*_max_aggregates(attributes))
    post = F.col("newest.value.post")
    category = F.col("newest.value.estatus")
    if profile.fall_back_on_category:
        category = F.coalesce("known_category.value", category)
    periods_df = df.select(attributes["newest"]["fecha"].alias("fecha"))
    return people_df.select(
        "name",
        gender_code(F.col("known_gender.value")).alias("gender"),
        category.alias("category"),
        post,
        (F.col("newest.fecha") == last_period(periods_df)).alias("active"),
        F.date_from_unix_date(-F.col("seniority")).alias("hire_date"),
        (post.isNotNull() & category.isNotNull()).alias("admitted"),
    )


def _max_aggregates(expressions: Mapping[str, Column]) -> list[Column]:
    return [F.max(expr).alias(name) for name, expr in expressions.items()]


def employees(lines_df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Return the `people` records flagged as `admitted`."""
    return people(lines_df, profile).filter("admitted").drop("admitted")


def _last_line_struct() -> Column:
    return F.struct(*LINEAGE_COLUMNS, "complete", "sueldo_nominal")


def partial_post_months(lines_df: DataFrame) -> DataFrame:
    """Project each line to the `post_months` schema, without a shuffle."""
    partial_aggregates = {
        "last_line": _last_line_struct(),
        "top_salary": F.col("sueldo_nominal"),
    }
    return lines_df.withColumns(partial_aggregates).select(
        "name", "fecha", "post", *partial_aggregates
    )


def post_months(lines_df: DataFrame) -> DataFrame:
    """Return the `last_line` and `top_salary` for each person, period and post."""
    return merge_post_months(partial_post_months(lines_df))


def merge_post_months(parts: DataFrame) -> DataFrame:
    """Merge the `post_months` of several batches into one row per person, period and post."""
    return parts.groupBy("name", "fecha", "post").agg(
        F.max("last_line").alias("last_line"), F.max("top_salary").alias("top_salary")
    )


def merge_post_months_by_person(parts: DataFrame) -> DataFrame:
    """Run `merge_post_months` partitioned by person, so that `post_runs` can reuse the shuffle."""
    # Shuffle data compresses better when columns that repeat across adjacent rows come first.
    parts = parts.select("fecha", "post", "last_line", "top_salary", "name")
    return merge_post_months(
        _repartition_by_person(parts, F.col("last_line"), F.col("top_salary"))
    )


def _repartition_by_person(
    df: DataFrame, last_line: Column, salary: Column, *sort_keys: Column
) -> DataFrame:
    """Repartition by `name`, first pruning hot names to the rows that determine each month's result.

    These are the last row and the highest-paid row for the month's post, the last row without a
    post, and the maximum row by each of `sort_keys`.
    """

    def prune_hot_rows(hot_df: DataFrame) -> DataFrame:
        max_rows = (
            F.max_by(F.struct(*hot_df.columns), sort_key)
            for sort_key in (last_line, salary, *sort_keys)
        )
        max_exprs = [
            F.struct(F.max(last_line), F.max(salary), "post"),
            *map(F.max, sort_keys),
        ]
        aliases = [f"top_{i}" for i in range(len(max_exprs))]
        posts_df = hot_df.groupBy("name", "fecha", "post").agg(
            F.array_distinct(F.array_compact(F.array(*max_rows))).alias("rows"),
            *(expr.alias(name) for expr, name in zip(max_exprs, aliases, strict=True)),
        )
        selected_rows = F.flatten(
            F.array_compact(F.array(*(F.max_by("rows", name) for name in aliases)))
        )
        months_df = posts_df.groupBy("name", "fecha", F.col("post").isNull()).agg(
            selected_rows.alias("rows")
        )
        return months_df.select(F.inline(F.array_distinct("rows")))

    return repartition_by_key(df, "name", prune_hot_rows)


def apply_with_encoded_posts(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    columns: Sequence[str] = ("post",),
) -> DataFrame:
    """Apply `transform` with posts encoded as order-preserving integers to reduce shuffle size.

    `transform` may only compare posts. The given `columns` of its result are decoded back to
    posts. Encoding is skipped if the post dictionary is too large to broadcast.
    """
    posts_df = df.select("post").dropna().distinct().orderBy("post")
    posts_df = materialize(
        posts_df.withColumn("_number", F.monotonically_increasing_id()), "posts"
    )
    if not fits_broadcast(posts_df):
        return transform(df)
    encoded_df = df.join(posts_df, "post", "left").withColumn("post", F.col("_number"))
    decoded_df = result_df = transform(encoded_df.select(*df.columns))
    for column in columns:
        decoded_df = decoded_df.withColumnRenamed(column, "_number")
        decoded_df = decoded_df.join(
            posts_df.toDF(column, "_number"), "_number", "left"
        ).drop("_number")
    return decoded_df.select(*result_df.columns)


def _aggregate_months(
    df: DataFrame, post_columns: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by person and period, keeping the `last_line` values.

    `post_columns` are taken from the last row that has a post.
    """
    has_post = F.col("post").isNotNull()
    last_post_row = F.max(F.when(has_post, F.struct("last_line", *post_columns)))
    # Lines without a post are rare, so most rows shuffle only one copy of the lineage columns.
    last_line = F.greatest(
        last_post_row["last_line"], F.max(F.when(~has_post, F.col("last_line")))
    )
    months_df = df.groupBy("name", "fecha").agg(
        last_line.alias("last_line"),
        *(last_post_row[column].alias(column) for column in post_columns),
        *aggregates,
    )
    return months_df.select("*", "last_line.complete", "last_line.sueldo_nominal").drop(
        "last_line"
    )


def post_runs(post_months_df: DataFrame) -> DataFrame:
    """Collapse `post_months` into one interval per consecutive run of the same `post`.

    A month's post comes from its last line with a post. Missing months and pay changes do not end
    a run, `salary` is the run's maximum, and a person's last interval stays open even if they left.
    `payments` lists the salary on each month's last line, and `complete` comes from the run's last
    line. Months before a person's first post form a run with a null post.
    """
    return _build_runs(_aggregate_months(post_months_df, ["top_salary", "post"]))


def _build_runs(months_df: DataFrame, *aggregates: Column) -> DataFrame:
    runs_df = collapse_runs(
        months_df,
        "name",
        "fecha",
        "post",
        F.max("top_salary").alias("salary"),
        F.collect_list(F.struct("fecha", "sueldo_nominal")).alias("payments"),
        F.max_by("complete", "fecha").alias("complete"),
        *aggregates,
    )
    return close_intervals(runs_df, "name")


def post_runs_from_lines(lines_df: DataFrame) -> DataFrame:
    """Compute `post_runs` directly from lines, shuffling them only once."""
    return _build_runs(_aggregate_line_months(lines_df, [], {}))


def post_runs_with_attributes(lines_df: DataFrame) -> DataFrame:
    """Compute `post_runs_from_lines` with the person attributes that `people_from_runs` needs."""
    attributes = _ranked_person_attributes()

    def build_runs_with_attributes(encoded_df: DataFrame) -> DataFrame:
        months_df = _aggregate_line_months(
            encoded_df, ["estatus", "genero", "fecha_contratacion"], attributes
        )
        # With one row per month, the period alone orders the attributes, so drop the lineage fields.
        ranked_columns = ("newest", "known_category", "known_gender")
        months_df = months_df.withColumns(
            {name: F.col(name).dropFields(*LINEAGE_COLUMNS) for name in ranked_columns}
        )
        runs_df = _build_runs(
            months_df, *(F.max(name).alias(name) for name in attributes)
        )
        return runs_df.withColumn("_post", F.col("newest.value.post"))

    gender = F.when(has_text(F.col("genero")), gender_code(F.col("genero")))
    runs_df = apply_with_encoded_posts(
        lines_df.withColumn("genero", gender),
        build_runs_with_attributes,
        ["post", "_post"],
    )
    decoded_latest = F.col("newest").withField("value.post", F.col("_post"))
    return runs_df.withColumn("newest", decoded_latest).drop("_post")


def _aggregate_line_months(
    lines_df: DataFrame, source_columns: Sequence[str], attributes: Mapping[str, Column]
) -> DataFrame:
    """Apply `_aggregate_months` to lines, adding the max of each attribute built from `source_columns`."""
    leading_columns = ["fecha", "complete", "source_file", *source_columns, "post"]
    lines_df = lines_df.select(*leading_columns, "sueldo_nominal", "source_row", "name")
    sort_keys = {
        "last_line": _last_line_struct(),
        "top_salary": F.col("sueldo_nominal"),
        **attributes,
    }
    grouped_by_post = _repartition_by_person(lines_df, *sort_keys.values()).groupBy(
        "name", "fecha", "post"
    )
    aggregates = (F.max(name).alias(name) for name in attributes)
    return _aggregate_months(
        grouped_by_post.agg(*_max_aggregates(sort_keys)),
        ["top_salary", "post"],
        *aggregates,
    )


def post_history(runs_df: DataFrame) -> DataFrame:
    """Return the `post_runs` intervals that have a post, including those of non-employees."""
    with_post_df = runs_df.filter(F.col("post").isNotNull())
    return with_post_df.select("name", "start_date", "post", "end_date", "salary")


def position_history(lines_df: DataFrame) -> DataFrame:
    """Return the `post_history` for employees only."""
    is_employee = F.last("complete").over(_career_window("start_date"))
    runs_df = post_runs_from_lines(lines_df).withColumn("admitted", is_employee)
    return post_history(runs_df.filter("admitted"))


def career_months(lines_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate lines to one row per person and period, with any additional `aggregates`.

    `salary` comes from the period's last line, with or without a post. `post` and `start_date`
    come from the effective history interval (null before the first). `admitted` is as in `people`.
    """
    months_df = (
        _aggregate_months(
            lines_df.withColumn("last_line", _last_line_struct()), ["post"], *aggregates
        )
        .withColumnRenamed("sueldo_nominal", "salary")
        .withColumn("admitted", F.last("complete").over(_career_window("fecha")))
    )
    return mark_runs(months_df, "name", "fecha", "post")


def payroll_facts(lines_df: DataFrame) -> DataFrame:
    """Build one fact row per employee and pay date, with the salary, post and post start date.

    Multiple lines in a month are deduplicated, not summed. The rosters contain no deductions.
    `gender` and `hire_date` are as in `people`, and are pruned from the plan when unused.
    """
    months_df = career_months(
        lines_df,
        latest_non_blank("genero").alias("gender"),
        F.min("fecha_contratacion").alias("hire_date"),
    )
    career_window = _career_window("fecha")
    attributes = {
        "gender": F.last("gender", ignorenulls=True).over(career_window),
        "hire_date": F.min("hire_date").over(career_window),
    }
    return (
        months_df.withColumns(attributes)
        .filter(F.col("admitted") & F.col("post").isNotNull())
        .select(
            F.col("fecha").alias("payroll_date"),
            "name",
            "start_date",
            "post.*",
            "salary",
            to_money(F.lit(0)).alias("deductions"),
            gender_code(F.col("gender")).alias("gender"),
            "hire_date",
        )
    )
