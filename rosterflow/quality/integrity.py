"""Integrity checks for the stored employee and position history tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.joins import lookup_join
from rosterflow.operators.snapshots import latest
from rosterflow.plans.merges import INTERVAL_KEY
from rosterflow.plans.model import HISTORY, POST, Model

_OPEN_END_SENTINEL = 2**31 - 1


def find_violations(model: Model) -> DataFrame:
    """Return one row for each stored row and each `rule` it violates."""
    posts = _id_lookup(model[POST], "department_position_id", "known_post")
    history_violations = _history_violations(model[HISTORY], model["employee"], posts)
    return history_violations.unionByName(
        _employee_violations(model["employee"], model[HISTORY], posts)
    )


def _id_lookup(df: DataFrame, foreign_key: str, flag_column: str) -> DataFrame:
    return df.select(F.col("id").alias(foreign_key), F.lit(True).alias(flag_column))


def _explode_violations(
    df: DataFrame, table: str, rules: Mapping[str, Column]
) -> DataFrame:
    violations = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    return df.select(
        F.lit(table).alias("table_name"),
        F.col("id").alias("row_id"),
        F.explode(violations).alias("rule"),
    )


def _ends_before_start() -> Column:
    return (F.col("end_date") < F.col("start_date")).eqNullSafe(True)


def _overlapping_starts(history: DataFrame) -> DataFrame:
    """Flag each employee's start dates as `shared` if another interval covers them, and add `next_start`.

    A single window pass over the distinct start dates avoids comparing every pair of intervals.
    """
    window = Window.partitionBy("employee_id").orderBy("start_date")
    max_prior_end = F.max("reach").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = (
        history.filter(F.col("employee_id").isNotNull() & ~_ends_before_start())
        .groupBy(*INTERVAL_KEY)
        .agg(
            F.count("*").alias("intervals"),
            F.max(F.coalesce(F.unix_date("end_date"), F.lit(_OPEN_END_SENTINEL))).alias(
                "reach"
            ),
        )
    )
    return starts.select(
        *INTERVAL_KEY,
        ((F.col("intervals") > 1) | (max_prior_end >= F.unix_date("start_date"))).alias(
            "shared"
        ),
        F.lead("start_date").over(window).alias("next_start"),
    )


def _history_violations(
    history: DataFrame, employees: DataFrame, posts: DataFrame
) -> DataFrame:
    joined = lookup_join(history, posts, ["department_position_id"])
    joined = lookup_join(
        joined, _id_lookup(employees, "employee_id", "known_employee"), ["employee_id"]
    )
    joined = lookup_join(joined, _overlapping_starts(history), INTERVAL_KEY)
    overlaps_next = F.coalesce("end_date", "next_start") >= F.col("next_start")
    rules = {
        "no_employee": F.col("known_employee").isNull(),
        "inverted": _ends_before_start(),
        "overlap": ~_ends_before_start() & (F.col("shared") | overlaps_next),
        "unknown_post": F.col("known_post").isNull(),
    }
    return _explode_violations(joined, "stored_history", rules)


def _employee_violations(
    employees: DataFrame, history: DataFrame, posts: DataFrame
) -> DataFrame:
    history_summary = history.groupBy(F.col("employee_id").alias("id")).agg(
        latest("department_position_id", ["start_date", "id"]).alias("last_post"),
        F.count_if(F.col("end_date").isNull()).alias("open_intervals"),
    )
    joined = lookup_join(employees, posts, ["department_position_id"]).join(
        history_summary, "id", "left"
    )
    rules = {
        "no_history": F.col("open_intervals").isNull(),
        "stale_post": F.col("department_position_id") != F.col("last_post"),
        "several_open": F.col("open_intervals") > 1,
        "bad_gender": ~F.col("gender").isin("M", "F", "N").eqNullSafe(True),
        "unknown_post": F.col("known_post").isNull(),
    }
    return _explode_violations(joined, "stored_employees", rules)
