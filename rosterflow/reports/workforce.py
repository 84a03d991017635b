"""Reports on point-in-time rosters, headcount, and changes in post and salary."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import month_end, month_number
from rosterflow.functions.numbers import MONEY_TOTAL, total
from rosterflow.functions.people import full_name
from rosterflow.operators.graphs import shortest_paths
from rosterflow.operators.intervals import (
    close_intervals,
    collapse_runs,
    effective_month_ranges,
    previous_value,
)
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.snapshots import get_latest_rows
from rosterflow.plans.careers import last_period, payroll_facts
from rosterflow.plans.model import HISTORY, POST, Model
from rosterflow.plans.staging import counted_lines

# 2 ** 14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def roster_as_of(lines_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return each employee's post and latest salary as of the given date.

    Intervals always start on a pay date, so the latest fact on or before `as_of_date` identifies
    the effective interval. Leavers keep their last post and have `on_payroll` set to false.
    """
    cutoff = F.lit(as_of_date)
    post_cols = ["branch_id", "division", "department", "title", "start_date"]
    facts_df = payroll_facts(lines_df).filter(F.col("payroll_date") <= cutoff)
    latest_df = get_latest_rows(
        facts_df, ["name"], ["payroll_date"], [*post_cols, "payroll_date", "salary"]
    )
    current_period = last_period(lines_df.filter(F.col("fecha") <= cutoff))
    return latest_df.select(
        "name",
        *post_cols,
        F.datediff(cutoff, "start_date").alias("days_in_post"),
        F.col("payroll_date").alias("last_paid"),
        F.col("salary").alias("last_salary"),
        (F.col("payroll_date") == current_period).alias("on_payroll"),
    )


def monthly_headcount(model: Model) -> DataFrame:
    """Compute month-end headcount and total salary per branch from the stored history alone.

    Each employment interval contributes a positive delta to its branch at its start and a negative
    delta at its end. A running sum of the deltas gives the totals for the months in between.
    """
    join_key = "department_position_id"
    sign = F.col("sign")
    deltas_df = (
        effective_month_ranges(model[HISTORY], "employee_id", [join_key, "salary"])
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn("month", F.when(sign > 0, F.col("first")).otherwise(F.col("stop")))
        .groupBy("month", f"row.{join_key}")
        .agg(
            F.sum(sign).alias("people"),
            F.sum(sign * F.col("row.salary")).alias("salary"),
        )
        .dropna(subset="month")
    )
    posts_df = model[POST].select(F.col("id").alias(join_key), "department_id")
    departments_df = model["department"].select(
        F.col("id").alias("department_id"), "branch_id"
    )
    branch_window = Window.partitionBy("branch_id").orderBy("month")
    last_month = model[HISTORY].agg(month_number(F.max("start_date"))).scalar()
    running_totals_df = (
        lookup_join(
            lookup_join(deltas_df, posts_df, [join_key]),
            departments_df,
            ["department_id"],
        )
        .groupBy("branch_id", "month")
        .agg(F.sum("people").alias("people"), F.sum("salary").alias("salary"))
        .select(
            "branch_id",
            "month",
            F.least(F.lead("month").over(branch_window) - 1, last_month).alias(
                "through"
            ),
            F.sum("people").over(branch_window).alias("headcount"),
            F.sum("salary").over(branch_window).cast(MONEY_TOTAL).alias("total_salary"),
        )
    )
    return (
        running_totals_df.filter(
            (F.col("headcount") > 0) & (F.col("month") <= F.col("through"))
        )
        .withColumn("month", F.explode(F.sequence("month", "through")))
        .withColumn("month_end", month_end(F.col("month")))
        .select("month_end", "branch_id", "headcount", "total_salary")
    )


def estimated_headcount(staging_df: DataFrame) -> DataFrame:
    """Estimate each division's distinct headcount, per period and cumulatively.

    Names are aggregated map-side into HyperLogLog sketches, so they are never shuffled.
    """
    window = Window.partitionBy("direccion").orderBy("fecha")
    sketch = F.hll_sketch_agg(full_name(), _SKETCH_BITS).alias("sketch")
    sketches_df = staging_df.groupBy("fecha", "direccion").agg(sketch)
    return sketches_df.select(
        "fecha",
        "direccion",
        F.hll_sketch_estimate("sketch").alias("people"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "people_to_date"
        ),
    )


def salary_history(staging_df: DataFrame) -> DataFrame:
    """Return each person's salaries with effective dates and the change from the previous one."""
    salaries_df = counted_lines(staging_df, "sueldo_nominal").withColumnRenamed(
        "sueldo_nominal", "salary"
    )
    runs_df = collapse_runs(
        salaries_df, "name", "fecha", "salary", F.count("*").alias("payments")
    )
    change = (F.col("salary") - previous_value("salary", "name", "start_date")).cast(
        MONEY_TOTAL
    )
    return close_intervals(runs_df, "name").select(
        "name",
        "start_date",
        "end_date",
        "salary",
        "payments",
        change.alias("salary_change"),
    )


def title_transitions(history_df: DataFrame) -> DataFrame:
    """Aggregate transitions between consecutive `position_history` intervals by job title pair."""
    previous = previous_value(F.struct("post", "salary"), "name", "start_date")
    salary_change = F.col("salary") - F.col("before.salary")
    return (
        history_df.withColumn("before", previous)
        .filter(F.col("before").isNotNull())
        .groupBy(
            F.col("before.post.title").alias("from_title"),
            F.col("post.title").alias("to_title"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("name").alias("people"),
            F.count_if(F.col("post.branch_id") != F.col("before.post.branch_id")).alias(
                "branch_changes"
            ),
            F.count_if(salary_change > 0).alias("raises"),
            total(salary_change).alias("total_change"),
        )
    )


def career_paths(transitions_df: DataFrame, min_people: int = 2) -> DataFrame:
    """Return the shortest path length and next hop for each reachable pair of job titles.

    Only `title_transitions` made by at least `min_people` people are used, which filters out typos.
    """
    edges_df = transitions_df.filter(F.col("people") >= min_people).select(
        "from_title", "to_title"
    )
    paths_df = shortest_paths(edges_df.toDF("source", "target"))
    return paths_df.toDF("from_title", "to_title", "fewest_moves", "next_title")
