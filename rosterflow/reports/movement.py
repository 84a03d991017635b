"""Reports on period-over-period payroll changes.

Periods are the distinct dates in staging, so a month missing from the entire table does not count
as a gap in employment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.numbers import total
from rosterflow.functions.people import full_name
from rosterflow.functions.text import first_matching_label
from rosterflow.operators.snapshots import compare_periods, build_period_calendar
from rosterflow.plans.staging import RAW_POST_COLUMNS, counted_lines

TRACKED_COLUMNS = (*RAW_POST_COLUMNS, "sueldo_nominal", "estatus")


def person_transitions(staging_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each person's `counted_lines` across consecutive periods with `compare_periods`."""
    calendar_df = build_period_calendar(staging_df, "fecha")
    return compare_periods(
        counted_lines(staging_df, *columns), calendar_df, "name", "fecha", columns
    )


def _changed_fields(columns: Sequence[str]) -> Column:
    changed = [
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"now.{c}")), c) for c in columns
    ]
    return F.concat_ws(",", *changed)


def roster_changes(staging_df: DataFrame) -> DataFrame:
    """Build a change feed of the people `added`, `removed` or `changed` in each period."""
    added = F.col("before").isNull()
    removed = F.col("now").isNull()
    changes_df = person_transitions(staging_df, TRACKED_COLUMNS).filter(
        ~F.col("before").eqNullSafe(F.col("now"))
    )
    return changes_df.select(
        "name",
        "fecha",
        first_matching_label([("added", added), ("removed", removed)], "changed").alias(
            "change_type"
        ),
        F.when(~added & ~removed, _changed_fields(TRACKED_COLUMNS)).alias(
            "changed_fields"
        ),
        F.col("before.sueldo_nominal").alias("old_salary"),
        F.col("now.sueldo_nominal").alias("new_salary"),
    )


def cost_bridge(staging_df: DataFrame) -> DataFrame:
    """Break down each period's cost change into arrivals, departures, post and pay changes."""
    old_salary = F.col("before.sueldo_nominal")
    new_salary = F.col("now.sueldo_nominal")
    post_changed = _changed_fields(RAW_POST_COLUMNS) != ""
    components = {
        "previous_total": old_salary,
        "arrivals": F.when(F.col("before").isNull(), new_salary),
        "departures": F.when(F.col("now").isNull(), -old_salary),
        "post_changes": F.when(post_changed, new_salary - old_salary),
        "pay_changes": F.when(~post_changed, new_salary - old_salary),
        "total": new_salary,
    }
    return (
        person_transitions(staging_df, [*RAW_POST_COLUMNS, "sueldo_nominal"])
        .filter(F.col("period_number") > 0)
        .groupBy("fecha")
        .agg(*(total(amount).alias(name) for name, amount in components.items()))
    )


def headcount_movement(staging_df: DataFrame) -> DataFrame:
    """Return headcount per branch and period, with its inflows and outflows."""
    branch = F.col("now.sucursal")
    prev_branch = F.col("before.sucursal")
    inflow = first_matching_label(
        [
            ("joiners", ~F.col("seen_earlier")),
            ("returners", F.col("before").isNull()),
            ("transfers_in", branch != prev_branch),
            ("stayers", branch == prev_branch),
        ]
    )
    outflow = first_matching_label(
        [("leavers", F.col("now").isNull()), ("transfers_out", branch != prev_branch)]
    )
    flow = F.col("flow")
    outflow_labels = ["transfers_out", "leavers"]
    reported_labels = ["joiners", "returners", "transfers_in", *outflow_labels]
    return (
        person_transitions(staging_df, ["sucursal"])
        .select(
            "fecha",
            F.stack(F.lit(2), branch, inflow, prev_branch, outflow).alias(
                "sucursal", "flow"
            ),
        )
        .filter(flow.isNotNull())
        .groupBy("fecha", "sucursal")
        .agg(
            F.count_if(~flow.isin(outflow_labels)).alias("headcount"),
            *(F.count_if(flow == label).alias(label) for label in reported_labels),
        )
    )


def _payroll_presence(staging_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return one row per person and period, counting the periods `missed` since `first_number`."""
    person_window = Window.partitionBy("name").orderBy("period_number")
    elapsed_periods = F.col("period_number") - F.col("first_number") + 1
    return (
        staging_df.select(full_name(), "fecha")
        .distinct()
        .join(calendar_df, "fecha")
        .withColumn("first_number", F.first("period_number").over(person_window))
        .withColumn("missed", elapsed_periods - F.row_number().over(person_window))
    )


def employment_spells(staging_df: DataFrame) -> DataFrame:
    """Return each person's continuous employment spells and the gaps between them, in periods."""
    person_window = Window.partitionBy("name").orderBy("missed")
    spells_df = (
        _payroll_presence(staging_df, build_period_calendar(staging_df, "fecha"))
        .groupBy("name", "missed")
        .agg(
            F.min("fecha").alias("first_period"),
            F.max("fecha").alias("last_period"),
            F.count("*").cast("int").alias("periods"),
            F.bool_or(F.col("next_period").isNull()).alias("ongoing"),
        )
    )
    return spells_df.select(
        "name",
        F.row_number().over(person_window).alias("spell_number"),
        "first_period",
        "last_period",
        "periods",
        (F.col("missed") - F.lag("missed").over(person_window)).alias("periods_away"),
        "ongoing",
    )


def cohort_retention(staging_df: DataFrame) -> DataFrame:
    """Compute retention per period for each cohort of people first seen in the same period."""
    calendar_df = build_period_calendar(staging_df, "fecha")
    period_number = F.col("period_number")
    window = Window.partitionBy("first_number").orderBy(period_number)
    observed_df = (
        _payroll_presence(staging_df, calendar_df)
        .groupBy("first_number", "period_number", "period_count", "fecha")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.col("missed") == 0).alias("unbroken"),
        )
        .withColumns(
            {
                "cohort": F.first("fecha").over(window),
                "cohort_size": F.first("present").over(window),
                "next_observed": F.coalesce(
                    F.lead(period_number).over(window), "period_count"
                ),
            }
        )
    )
    # Expand each observed period to fill the following periods with no cohort members present.
    filled_df = observed_df.drop("fecha").withColumn("observed", period_number)
    filled_df = filled_df.withColumn(
        "period_number", F.explode(F.sequence("observed", F.col("next_observed") - 1))
    )
    counts = [
        F.when(period_number == F.col("observed"), F.col(name)).otherwise(0).alias(name)
        for name in ("present", "unbroken")
    ]
    return (
        filled_df.join(calendar_df, "period_number")
        .select("cohort", "fecha", "cohort_size", *counts)
        .withColumn("retention", F.col("present") / F.col("cohort_size"))
    )
