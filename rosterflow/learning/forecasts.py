"""Cost and headcount forecasts extrapolated from historical payrolls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.dates import month_number
from rosterflow.operators.graphs import propagate
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.snapshots import distinct_dates
from rosterflow.plans.careers import last_period, payroll_facts
from rosterflow.reports.movement import person_transitions
from rosterflow.sources.scratch import materialize

_MIN_MONTHS = 3


def branch_cost_forecast(lines: DataFrame, months: int = 3) -> DataFrame:
    """Forecast each branch's cost for `months` after the latest payroll with a least-squares trend.

    `lines` is the output of `enrich_lines`. Branches paid in fewer than three months are excluded.
    """
    month = month_number(F.col("payroll_date"))
    cost = F.col("cost")
    trends = (
        payroll_facts(lines)
        .groupBy("branch_id", "payroll_date")
        .agg(F.sum("salary").cast("double").alias("cost"))
        .groupBy("branch_id")
        .agg(
            F.count("*").cast("int").alias("observations"),
            F.size(F.collect_set(month)).alias("months"),
            F.regr_slope(cost, month).alias("slope"),
            F.avg(month).alias("mean_month"),
            F.avg(cost).alias("mean_cost"),
        )
        .filter(F.col("months") >= _MIN_MONTHS)
    )
    months_from_mean = month_number(F.col("forecast_date")) - F.col("mean_month")
    forecast = F.col("mean_cost") + F.col("slope") * months_from_mean
    return (
        trends.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .withColumn(
            "forecast_date",
            F.last_day(F.add_months(last_period(lines), F.col("ahead"))),
        )
        .select(
            "branch_id", "forecast_date", "observations", forecast.alias("forecast")
        )
    )


def project_headcount(staging: DataFrame, horizons: int = 12) -> DataFrame:
    """Project each job title's `headcount` at each `horizon`, in periods after the latest.

    Uses the transition rates, attrition rates and mean inflows observed across all consecutive
    periods. People without a title are treated as absent.
    """
    source, target, headcount = map(F.col, ("source", "target", "people"))
    transitions = (
        person_transitions(staging, ["posicion"])
        .groupBy(
            F.col("before.posicion").alias("source"),
            F.col("now.posicion").alias("target"),
            "period_number",
        )
        .agg(F.count("*").alias("people"))
        .withColumn("steps", F.size(distinct_dates(staging, "fecha").scalar()) - 1)
    )
    transitions = materialize(transitions, "moves")
    period = F.col("period_number")
    num_steps = F.col("steps")
    titles = (
        transitions.filter(target.isNotNull())
        .groupBy(target.alias("node"))
        .agg(
            F.sum(F.when(period == num_steps, headcount).otherwise(0.0)).alias(
                "amount"
            ),
            F.sum(
                F.when(source.isNull() & (period > 0), headcount / num_steps).otherwise(
                    0.0
                )
            ).alias("inflow"),
        )
    )
    outgoing = transitions.filter(source.isNotNull())
    source_totals = outgoing.groupBy(source).agg(F.sum(headcount).alias("exposed"))
    rates = (
        lookup_join(outgoing.filter(target.isNotNull()), source_totals, ["source"])
        .groupBy(source, target)
        .agg((F.sum(headcount) / F.max("exposed")).alias("rate"))
    )
    # Titles first seen in the latest period have no transition history, so assume full retention.
    new_titles = titles.select(F.col("node").alias("source")).join(
        source_totals, "source", "left_anti"
    )
    rates = rates.unionByName(
        new_titles.withColumns({"target": source, "rate": F.lit(1.0)})
    )
    return propagate(titles, rates, horizons).toDF("title", "horizon", "headcount")
