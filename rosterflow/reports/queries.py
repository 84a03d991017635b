"""Entry points that build each report from a folder of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterflow.plans.careers import position_history
from rosterflow.plans.inputs import (
    read_facts,
    read_enriched_lines,
    read_staging,
    read_stored_model,
)
from rosterflow.plans.model import HISTORY, POST
from rosterflow.reports import cost, movement, workforce


def payroll_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each period's cost by branch, division and department, with subtotals."""
    return cost.cost_rollup(read_staging(spark, folder))


def annual_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's annual earnings by quarter."""
    return cost.annual_earnings(read_facts(spark, folder))


def gender_pay_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare women's and men's mean pay per job title and period."""
    return cost.gender_pay_gap(read_facts(spark, folder))


def post_salary_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's base salary and exact salary quartiles."""
    return cost.salary_bands(read_enriched_lines(spark, folder))


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate salary percentiles per period and branch."""
    return cost.salary_quantiles(read_staging(spark, folder))


def top_earners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five highest-paid employees per branch and period."""
    return cost.top_earners(read_facts(spark, folder))


def tenure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return headcount and cost by period, division and tenure band."""
    return cost.tenure_profile(read_facts(spark, folder))


def payroll_cost_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each period's cost change by driver."""
    return movement.cost_bridge(read_staging(spark, folder))


def headcount_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each branch's headcount change into inflows and outflows."""
    return movement.headcount_movement(read_staging(spark, folder))


def roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the people added, removed and changed in each period."""
    return movement.roster_changes(read_staging(spark, folder))


def employment_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's continuous employment spells."""
    return movement.employment_spells(read_staging(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's retention by period."""
    return movement.cohort_retention(read_staging(spark, folder))


def roster_as_of(
    spark: SparkSession, folder: str, as_of_date: date = date(2025, 10, 15)
) -> DataFrame:
    """Return each employee's post and latest salary as of the given date."""
    return workforce.roster_as_of(read_enriched_lines(spark, folder), as_of_date)


def stored_monthly_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Return headcount and total salary per branch and month from the stored history."""
    return workforce.monthly_headcount(
        read_stored_model(spark, folder, HISTORY, POST, "department")
    )


def approx_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each division's distinct headcount, per period and cumulatively."""
    return workforce.estimated_headcount(read_staging(spark, folder))


def salary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's salary history."""
    return workforce.salary_history(read_staging(spark, folder))


def title_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transitions between job titles and the associated salary changes."""
    return workforce.title_transitions(
        position_history(read_enriched_lines(spark, folder))
    )


def career_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest paths between job titles, based on observed transitions."""
    return workforce.career_paths(title_transitions(spark, folder))
