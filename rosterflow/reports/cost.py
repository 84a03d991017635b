"""Payroll cost and salary reports. `facts_df` is the output of `payroll_facts`."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import whole_years
from rosterflow.functions.numbers import to_money, total
from rosterflow.functions.people import full_name
from rosterflow.functions.text import first_matching_label
from rosterflow.operators.ranks import exact_quantiles
from rosterflow.plans.dimensions import posts
from rosterflow.plans.staging import deduplicate_lines
from rosterflow.sources.scratch import materialize

SALARY_BANDS = {
    "lowest": Fraction(0),
    "p25": Fraction(1, 4),
    "p50": Fraction(1, 2),
    "p75": Fraction(3, 4),
    "highest": Fraction(1),
}

# Maps each tenure band to its exclusive upper bound in completed years.
TENURE_BANDS = {"under_1": 1, "1_to_4": 5, "5_to_9": 10, "10_to_19": 20, "20_plus": 61}

PERCENTILES = (10, 25, 50, 75, 90, 99)

# A KLL sketch of this size has a normalized rank error below 0.2% at 99% confidence.
_SKETCH_SIZE = 2000


def cost_rollup(staging_df: DataFrame) -> DataFrame:
    """Roll up listed cost per period at `depth` 3 (department), 2 (division), 1 (branch), 0 (all)."""
    group_cols = ["fecha", "sucursal", "direccion", "departamento"]

    def roll_up(df: DataFrame, *measures: Column) -> DataFrame:
        grouping_sets = [group_cols[: depth + 1] for depth in range(len(group_cols))]
        depth = len(group_cols) - 1 - F.bit_count(F.grouping_id())
        return df.groupingSets(grouping_sets, *group_cols).agg(
            depth.alias("depth"), *measures
        )

    # Line counts and salaries are additive across departments; only the distinct name count
    # must be recomputed at every depth.
    department_totals_df = (
        deduplicate_lines(staging_df, *group_cols, "sueldo_nominal")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("sueldo_nominal").alias("total_salary"),
        )
    )
    line_count = F.sum("line_count").alias("line_count")
    total_salary = total(F.col("total_salary")).alias("total_salary")
    names_df = staging_df.select(*group_cols, full_name())
    return (
        roll_up(department_totals_df, line_count, total_salary)
        .unionByName(roll_up(names_df, F.count_distinct("name").alias("people")), True)
        .groupBy("fecha", "depth", *group_cols[1:])
        .agg(line_count, F.sum("people").alias("people"), total_salary)
    )


def annual_earnings(facts_df: DataFrame) -> DataFrame:
    """Sum each employee's earnings by calendar year and quarter, with the year's latest title."""
    salary = F.col("salary")
    quarter = F.quarter("payroll_date")
    quarterly_totals = [
        total(F.when(quarter == q, salary)).alias(f"q{q}") for q in range(1, 5)
    ]
    return facts_df.groupBy("name", F.year("payroll_date").alias("pay_year")).agg(
        F.count("*").alias("payments"),
        *quarterly_totals,
        total(salary).alias("total"),
        F.max_by("title", "payroll_date").alias("last_title"),
    )


def gender_pay_gap(facts_df: DataFrame) -> DataFrame:
    """Compare women's and men's mean pay per period and job title, using positive salaries only."""
    gender, salary = F.col("gender"), F.col("salary")
    conditions = {"women": gender == "F", "men": gender == "M"}
    counts = [F.count_if(cond).alias(name) for name, cond in conditions.items()]
    means = [
        (
            F.sum(F.when(cond, salary)).cast("double") / F.nullifzero(F.count_if(cond))
        ).alias(f"{name}_mean")
        for name, cond in conditions.items()
    ]
    return (
        facts_df.filter(salary > 0)
        .groupBy("payroll_date", "title")
        .agg(*counts, F.count_if(gender == "N").alias("gender_unknown"), *means)
        .withColumn("pay_ratio", F.col("women_mean") / F.col("men_mean"))
    )


def salary_bands(lines_df: DataFrame) -> DataFrame:
    """Return each post's base salary and the exact quartiles of its positive salaries."""
    deduped_df = deduplicate_lines(
        lines_df.filter(F.col("post").isNotNull()), "post", "sueldo_nominal"
    )
    salary_counts_df = materialize(
        deduped_df.groupBy("post", "sueldo_nominal").count(), "salaries"
    )
    paid_df = salary_counts_df.filter(F.col("sueldo_nominal") > 0)
    bands_df = exact_quantiles(
        paid_df, ["post"], "sueldo_nominal", SALARY_BANDS, counted=True
    )
    paid_lines = F.coalesce("size", F.lit(0)).alias("paid_lines")
    return (
        posts(salary_counts_df)
        .join(bands_df, "post", "left")
        .select("post.*", "base_salary", paid_lines, *SALARY_BANDS)
    )


def salary_quantiles(staging_df: DataFrame) -> DataFrame:
    """Estimate the `PERCENTILES` of positive salaries per period and branch.

    Only KLL sketches are shuffled. They store integer cents, so each estimate is an actual salary.
    """
    cents = (F.col("sueldo_nominal") * 100).cast("bigint")
    sketch = F.kll_sketch_agg_bigint(cents, _SKETCH_SIZE)
    probabilities = F.lit([percentile / 100 for percentile in PERCENTILES])
    return (
        staging_df.filter(F.col("sueldo_nominal") > 0)
        .groupBy("fecha", "sucursal")
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_get_quantile_bigint(sketch, probabilities).alias("estimates"),
        )
        .select("*", F.posexplode("estimates").alias("place", "cents"))
        .select(
            "fecha",
            "sucursal",
            F.get(F.lit(list(PERCENTILES)), "place").alias("percentile"),
            "row_count",
            to_money(F.col("cents").cast("decimal(18,0)") / 100).alias("salary"),
        )
    )


def top_earners(facts_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the highest-paid employees per branch and period, with the branch's total salary.

    Spark applies the limit before the shuffle, so even a huge branch emits `top_n` rows per task.
    """
    group_cols = ["payroll_date", "branch_id"]
    facts_df = materialize(
        facts_df.select(*group_cols, "name", "title", "salary"), "facts"
    )
    window = Window.partitionBy(*group_cols).orderBy(F.desc("salary"), "name")
    top_df = facts_df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= top_n
    )
    totals_df = facts_df.groupBy(*group_cols).agg(
        total(F.col("salary")).alias("branch_total")
    )
    return top_df.select(*group_cols, "place", "name", "title", "salary").join(
        totals_df, group_cols
    )


def tenure_profile(facts_df: DataFrame) -> DataFrame:
    """Aggregate headcount and cost by period, division and tenure band."""
    tenure_years = whole_years(F.col("hire_date"), F.col("payroll_date"))
    rules = [
        (band, F.col("service").between(0, limit - 1))
        for band, limit in TENURE_BANDS.items()
    ]
    band = first_matching_label(
        [("unknown", F.col("service").isNull()), *rules], "implausible"
    )
    return (
        facts_df.withColumn("service", tenure_years)
        .groupBy("payroll_date", "division", band.alias("band"))
        .agg(
            F.count("*").alias("headcount"),
            total(F.col("salary")).alias("total_salary"),
        )
    )
