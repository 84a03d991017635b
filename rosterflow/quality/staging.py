"""Data quality checks on the staging table."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.numbers import MONEY_TOTAL, total
from rosterflow.functions.people import full_name
from rosterflow.functions.text import first_matching_label, strip
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.ranks import stratified_sample
from rosterflow.operators.set_similarity import jaccard_similarity_join
from rosterflow.operators.snapshots import latest
from rosterflow.plans.staging import RAW_POST_COLUMNS, counted_lines, deduplicate_lines
from rosterflow.sources.scratch import materialize
from rosterflow.sources.tables import LINEAGE_COLUMNS

TEXT_COLUMNS = (*RAW_POST_COLUMNS, "nombres", "apellidos", "estatus", "genero")

_KEY_BUCKETS = 4096


def column_profile(staging: DataFrame) -> DataFrame:
    """Return null, empty, padded and distinct counts and the maximum length per period and text column."""
    value, frequency = F.col("value"), F.col("count")
    checks = {
        "null_count": value.isNull(),
        "empty_count": value == "",
        "padded_count": strip(value) != value,
    }
    counts = [
        F.sum(F.when(condition, frequency).otherwise(0)).alias(name)
        for name, condition in checks.items()
    ]
    return (
        staging.unpivot("fecha", list(TEXT_COLUMNS), "column_name", "value")
        .groupBy("fecha", "column_name", "value")
        .count()
        .groupBy("fecha", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            *counts,
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def frequent_keys(
    staging: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return exact counts for the names, branches and titles in at least `min_support` of all rows.

    Keys are first counted in a fixed number of hash buckets. At most `1 / min_support` buckets per
    kind can reach the threshold, and only the keys in those buckets are shuffled.
    """
    selected = staging.select(
        full_name(), F.col("sucursal").alias("branch"), F.col("posicion").alias("title")
    )
    keys = selected.unpivot([], selected.columns, "kind", "key_value")
    keys = keys.withColumn(
        "bucket", F.pmod(F.hash("kind", "key_value"), F.lit(_KEY_BUCKETS))
    )
    bucket_sizes = dict(keys.groupBy("bucket").count().collect())
    min_count = math.ceil(
        min_support * sum(bucket_sizes.values()) / len(selected.columns)
    )
    return (
        keys.filter(
            F.col("bucket").isin(
                [bucket for bucket in bucket_sizes if bucket_sizes[bucket] >= min_count]
            )
        )
        .dropna()
        .groupBy("kind", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= min_count)
    )


def duplicate_payments(staging: DataFrame) -> DataFrame:
    """Return employees with multiple lines in a period, and the `excess` paid beyond the latest line."""
    group_keys = ["name", "fecha"]
    salary = F.col("sueldo_nominal")
    # Counting key hashes is cheap and filters out most rows before the wide columns are shuffled.
    lines = staging.withColumn("name", full_name()).withColumn(
        "hash", F.xxhash64(*group_keys)
    )
    duplicate_hashes = (
        lines.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    lines = lookup_join(
        lines, materialize(duplicate_hashes, "suspects"), ["hash"], "left_semi"
    )

    grouped_by_file = deduplicate_lines(lines, *group_keys, salary).groupBy(
        *group_keys, "source_file"
    )
    file_stats = grouped_by_file.agg(
        F.count("*").alias("lines"),
        F.sum(salary).alias("paid"),
        F.min(salary).alias("lowest"),
        F.max(salary).alias("highest"),
        F.max_by(salary, "source_row").alias("last"),
    )
    total_paid = total(F.col("paid"))
    monthly_stats = file_stats.groupBy(*group_keys).agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("file_count"),
        total_paid.alias("total_salary"),
        (total_paid - latest("last", ["source_file"]))
        .cast(MONEY_TOTAL)
        .alias("excess"),
        (F.min("lowest") == F.max("highest")).alias("same_amount"),
    )
    post_counts = lines.groupBy(*group_keys).agg(
        F.count_distinct(F.struct(*RAW_POST_COLUMNS)).alias("post_count")
    )
    duplicate_type = first_matching_label(
        [
            ("several_posts", F.col("post_count") > 1),
            ("same_amount", F.col("same_amount")),
        ],
        "different_amounts",
    )
    return (
        monthly_stats.filter(F.col("line_count") > 1)
        .join(post_counts, group_keys)
        .withColumn("kind", duplicate_type)
        .select(
            *group_keys,
            "line_count",
            "file_count",
            "post_count",
            "total_salary",
            "excess",
            "kind",
        )
    )


def salary_outliers(
    staging: DataFrame, factor: int = 3, min_months: int = 3
) -> DataFrame:
    """Return monthly salaries that are non-positive or over `factor` times above or below the median.

    The median is per employee. Employees with fewer than `min_months` of positive salary are skipped.
    """
    salary = F.col("salary")
    median_salary = F.col("usual_salary")
    positive_salary = F.when(salary > 0, salary)
    rank_window = Window.partitionBy("name").orderBy(F.col("paid").asc_nulls_last())
    employee_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median_row = F.row_number().over(rank_window) == F.ceil(F.col("paid_months") / 2)
    outlier_type = first_matching_label(
        [
            ("not_positive", salary <= 0),
            ("high", salary > median_salary * factor),
            ("low", salary * factor < median_salary),
        ]
    )
    return (
        counted_lines(staging, "sueldo_nominal")
        .withColumnRenamed("sueldo_nominal", "salary")
        .withColumn("paid", positive_salary)
        .withColumn("paid_months", F.count("paid").over(employee_window))
        .withColumn("median", F.when(is_median_row, salary))
        .withColumn("usual_salary", F.max("median").over(employee_window))
        .filter((F.col("paid_months") >= min_months) & outlier_type.isNotNull())
        .select("name", "fecha", "salary", "usual_salary", outlier_type.alias("kind"))
    )


def payments_before_hire(staging: DataFrame) -> DataFrame:
    """Return employees paid for periods that ended before their earliest recorded `hire_date`.

    This indicates an incorrect date, two employees with the same name, or a payment made in error.
    """
    monthly_payments = staging.groupBy(full_name(), "fecha").agg(
        latest("sueldo_nominal", LINEAGE_COLUMNS).alias("salary"),
        F.min("fecha_contratacion").alias("hire_date"),
    )
    return (
        monthly_payments.withColumn(
            "hire_date", F.min("hire_date").over(Window.partitionBy("name"))
        )
        .filter(F.col("fecha") < F.col("hire_date"))
        .groupBy("name", "hire_date")
        .agg(
            F.min("fecha").alias("first_period"),
            F.count("*").alias("payments"),
            total(F.col("salary")).alias("total_salary"),
        )
    )


def resent_files(
    staging: DataFrame, threshold: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Find near-duplicate file pairs within a period by the Jaccard similarity of their employee sets."""
    members = staging.select("fecha", "source_file", full_name()).toDF(
        "fecha", "set", "member"
    )
    pairs = jaccard_similarity_join(members, ["fecha"], threshold)
    return pairs.withColumnsRenamed({"set_a": "file_a", "set_b": "file_b"})


def audit_sample(
    staging: DataFrame, seed: int, fraction: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Return a reproducible sample of lines, stratified by period and branch, with a sampling `weight`."""
    strata = ["fecha", "sucursal"]
    lines = deduplicate_lines(staging, *strata, "sueldo_nominal")
    return stratified_sample(lines, strata, LINEAGE_COLUMNS, fraction, seed).select(
        *lines.columns,
        F.col("stratum_size").alias("stratum_lines"),
        (F.col("stratum_size") / F.col("sample_size")).alias("weight"),
    )
