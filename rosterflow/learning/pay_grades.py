"""Derive pay grades by clustering posts on mean log salary.

Uses one-dimensional k-means, where clusters are intervals and the optimum can be computed exactly
(Wang and Song, "Ckmeans.1d.dp", 2011). Spark aggregates the posts into a histogram in one pass,
avoiding the usual iterations and random restarts.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.plans.staging import deduplicate_lines
from rosterflow.sources.scratch import materialize

# In natural log units, so a bin spans 0.4% and the decimal(18,2) range fits into 10,400 bins.
_BIN_WIDTH = 0.004


def fit_pay_grades(lines: DataFrame, num_grades: int = 5) -> DataFrame:
    """Return the mean `log_salary`, `grade` and grade `centre` of each post from `enrich_lines`.

    Grades are numbered from 1 in ascending order of pay. There are fewer than `num_grades` only if
    there are fewer distinct salaries.
    """
    salary = F.col("sueldo_nominal")
    log_salary = F.col("log_salary")
    paid_lines = deduplicate_lines(
        lines.filter(F.col("post").isNotNull() & (salary > 0)), "post", salary
    )
    # Round to 12 decimals so equally paid posts have equal means regardless of summation order.
    mean_log_salary = F.avg(F.log(salary)).cast("decimal(16,12)").cast("double")
    posts = materialize(
        paid_lines.groupBy("post").agg(mean_log_salary.alias("log_salary")), "posts"
    )

    bin_mins, counts, sums = _build_histogram(posts, num_grades)
    starts = find_optimal_breaks(counts, sums, num_grades)
    centroids = np.add.reduceat(sums, starts) / np.add.reduceat(counts, starts)
    grade = sum(
        ((log_salary >= float(bin_mins[start])).cast("int") for start in starts),
        F.lit(0),
    )
    centroid = F.get(F.lit(centroids.tolist()).cast("array<double>"), grade - 1)
    return posts.select(
        "post.*", log_salary, grade.alias("grade"), centroid.alias("centre")
    )


def _build_histogram(posts: DataFrame, num_grades: int) -> np.ndarray:
    """Return the minimum, count and sum of each bin, in ascending order.

    The lowest distinct values get their own bins, so there are enough bins for `num_grades` even
    when the values are close together.
    """
    log_salary = F.col("log_salary")
    cutoff = (
        posts.select(log_salary)
        .distinct()
        .sort(log_salary)
        .limit(num_grades)
        .agg(F.max(log_salary))
        .scalar()
    )
    bins = (
        posts.withColumns(
            {
                "bin": F.floor(log_salary / _BIN_WIDTH),
                "apart": F.least(log_salary, cutoff),
            }
        )
        .groupBy("bin", "apart")
        .agg(F.min(log_salary), F.count("*"), F.sum(log_salary))
        .drop("bin", "apart")
    )
    return np.array(sorted(bins.collect()), dtype=float).reshape(-1, 3).T


def find_optimal_breaks(
    counts: np.ndarray, sums: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the start indices of `num_clusters` ranges of sorted bins that minimise squared error.

    The error is a constant minus the total of sum**2 / count per range, so that total is maximised.
    """
    cum_counts, cum_sums = (
        np.concatenate([[0], np.cumsum(values)]) for values in (counts, sums)
    )
    scores = np.concatenate([[0], np.full(len(counts), -np.inf)])
    backpointers = []
    for _ in range(min(num_clusters, len(counts))):
        next_scores = np.full_like(scores, -np.inf)
        best_starts = np.zeros(len(scores), dtype=int)
        for end in range(1, len(scores)):
            gains = scores[:end] + (cum_sums[end] - cum_sums[:end]) ** 2 / (
                cum_counts[end] - cum_counts[:end]
            )
            best_starts[end], next_scores[end] = gains.argmax(), gains.max()
        scores = next_scores
        backpointers.append(best_starts)
    bounds = [len(counts)]
    for best_starts in reversed(backpointers):
        bounds.insert(0, best_starts[bounds[0]])
    return np.array(bounds[:-1], dtype=int)
