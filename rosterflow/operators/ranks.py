"""Exact ranking within groups that are too large for one task.

A window over a skewed group would sort it in a single task. Instead, rows are split into ordered
buckets. A histogram gives the number of rows before each bucket, and only the buckets containing
a target rank are sorted, each independently.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each log-scale bucket spans about 1%, giving roughly 5,400 buckets for the decimal(18,2) range.
_BUCKETS_PER_E_FOLD = 128

# Number of hash buckets used for sampling.
_SAMPLE_HASH_BUCKETS = 2**14


def _histogram(df: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """Compute each group's `_size` and its cumulative counts `_before` and `_through` each `_bucket`."""
    bucket_window = Window.partitionBy(*keys).orderBy("_bucket")
    cumulative_count = F.sum("_within").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, "_bucket")
        .agg(F.sum(weight).alias("_within"))
        .withColumns(
            {"_through": cumulative_count, "_size": F.sum("_within").over(group_window)}
        )
        .withColumn("_before", F.col("_through") - F.col("_within"))
    )


def _quantile_rank(fraction: Fraction) -> Column:
    """Compute `ceil(fraction * _size)` using integer arithmetic, with a minimum of 1."""
    numerator, denominator = fraction.as_integer_ratio()
    return F.expr(
        f"greatest((_size * {numerator} + {denominator - 1}) div {denominator}, 1)"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, Fraction],
    counted: bool = False,
) -> DataFrame:
    """Return each group's `size` n and, for each named fraction q, the value at rank ceil(q * n).

    Values must be positive and keys non-null. There is no interpolation. Set `counted` if `df` is
    already aggregated to each group's distinct values, with a `count` column.
    """
    bucket = F.floor(F.log(value_column) * _BUCKETS_PER_E_FOLD)
    counts_df = (df if counted else df.groupBy(*keys, value_column).count()).withColumn(
        "_bucket", bucket
    )
    ranks = {name: _quantile_rank(fraction) for name, fraction in fractions.items()}
    contains_rank = [
        rank.between(F.col("_before") + 1, F.col("_through")) for rank in ranks.values()
    ]
    target_buckets_df = _histogram(counts_df, keys, F.col("count")).filter(
        reduce(operator.or_, contains_rank)
    )

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_column)
    cumulative_count = F.col("_before") + F.sum("count").over(bucket_window)
    quantiles = [
        F.min(F.when(F.col("_reached") >= rank, F.col(value_column))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        counts_df.join(target_buckets_df, [*keys, "_bucket"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(F.max("_size").alias("size"), *quantiles)
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_columns: Sequence[str],
    fraction: Fraction,
    seed: int,
) -> DataFrame:
    """Sample exactly ceil(fraction * n) of each stratum's n rows, adding `stratum_size` and `sample_size`.

    Rows are selected by a hash of the seed and `id_columns`, which must form a unique key, so the
    sample does not depend on row order, partitioning or task retries. Strata must be non-null.
    """
    row_hash = F.xxhash64(F.lit(seed), *id_columns)
    # Only small strata need buckets far above the sampling fraction, so merge those into one bucket.
    bucket = F.least(
        F.pmod(row_hash, F.lit(_SAMPLE_HASH_BUCKETS)),
        F.lit(math.ceil(2 * fraction * _SAMPLE_HASH_BUCKETS)),
    )
    hashed_df = df.withColumns({"_lot": row_hash, "_bucket": bucket})
    sampled_buckets_df = (
        _histogram(hashed_df, strata, F.lit(1))
        .withColumn("sample_size", _quantile_rank(fraction))
        .filter(F.col("_before") < F.col("sample_size"))
    )
    bucket_window = Window.partitionBy(*strata, "_bucket").orderBy("_lot", *id_columns)
    return (
        hashed_df.join(sampled_buckets_df, [*strata, "_bucket"])
        .withColumn("_rank", F.col("_before") + F.row_number().over(bucket_window))
        .filter(F.col("_rank") <= F.col("sample_size"))
        .select(*df.columns, F.col("_size").alias("stratum_size"), "sample_size")
    )
