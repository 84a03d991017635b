"""Exact set similarity self-join using Jaccard similarity."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.joins import lookup_join
from rosterflow.sources.scratch import materialize


def jaccard_similarity_join(
    members_df: DataFrame, blocking_keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return all pairs `set_a` < `set_b` whose Jaccard `similarity` is at least `threshold`.

    `members_df` has the columns `set` and `member`. Sets are compared only if they match on
    `blocking_keys`, which must be non-null.

    Identical sets are deduplicated by fingerprint and compared through one canonical set
    (`original`), so duplicates only add the cost of the pairs that must be returned for them.
    """
    members_df = materialize(
        members_df.select(*blocking_keys, "set", "member").distinct(), "members"
    )
    sets_df = _with_canonical_sets(members_df, blocking_keys)
    duplicates_df = sets_df.filter(F.col("set") != F.col("original")).select(
        *blocking_keys, "set"
    )
    canonical_members_df = lookup_join(
        members_df, duplicates_df, [*blocking_keys, "set"], "left_anti"
    )
    canonical_df = sets_df.filter(F.col("set") == F.col("original"))
    pairs_df = _find_similar_canonical_sets(
        canonical_members_df, blocking_keys, threshold
    ).union(canonical_df.select(*blocking_keys, "set", "set", F.lit(1.0)))
    for side in ("a", "b"):
        mapping_df = sets_df.select(*blocking_keys, "set", "original").toDF(
            *blocking_keys, side, f"set_{side}"
        )
        pairs_df = lookup_join(
            mapping_df, pairs_df, [*blocking_keys, f"set_{side}"], "inner"
        )
    return pairs_df.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b"))
    ).select(
        *blocking_keys,
        F.least("a", "b").alias("set_a"),
        F.greatest("a", "b").alias("set_b"),
        "similarity",
    )


def _with_canonical_sets(
    members_df: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Map each set to the lowest set id with the same 128-bit fingerprint."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "member")) for seed in (0, 1)]
    sets_df = members_df.groupBy(*blocking_keys, "set").agg(
        F.array(*hashes).alias("fingerprint")
    )
    canonical_df = sets_df.groupBy(*blocking_keys, "fingerprint").agg(
        F.min("set").alias("original")
    )
    return materialize(
        lookup_join(sets_df, canonical_df, [*blocking_keys, "fingerprint"]), "sets"
    )


def _find_similar_canonical_sets(
    members_df: DataFrame, blocking_keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Find similar pairs using the prefix filter of Chaudhuri et al. (2006).

    The threshold limits how many members two similar sets can differ by, so their prefixes (their
    rarest members) must overlap. Only the prefixes are joined. Members common to nearly every set
    fall outside the prefixes and generate no candidate pairs.
    """
    prefix_df = _prefix_members(members_df, blocking_keys, threshold)

    def with_column_suffix(suffix: str) -> DataFrame:
        return prefix_df.withColumnsRenamed(
            {"set": f"set_{suffix}", "size": f"size_{suffix}"}
        )

    numerator, denominator = threshold.as_integer_ratio()
    min_size = F.least("size_a", "size_b")
    max_size = F.greatest("size_a", "size_b")
    candidates_df = (
        with_column_suffix("a")
        .join(with_column_suffix("b"), [*blocking_keys, "member"])
        .filter(
            (F.col("set_a") < F.col("set_b"))
            & (min_size * denominator >= max_size * numerator)
        )
        .drop("member")
        .distinct()
    )
    candidates_df = materialize(candidates_df, "candidates")

    members_a_df, members_b_df = (
        lookup_join(
            members_df.withColumnRenamed("set", name),
            candidates_df,
            [*blocking_keys, name],
            "inner",
        )
        for name in ("set_a", "set_b")
    )
    intersection_size = F.col("count")
    union_size = F.col("size_a") + F.col("size_b") - F.col("count")
    similar_df = (
        members_a_df.join(members_b_df, [*candidates_df.columns, "member"])
        .groupBy(*candidates_df.columns)
        .count()
        .filter(intersection_size * denominator >= union_size * numerator)
        .select(
            *blocking_keys,
            "set_a",
            "set_b",
            (intersection_size / union_size).alias("similarity"),
        )
    )
    return materialize(similar_df, "similar")


def _prefix_members(
    members_df: DataFrame, blocking_keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return each set's `size` and enough of its rarest members that any similar set must share one.

    The prefix is chosen from a frequency histogram to avoid sorting a whole set in one task.
    Members that appear in only one set cannot match and are excluded.
    """
    frequencies_df = members_df.groupBy(*blocking_keys, "member").agg(
        F.count("*").alias("holders")
    )
    shared_members_df = materialize(
        frequencies_df.filter(F.col("holders") > 1), "holders"
    )
    with_frequency_df = lookup_join(
        members_df, shared_members_df, [*blocking_keys, "member"]
    ).fillna(1, "holders")

    frequency_window = Window.partitionBy(*blocking_keys, "set").orderBy("holders")
    set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numerator, denominator = threshold.as_integer_ratio()
    cutoffs_df = (
        with_frequency_df.groupBy(*blocking_keys, "set", "holders")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(set_window),
                "so_far": F.sum("count").over(frequency_window),
            }
        )
        .filter(
            (F.col("size") - F.col("so_far")) * denominator < F.col("size") * numerator
        )
        .groupBy(*blocking_keys, "set", "size")
        .agg(F.min("holders").alias("cutoff"))
    )
    matchable_df = lookup_join(
        members_df, shared_members_df, [*blocking_keys, "member"], "inner"
    )
    with_cutoff_df = lookup_join(
        matchable_df, materialize(cutoffs_df, "cutoffs"), [*blocking_keys, "set"]
    )
    prefix_df = with_cutoff_df.filter(F.col("holders") <= F.col("cutoff"))
    return materialize(
        prefix_df.select(*blocking_keys, "set", "size", "member"), "rarest"
    )
