"""Naive Bayes implemented as joins between count tables, to support high-cardinality labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.learning.features import WEIGHT_COLUMN
from rosterflow.operators.joins import join_many_to_many, lookup_join
from rosterflow.sources.scratch import materialize

# Pseudo-count added to each label, distributed over feature values by their overall frequency.
_SMOOTHING = 2.0


def classify(
    df: DataFrame, examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Add a `predicted` label to each row, training on the output of `build_weighted_examples`.

    Features must be non-null strings. A row is scored only against labels that co-occur with one of
    its feature values, and unseen values are ignored. If all its values are unseen, it gets the
    most frequent label. The prediction is null if there are no examples.
    """
    feature_cols = list(feature_cols)
    label_counts = examples.groupBy(label_col).agg(F.sum(WEIGHT_COLUMN).alias("size"))
    joint_counts = (
        examples.unpivot([label_col, WEIGHT_COLUMN], feature_cols, "feature", "value")
        .groupBy("feature", "value", label_col)
        .agg(F.sum(WEIGHT_COLUMN).alias("count"))
    )
    joint_counts = materialize(joint_counts, "counts")
    join_keys = ["feature", "value"]
    value_counts = joint_counts.groupBy(*join_keys).agg(F.sum("count").alias("overall"))
    pseudo_count = (
        _SMOOTHING * F.col("overall") / examples.agg(F.sum(WEIGHT_COLUMN)).scalar()
    )
    lift = F.log1p(F.col("count") / pseudo_count).alias("lift")
    value_lifts = materialize(
        lookup_join(joint_counts, value_counts, join_keys).select(
            *join_keys, label_col, lift
        ),
        "evidence",
    )

    # Score each feature combination once. Each known value subtracts the log smoothed label count.
    combinations = df.select(
        F.struct(*feature_cols).alias("case"), *feature_cols
    ).distinct()
    known_values = lookup_join(
        combinations.unpivot("case", feature_cols, *join_keys),
        value_counts,
        join_keys,
        "left_semi",
    )
    known_values = known_values.groupBy("case").agg(
        F.collect_list(F.struct(*join_keys)).alias("values")
    )
    known_values = known_values.select(
        "case", F.size("values").alias("known"), F.inline("values")
    )
    candidates = join_many_to_many(
        materialize(known_values, "cases"), value_lifts, join_keys
    )
    total_lifts = candidates.groupBy("case", "known", label_col).agg(
        F.sum("lift").alias("lift")
    )
    score = (
        F.log("size")
        + F.col("lift")
        - F.col("known") * F.log(F.col("size") + _SMOOTHING)
    )
    predictions = (
        lookup_join(total_lifts, label_counts, [label_col])
        .groupBy("case")
        .agg(
            F.min_by(label_col, F.struct(-F.round(score, 9), label_col)).alias(
                "predicted"
            )
        )
        .select("case.*", "predicted")
    )
    majority_label = label_counts.agg(
        F.min_by(label_col, F.struct(-F.col("size"), label_col))
    ).scalar()
    classified_df = lookup_join(df, materialize(predictions, "verdicts"), feature_cols)
    return classified_df.withColumn(
        "predicted", F.coalesce("predicted", majority_label)
    )
