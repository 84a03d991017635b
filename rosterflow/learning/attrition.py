"""Attrition model: the probability that each person is absent from the next payroll."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.learning import features
from rosterflow.learning.features import (
    WEIGHT_COLUMN,
    cross_features,
    fit,
    normalize_text,
    build_weighted_examples,
)
from rosterflow.operators.snapshots import build_period_calendar
from rosterflow.plans.staging import counted_lines
from rosterflow.sources.scratch import materialize

_FEATURES = ("category", "rank", "service", "seen", "seen_and_service", "missed")

# Cap on the appearance and absence counts; higher values add no signal.
_SUFFICIENT_PERIODS = 4


def _build_person_period_features(staging: DataFrame) -> DataFrame:
    """Build point-in-time features and the `departed` label for each person and period."""
    person_window = Window.partitionBy("name").orderBy("period_number")
    period = F.col("period_number")
    appearances = F.row_number().over(person_window)
    first_period = F.first(period).over(person_window)
    # The count is left-censored for people on the first payroll, so leave it null.
    uncensored_appearances = F.when(first_period > 0, appearances)
    absences = period - first_period + 1 - appearances
    return (
        counted_lines(staging, "posicion", "estatus", "fecha_contratacion")
        .join(build_period_calendar(staging, "fecha"), "fecha")
        .select(
            "name",
            "period_number",
            (F.col("period_count") - 1 - period).alias("periods_ago"),
            (~F.lead(period).over(person_window).eqNullSafe(period + 1)).alias(
                "departed"
            ),
            normalize_text("estatus").alias("category"),
            features.title_rank().alias("rank"),
            features.tenure_band().alias("service"),
            F.least(uncensored_appearances, F.lit(_SUFFICIENT_PERIODS)).alias("seen"),
            F.least(absences, F.lit(_SUFFICIENT_PERIODS)).alias("missed"),
        )
        .withColumn("seen_and_service", cross_features("seen", "service"))
    )


def predict_leavers(staging: DataFrame, periods_ago: int = 1) -> DataFrame:
    """Predict each person's `risk` of being absent from the next payroll with logistic regression.

    Scores the payroll `periods_ago` periods before the latest and trains on no later data. With 1,
    the risk can be evaluated against the actual `departed` label; with 0, the label is unknown. A
    new name with long tenure is usually a misspelling, so appearances and tenure are crossed.
    """
    period_offset = F.col("periods_ago")
    features_df = materialize(
        _build_person_period_features(staging).filter(period_offset >= periods_ago),
        "attendance",
    )
    train_df = features_df.filter(period_offset > periods_ago).withColumn(
        "label", F.col("departed").cast("double")
    )
    examples = build_weighted_examples(train_df, [*_FEATURES, "label"])
    scoring_df = features_df.filter(
        (period_offset == periods_ago) & (F.col("period_number") > 0)
    )
    attrition_rate = examples.agg(
        F.sum(F.col("label") * F.col(WEIGHT_COLUMN)) / F.sum(WEIGHT_COLUMN)
    ).first()[0]
    if attrition_rate in (None, 0, 1):
        predictions = scoring_df.withColumn(
            "risk", F.lit(attrition_rate).cast("double")
        )
    else:
        model = fit(LogisticRegression(regParam=0.003, maxIter=20), examples, _FEATURES)
        predictions = model.transform(scoring_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return predictions.select(
        "name", F.when(period_offset > 0, F.col("departed")).alias("departed"), "risk"
    )
