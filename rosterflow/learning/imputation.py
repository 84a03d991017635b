"""Predict salary and category for the latest payroll from earlier payrolls."""

from collections.abc import Mapping

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.learning import features
from rosterflow.learning.features import (
    cross_features,
    fit,
    normalize_text,
    build_weighted_examples,
)
from rosterflow.learning.naive_bayes import classify
from rosterflow.plans.staging import RAW_POST_COLUMNS, counted_lines

_LINE_COLUMNS = (*RAW_POST_COLUMNS, "estatus", "sueldo_nominal", "fecha_contratacion")


def _split_at_latest_period(
    staging: DataFrame, feature_exprs: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split the counted lines into earlier periods and the latest period, adding the features."""
    # Use a literal date to enable partition pruning in both scans.
    latest_date = F.lit(staging.agg(F.max("fecha")).first()[0]).cast("date")
    history_df, latest_df = (
        counted_lines(staging.filter(predicate), *_LINE_COLUMNS).withColumns(
            dict(feature_exprs)
        )
        for predicate in (F.col("fecha") < latest_date, F.col("fecha") == latest_date)
    )
    return history_df, latest_df


def predict_salary(staging: DataFrame) -> DataFrame:
    """Return each current person's `salary` and the one `predicted` from post, category and tenure.

    Uses ridge regression on log salary, so feature effects are multiplicative and a misplaced
    decimal point has little impact. The prediction is null if there are no historical salaries.
    """
    feature_exprs = {
        "branch": normalize_text("sucursal"),
        "division": normalize_text("direccion"),
        "department": normalize_text("departamento"),
        "title": normalize_text("posicion"),
        "rank": features.title_rank(),
        "category": normalize_text("estatus"),
        "service": features.tenure_band(),
    }
    history_df, latest_df = _split_at_latest_period(staging, feature_exprs)
    salary = F.col("sueldo_nominal")
    mean_log_salary = F.avg(F.log(salary)).cast("float").cast("double").alias("label")
    examples = build_weighted_examples(
        history_df.filter(salary > 0), list(feature_exprs), mean_log_salary
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        predictions = latest_df.withColumn(
            "prediction", F.lit(min_label).cast("double")
        )
    else:
        ridge = LinearRegression(regParam=0.003, solver="l-bfgs", maxIter=30)
        predictions = fit(ridge, examples, list(feature_exprs)).transform(latest_df)
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return predictions.select(
        "name", salary.alias("salary"), F.exp(clipped).alias("predicted")
    )


def predict_category(staging: DataFrame) -> DataFrame:
    """Return each current person's `category` and the one `predicted` from post, pay and tenure.

    Trains naive Bayes on all labelled lines and supports any number of categories. The prediction
    is null if there are no historical categories.
    """
    feature_exprs = {
        "rank_and_service": cross_features(
            features.title_rank(), features.tenure_band()
        ),
        "service": features.tenure_band(),
        "title": normalize_text("posicion"),
        "pay": features.pay_band(),
        "branch": normalize_text("sucursal"),
        "office": cross_features(
            normalize_text("direccion"), normalize_text("departamento")
        ),
    }
    label_exprs = {"category": F.nullif(normalize_text("estatus"), F.lit(""))}
    history_df, latest_df = _split_at_latest_period(
        staging, feature_exprs | label_exprs
    )
    examples = build_weighted_examples(
        history_df.dropna(subset="category"), [*feature_exprs, "category"]
    )
    predictions = classify(latest_df, examples, list(feature_exprs), "category")
    return predictions.select("name", "category", "predicted")
