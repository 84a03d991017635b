"""Feature engineering and training helpers shared by the predictive models.

All features are categorical, so any number of lines aggregates to a table of weighted examples that
is cheap for the solver to scan repeatedly. Features are hashed into a fixed-size vector, which
needs no vocabulary and handles null and unseen values.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.dates import month_number
from rosterflow.functions.text import first_matching_label, strip
from rosterflow.sources.scratch import materialize

WEIGHT_COLUMN = "weight"

_FEATURE_VECTOR_SIZE = 2**14

# Lower bound of each tenure band, in months.
_TENURE_BAND_EDGES = (0, 3, 6, 12, 18, 24, 36, 48, 60, 96, 120, 144, 180, 240, 720)

_PAY_BANDS_PER_LOG_UNIT = 6


def normalize_text(column: str) -> Column:
    """Strip and uppercase a text column, replacing null with an empty string."""
    return F.upper(strip(F.coalesce(column, F.lit(""))))


def title_rank() -> Column:
    """Extract the job title's first word, e.g. `AUXILIAR`, which generalises to unseen titles."""
    return F.substring_index(normalize_text("posicion"), " ", 1)


def tenure_band() -> Column:
    """Bin the person's tenure as of the line's period into bands of increasing width."""
    months = month_number(F.col("fecha")) - month_number(F.col("fecha_contratacion"))
    band_rules = [(f"under {edge}", months < edge) for edge in _TENURE_BAND_EDGES]
    return first_matching_label(
        [("unknown", months.isNull()), *band_rules], "implausible"
    )


def pay_band() -> Column:
    """Bin the salary into log-scale bands about 18% wide; empty unless the salary is positive."""
    band = F.floor(F.log("sueldo_nominal") * _PAY_BANDS_PER_LOG_UNIT)
    return F.coalesce(band.cast("string"), F.lit(""))


def cross_features(*features: Column | str) -> Column:
    """Build a feature cross so that a linear model can learn interactions."""
    return F.concat_ws("|", *features)


def build_weighted_examples(
    df: DataFrame, feature_cols: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate to one row per feature combination, with the row count in `WEIGHT_COLUMN`."""
    examples = df.groupBy(*feature_cols).agg(
        F.count("*").alias(WEIGHT_COLUMN), *aggregations
    )
    # Sort so that the solver's floating-point sums are deterministic across runs.
    return materialize(examples.sortWithinPartitions(*feature_cols), "examples")


def fit(
    estimator: Estimator, examples: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel:
    """Hash the features and fit an estimator to `build_weighted_examples` output with a `label`."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="features",
        numFeatures=_FEATURE_VECTOR_SIZE,
    )
    return Pipeline(stages=[hasher, estimator.setWeightCol(WEIGHT_COLUMN)]).fit(
        examples
    )
