"""Infer a column's roster field from its cell values, for headers that match no known synonym.

The model is naive Bayes over the words and character patterns of the cells. Files are split into
folds. Because the model consists of counts, excluding a fold's counts is equivalent to training on
the other folds. Every file gets out-of-fold predictions from a single scan of the cells.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.text import first_matching_label
from rosterflow.operators.joins import lookup_join
from rosterflow.plans.headers import below_header, header_columns, header_rows
from rosterflow.profile import DEFAULT_PROFILE, ROSTER_FIELDS, Profile
from rosterflow.sources.scratch import materialize

MIN_CELLS = 10

# The numbers of hash buckets and folds bound the model size regardless of the input.
_NUM_HASH_FEATURES = 2**15
_NUM_FOLDS = 4

# Sentinel feature emitted once per cell, so cells are counted in the same aggregation as features.
_CELL_COUNT_FEATURE = -1

# Smoothing term: the assumed per-cell probability of a feature never observed for a field.
_UNSEEN_FEATURE_PROBABILITY = 1e-5

_COLUMN_KEY = ["source_file", "column_index"]


def suggest_fields(grid: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Predict a `suggested` field and `confidence` per column with a header and enough cells.

    Columns need at least `MIN_CELLS` cells. Those mapped to a field by a known header are the
    training examples. Both outputs are null if no other file has a training example.
    """
    headers = materialize(header_rows(grid, profile), "headers")
    feature_counts = (
        below_header(grid, headers.select("source_file", "header_row"))
        .select("source_file", F.posexplode("cells").alias("column_index", "cell"))
        .dropna()
        .select(
            *_COLUMN_KEY,
            F.explode(_extract_cell_features(F.upper("cell"))).alias("text"),
        )
        .groupBy(*_COLUMN_KEY, _hash_feature(F.col("text")).alias("clue"))
        .count()
    )
    feature_counts = materialize(feature_counts, "clues")
    cell_counts = feature_counts.filter(
        (F.col("clue") == _CELL_COUNT_FEATURE) & (F.col("count") >= MIN_CELLS)
    )
    columns = header_columns(headers).join(
        cell_counts.withColumnRenamed("count", "cell_count"), _COLUMN_KEY
    )
    columns = materialize(columns, "columns")

    label = F.when(F.col("used"), F.col("field")).alias("label")
    column_folds = columns.select(
        *_COLUMN_KEY, "cell_count", label, _assign_fold(columns).alias("fold")
    )
    features_df = lookup_join(feature_counts, column_folds, _COLUMN_KEY, "inner")
    predictions = _predict_fields(features_df, _compute_log_likelihoods(features_df))
    return columns.select(*_COLUMN_KEY, "header", "field", "cell_count").join(
        predictions, _COLUMN_KEY
    )


def _extract_cell_features(text: Column) -> Column:
    """Return a null cell-count sentinel and the cell's pattern (`99/99/9999`), suffix and words."""
    pattern = F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), "[0-9]", "9")
    suffix = F.concat(F.lit("..."), F.substring(text, -3, 3))
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    return F.concat(F.array(F.lit(None), pattern, suffix), words)


def _hash_feature(feature: Column) -> Column:
    return F.when(feature.isNull(), _CELL_COUNT_FEATURE).otherwise(
        F.pmod(F.hash(feature), F.lit(_NUM_HASH_FEATURES))
    )


def _assign_fold(columns: DataFrame) -> Column:
    """Assign folds by file name hash, forcing two labelled files into different folds."""
    source_file = F.col("source_file")
    first_file, last_file = (
        columns.filter("used").agg(F.min(source_file), F.max(source_file)).first()
    )
    if first_file == last_file:
        return source_file.eqNullSafe(first_file).cast("int")
    return first_matching_label(
        [(0, source_file == first_file), (1, source_file == last_file)],
        F.pmod(F.hash(source_file), F.lit(_NUM_FOLDS)),
    )


def _compute_log_likelihoods(features_df: DataFrame) -> DataFrame:
    """Compute the out-of-fold per-cell log-likelihood for each fold, feature and field.

    The result is null for a field with no examples in the other folds.
    """
    counts = features_df.groupBy(F.col("fold").alias("seen_in"), "clue", "label").sum(
        "count"
    )
    out_of_fold_count = F.when(F.col("seen_in") != F.col("fold"), F.col("sum(count)"))
    is_cell_count = F.col("clue") == _CELL_COUNT_FEATURE

    def log_likelihood(field: str) -> Column:
        total_cells = F.max(F.when(is_cell_count, F.col(field))).over(
            Window.partitionBy("fold")
        )
        return F.log(
            F.coalesce(field, F.lit(0)) / total_cells + _UNSEEN_FEATURE_PROBABILITY
        ).alias(field)

    return (
        counts.withColumn("fold", F.explode(F.lit(list(range(_NUM_FOLDS)))))
        .groupBy("fold", "clue")
        .agg(
            *(
                F.sum(F.when(F.col("label") == f, out_of_fold_count)).alias(f)
                for f in ROSTER_FIELDS
            )
        )
        .select("fold", "clue", *map(log_likelihood, ROSTER_FIELDS))
    )


def _predict_fields(features_df: DataFrame, log_likelihoods: DataFrame) -> DataFrame:
    """Predict each column's field, with the softmax of mean cell log-likelihoods as confidence."""
    frequency = F.col("count") / F.col("cell_count")
    scores = F.array(*(F.sum(F.col(field) * frequency) for field in ROSTER_FIELDS))
    max_score = F.array_max("scores")
    best_position = F.array_position("scores", max_score).cast("int")
    softmax_denominator = F.aggregate(
        F.array_compact("scores"),
        F.lit(0.0),
        lambda acc, score: acc + F.exp(score - max_score),
    )
    return (
        features_df.join(F.broadcast(log_likelihoods), ["fold", "clue"])
        .groupBy(*_COLUMN_KEY)
        .agg(scores.alias("scores"))
        .select(
            *_COLUMN_KEY,
            F.get(F.lit(list(ROSTER_FIELDS)), best_position - 1).alias("suggested"),
            F.try_divide(F.lit(1.0), softmax_denominator).alias("confidence"),
        )
    )
