"""Match spelling variants of a person's name and detect names shared by several people."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.people import full_name, gender_code
from rosterflow.functions.text import fold_name
from rosterflow.operators.edit_distance import edit_distance_join
from rosterflow.operators.graphs import connected_components
from rosterflow.operators.joins import lookup_join
from rosterflow.plans.staging import deduplicate_lines
from rosterflow.sources.scratch import materialize


def find_identity_conflicts(staging: DataFrame) -> DataFrame:
    """Return names with conflicting genders, hire dates or given name/surname splits."""
    gender = F.col("gender")
    hire_date = F.col("fecha_contratacion")
    name_attributes = staging.select(
        full_name(),
        F.length("nombres").alias("split"),
        gender_code(F.col("genero")).alias("gender"),
        hire_date,
    ).distinct()
    return (
        name_attributes.groupBy("name")
        .agg(
            (F.bool_or(gender == "M") & F.bool_or(gender == "F")).alias(
                "gender_conflict"
            ),
            F.count_distinct(hire_date).alias("hire_dates"),
            F.min(hire_date).alias("earliest_hire"),
            F.max(hire_date).alias("latest_hire"),
            F.count_distinct("split").alias("name_splits"),
        )
        .filter(
            F.col("gender_conflict")
            | (F.col("hire_dates") > 1)
            | (F.col("name_splits") > 1)
        )
    )


def find_name_variants(staging: DataFrame) -> DataFrame:
    """Return names that differ from another name only in case, accents or spacing.

    The `preferred` spelling is the variant that appears on the most lines.
    """
    name_counts = (
        deduplicate_lines(staging, full_name())
        .groupBy("name")
        .agg(F.count("*").alias("line_count"))
        .withColumn("folded", fold_name(F.col("name")))
    )
    name_counts = materialize(name_counts, "spellings")
    preferred = F.min_by("name", F.struct(-F.col("line_count"), "name"))
    variant_groups = (
        name_counts.groupBy("folded")
        .agg(F.count("*").alias("variants"), preferred.alias("preferred"))
        .filter(F.col("variants") > 1)
    )
    return lookup_join(name_counts, variant_groups, ["folded"], "inner").select(
        "name", "folded", "line_count", "variants", "preferred"
    )


def match_new_names(
    staging: DataFrame, employees: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each new name to the closest stored employee who is missing from staging.

    `candidates` counts the missing employees within `max_distance` edits; names with no candidates
    are excluded. Ties are broken by the lowest ID.
    """
    all_names = staging.select(full_name()).unionByName(
        employees.select("name", "id"), allowMissingColumns=True
    )
    is_staged = F.col("staged")
    is_stored = F.col("employees") > 0
    unmatched = (
        all_names.groupBy(F.col("name").alias("text"))
        .agg(
            F.bool_or(F.col("id").isNull()).alias("staged"),
            F.count("id").alias("employees"),
            F.min("id").alias("stored_id"),
        )
        .filter(is_staged != is_stored)
    )
    unmatched = materialize(unmatched, "unmatched")
    stored_only = unmatched.filter(is_stored)
    pairs = materialize(
        edit_distance_join(unmatched.filter(is_staged), stored_only, max_distance),
        "pairs",
    )
    pairs = lookup_join(
        pairs, stored_only.withColumnRenamed("text", "right_text"), ["right_text"]
    )
    candidate = F.struct(
        "distance", "stored_id", F.col("right_text").alias("stored_name")
    )
    return (
        pairs.groupBy(F.col("left_text").alias("name"))
        .agg(F.min(candidate).alias("best"), F.sum("employees").alias("candidates"))
        .select(
            "name", "best.stored_id", "best.stored_name", "best.distance", "candidates"
        )
    )


def build_identity_clusters(staging: DataFrame) -> DataFrame:
    """Return each name with the `cluster_name` and `cluster_size` of its connected component.

    Two names are linked if they are one edit apart and appear with the same branch and hire date.
    Each cluster is labelled with its lexicographically smallest name.
    """
    blocking_keys = ["sucursal", "fecha_contratacion"]
    name_records = materialize(
        staging.select(full_name().alias("text"), *blocking_keys).distinct(), "names"
    )
    candidates = name_records.dropna()
    edges = edit_distance_join(candidates, candidates, 1, within=blocking_keys).select(
        "left_text", "right_text"
    )
    members = connected_components(edges.toDF("a", "b").filter("a < b")).toDF(
        "name", "cluster_name"
    )
    cluster_sizes = members.groupBy("cluster_name").count()
    return (
        name_records.select(F.col("text").alias("name"))
        .distinct()
        .join(lookup_join(members, cluster_sizes, ["cluster_name"]), "name", "left")
        .select(
            "name",
            F.coalesce("cluster_name", "name").alias("cluster_name"),
            F.coalesce("count", F.lit(1)).alias("cluster_size"),
        )
    )
