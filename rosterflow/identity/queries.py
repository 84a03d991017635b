"""Identity resolution queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.identity import names, namesakes, titles
from rosterflow.plans import careers
from rosterflow.plans.dimensions import enrich_lines
from rosterflow.plans.inputs import read_staging
from rosterflow.sources.scratch import materialize
from rosterflow.sources.tables import read_table


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find names with conflicting genders or hire dates, which suggest namesakes or typos."""
    return names.find_identity_conflicts(read_staging(spark, folder))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find the preferred spelling of names that differ only in case, accents or spacing."""
    return names.find_name_variants(read_staging(spark, folder))


def match_new_names(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match each new name to a stored employee who is missing from staging."""
    employees = read_table(spark, folder, "stored_employees")
    return names.match_new_names(read_staging(spark, folder), employees)


def person_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the spellings of each person's name by transitively linking typos."""
    return names.build_identity_clusters(read_staging(spark, folder))


def split_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each staging line to one of the people who share its name."""
    return namesakes.split_namesakes(read_staging(spark, folder))


def namesake_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each career associated with a shared name."""
    return namesakes.summarize_namesake_careers(read_staging(spark, folder))


def standardize_job_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Map every spelling of a job title or category to its standard form."""
    return titles.build_title_catalogue(read_staging(spark, folder))


def standardized_position_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build position history from standardized titles, so spelling changes add no intervals."""
    return _build_standardized_history(spark, folder, "staging_lines")


def standardize_retyped_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the title catalogue for the staging table with free-text titles."""
    return titles.build_title_catalogue(read_table(spark, folder, "retyped_lines"))


def retyped_position_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build position history from free-text titles, resolving typos and abbreviations."""
    return _build_standardized_history(spark, folder, "retyped_lines")


def _build_standardized_history(
    spark: SparkSession, folder: str, table: str
) -> DataFrame:
    staging = read_table(spark, folder, table)
    catalogue = materialize(titles.build_title_catalogue(staging), "catalogue")
    standardized = titles.apply_catalogue(staging, catalogue)
    lines = enrich_lines(standardized, read_table(spark, folder, "branches"))
    return careers.position_history(lines).select(*careers.HISTORY_COLUMNS)
