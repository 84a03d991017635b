"""The staging table: typed and backfilled pay lines for all months, including duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.numbers import to_amount, to_count
from rosterflow.functions.people import full_name
from rosterflow.functions.periods import file_period
from rosterflow.functions.text import nullify
from rosterflow.operators.snapshots import get_latest_rows
from rosterflow.plans.backfill import backfill
from rosterflow.profile import DEFAULT_PROFILE, ROSTER_FIELDS, Profile
from rosterflow.sources.tables import LINEAGE_COLUMNS, get_arrival_columns

STAGING_COLUMNS = (*LINEAGE_COLUMNS, *ROSTER_FIELDS[:-1], "fecha", "fecha_contratacion")

UNKNOWN_BRANCH = "0"

# Branch, division, department and job title as they appear in the source.
RAW_POST_COLUMNS = ("sucursal", "direccion", "departamento", "posicion")

# Sort order for an employee's lines; later lines supersede earlier ones.
LINE_ORDER = ("fecha", *LINEAGE_COLUMNS)


def staged_branch(text: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Return the trimmed branch value, or `UNKNOWN_BRANCH` if it is missing."""
    return F.coalesce(
        nullify(text, profile.missing_branch_words), F.lit(UNKNOWN_BRANCH)
    )


def stage(
    valid_lines: DataFrame, master: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Cast the output of `kept_lines`, add the pay period and backfill from the master data."""
    typed_columns = {
        "cantidad": to_count(F.col("cantidad")),
        "sucursal": staged_branch(F.col("sucursal"), profile),
        "sueldo_nominal": to_amount(F.col("sueldo_nominal")),
        "fecha": file_period(F.col("source_file"), profile),
    }
    backfilled = backfill(valid_lines.withColumns(typed_columns), master, profile)
    return backfilled.select(*STAGING_COLUMNS, *get_arrival_columns(valid_lines))


def deduplicate_lines(staging: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the lineage columns and `columns`, dropping duplicates left by retried writes.

    Duplicates match on every column, so a hash-based distinct is enough and no sort is needed.
    """
    return staging.select(*LINEAGE_COLUMNS, *columns).distinct()


def counted_lines(staging: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the latest line per `name` and `fecha`, ordered by the lineage columns."""
    return get_latest_rows(
        staging.withColumn("name", full_name()),
        ["name", "fecha"],
        LINEAGE_COLUMNS,
        columns,
    )
