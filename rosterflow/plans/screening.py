"""Validation that separates pay lines from repeated headers, totals, signatures and other invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.numbers import clean_currency, is_amount, to_amount
from rosterflow.functions.text import first_matching_label, has_text
from rosterflow.plans.headers import conform
from rosterflow.profile import DEFAULT_PROFILE, Profile

KEPT = "kept"


def _has_full_name() -> Column:
    return has_text(F.col("nombres")) & has_text(F.col("apellidos"))


def validate_roster(roster: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Add the `cleaned` salary string, a validation `verdict` and, for valid lines, the parsed `amount`.

    The verdict is `repeated_header`, `bad_salary`, `no_name` or `kept`.
    """
    cleaned_salary = F.col("cleaned")
    validation_status = first_matching_label(
        [
            (
                F.when(_has_full_name(), KEPT).otherwise("no_name"),
                is_amount(cleaned_salary),
            ),
            ("repeated_header", F.lower(cleaned_salary).isin(*profile.salary_headings)),
        ],
        "bad_salary",
    )
    return (
        roster.withColumn(
            "cleaned", clean_currency(F.col("sueldo_nominal"), profile.currency_symbols)
        )
        .withColumn("verdict", validation_status)
        .withColumn(
            "amount", F.when(F.col("verdict") == KEPT, to_amount(cleaned_salary))
        )
    )


def kept_lines(roster: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Return valid pay lines, still as strings, with the salary cleaned and a null count set to 1."""
    cleaned_salary = clean_currency(F.col("sueldo_nominal"), profile.currency_symbols)
    cleaned_columns = {
        "sueldo_nominal": cleaned_salary,
        "cantidad": F.coalesce("cantidad", F.lit("1")),
    }
    return roster.filter(_has_full_name() & is_amount(cleaned_salary)).withColumns(
        cleaned_columns
    )


def rejected_lines(roster: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Return the rows that fail validation, with their original values and their `verdict`."""
    rejected = validate_roster(roster, profile).filter(F.col("verdict") != KEPT)
    return rejected.select(*roster.columns, "verdict")


def extract_rosters(
    sheet_rows: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Conform sheets of any layout to the roster schema and return the valid pay lines."""
    return kept_lines(conform(sheet_rows, profile), profile)
