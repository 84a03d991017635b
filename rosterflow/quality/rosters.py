"""Data quality checks on sheets and roster lines before staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.dates import detect_date_format, parse_date, text_to_date
from rosterflow.functions.numbers import MONEY_TOTAL, is_amount, to_amount, total
from rosterflow.functions.periods import file_period, is_trusted, period_is_guessed
from rosterflow.functions.text import first_matching_label, strip
from rosterflow.operators.joins import lookup_join
from rosterflow.plans.headers import header_columns, header_rows
from rosterflow.plans.screening import validate_roster
from rosterflow.profile import DEFAULT_PROFILE, ROSTER_FIELDS, Profile
from rosterflow.sources.scratch import materialize
from rosterflow.sources.tables import LINEAGE_COLUMNS

# Format of a spreadsheet date cell exported as text.
DATETIME_FORMATS = {"iso_time": "yyyy-M-d H:m:s"}


def header_drift(
    sheet_rows: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per period and field, count the files containing it, files duplicating it and header variants."""
    period = file_period(F.col("source_file"), profile).alias("period")
    expected = (
        sheet_rows.select("source_file")
        .distinct()
        .groupBy(period)
        .agg(F.count("*").alias("files"))
        .withColumn("field", F.explode(F.lit(list(ROSTER_FIELDS))))
    )
    actual = (
        header_columns(header_rows(sheet_rows, profile))
        .groupBy(period, "field")
        .agg(
            F.count_if("used").alias("files_with_field"),
            F.count_distinct(F.when(~F.col("used"), F.col("source_file"))).alias(
                "files_doubled"
            ),
            F.count_distinct("header").alias("spellings"),
        )
    )
    return expected.join(actual, ["period", "field"], "left").fillna(0)


def file_periods(roster: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Derive each file's period, whether it was `guessed`, and its trusted-source flags from its name."""
    file_name = F.col("source_file")
    file_counts = roster.groupBy(file_name).count()
    return file_counts.select(
        file_name,
        file_period(file_name, profile).alias("period"),
        period_is_guessed(file_name, profile).alias("guessed"),
        is_trusted(file_name, profile.gender_files).alias("gender_source"),
        is_trusted(file_name, profile.hire_date_files).alias("hire_date_source"),
        F.col("count").alias("row_count"),
    )


def check_control_totals(
    roster: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Reconcile each file's last `TOTAL` row with the sum of the lines that pass validation."""
    cleaned_salary = F.col("cleaned")
    total_row = F.when(F.upper(strip(F.col("nombres"))) == "TOTAL", F.col("source_row"))
    parsed_amount = F.when(
        (cleaned_salary != "") & is_amount(cleaned_salary), to_amount(cleaned_salary)
    )
    difference = F.col("kept_total") - F.col("printed_total")
    status = first_matching_label(
        [("no_total", difference.isNull()), ("balanced", difference == 0)], "differs"
    )
    return (
        validate_roster(roster, profile)
        .groupBy("source_file")
        .agg(
            F.max_by(parsed_amount, total_row).alias("printed_total"),
            F.count("amount").alias("kept_lines"),
            total(F.col("amount")).alias("kept_total"),
        )
        .withColumns({"difference": difference.cast(MONEY_TOTAL), "status": status})
    )


def profile_hire_date_parsing(
    roster: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Report how each distinct hire date string is parsed, with and without timestamp formats."""
    text = F.col("raw_text")
    formats = profile.date_forms
    return (
        roster.select(F.col("fecha_contratacion").alias("raw_text"))
        .dropna()
        .groupBy(text)
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "hire_date": parse_date(text, formats),
                "reading": detect_date_format(text, formats),
                "lenient_date": parse_date(text, {**formats, **DATETIME_FORMATS}),
            }
        )
    )


def detect_date_order(
    roster: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Infer whether each file's slash-separated hire dates are day-first or month-first.

    In a month-first file, `suspect_rows` counts the dates parsed with day and month swapped.
    """
    text = F.col("fecha_contratacion")
    detected_format = F.col("reading")
    formats = {name: profile.date_forms[name] for name in ("day_slash", "month_slash")}
    day = F.dayofmonth("read_as")
    month = F.month("read_as")
    parsed_day_first = detected_format == "day_slash"
    count_diff = F.col("month_first") - F.col("day_first")
    likely_order = first_matching_label(
        [("month_first", count_diff > 0), ("day_first", count_diff < 0)], "unknown"
    )
    return (
        roster.filter(text.contains("/"))
        .withColumns(
            {
                "reading": detect_date_format(text, formats),
                "read_as": parse_date(text, formats),
            }
        )
        .groupBy("source_file")
        .agg(
            F.count("read_as").alias("dates"),
            F.count_if(detected_format == "month_slash").alias("month_first"),
            F.count_if(parsed_day_first & (day > 12)).alias("day_first"),
            F.count_if(parsed_day_first & (day <= 12) & (day != month)).alias(
                "ambiguous"
            ),
        )
        .filter(F.col("dates") > 0)
        .drop("dates")
        .withColumn("likely_order", likely_order)
        .withColumn(
            "suspect_rows", F.when(count_diff > 0, F.col("ambiguous")).otherwise(0)
        )
    )


def swapped_hire_dates(
    roster: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the `suspect_rows` of `detect_date_order` with parsed (`read_as`) and corrected (`meant`) dates."""
    text = strip(F.col("fecha_contratacion"))
    parsed, corrected = (
        text_to_date(text, profile.date_forms[name])
        for name in ("day_slash", "month_slash")
    )
    ambiguous_dates = (
        roster.filter(F.col("fecha_contratacion").contains("/"))
        .select(
            *LINEAGE_COLUMNS,
            "nombres",
            "apellidos",
            parsed.alias("read_as"),
            corrected.alias("meant")
        )
        .filter(F.col("read_as") != F.col("meant"))
    )
    month_first_files = (
        detect_date_order(roster, profile)
        .filter(F.col("suspect_rows") > 0)
        .select("source_file")
    )
    return lookup_join(
        ambiguous_dates,
        materialize(month_first_files, "files"),
        ["source_file"],
        "left_semi",
    )
