"""Table-driven tests for the column expressions."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from rosterflow.functions import dates, numbers, people, periods, text
from rosterflow.plans.staging import staged_branch
from rosterflow.profile import DATE_FORMATS, DEFAULT_PROFILE, Profile, TrustedFiles


def assert_function_outputs(spark, function, cases):
    input_df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("input"))
    assert dict(input_df.select("input", function(F.col("input"))).collect()) == cases


def test_strip_trims_unicode_whitespace(spark):
    assert_function_outputs(
        spark, text.strip, {"\t a b\xa0\n": "a b", "　": "", "​a": "​a", None: None}
    )


def test_fold_name_normalizes_case_accents_and_whitespace(spark):
    cases = {" José\xa0 Peña": "JOSE PENA", "JOSÉ\tGÜEL": "JOSE GUEL", "Çà": "ÇÀ"}
    assert_function_outputs(spark, text.fold_name, cases)


def test_parses_salaries(spark):
    def parse_salary(salary):
        cleaned = numbers.clean_currency(salary, DEFAULT_PROFILE.currency_symbols)
        return F.when(numbers.is_amount(cleaned), numbers.to_amount(cleaned))

    valid_cases = {
        "$20,000.00": 20000,
        "1.005": Decimal("1.01"),
        "1.234,56": Decimal("1.23"),
    }
    zero_cases = dict.fromkeys([None, " $ ", "9" * 20, "9" * 60], 0)
    invalid_cases = dict.fromkeys(
        ["RD$15,000", "-5", ".5", "5.", "1e3", "Sueldo Nominal"]
    )
    long_cases = {"0" * 50 + "7": 7, "1." + "4" * 60: Decimal("1.44")}
    assert_function_outputs(
        spark, parse_salary, valid_cases | zero_cases | invalid_cases | long_cases
    )


def test_parses_counts(spark):
    cases = {"2.7": 2, " -2.7": -2, "1e2": 100, "+.9": 0, str(2**63 - 1): 2**63 - 1}
    cases |= {"0.99999999999999999999": 0, "2." + "9" * 30: 2, str(-(2**63)): -(2**63)}
    invalid_cases = dict.fromkeys(
        ["x", "1d", "", "NaN", "0x10", str(2**63), "1e400"], 0
    )
    assert_function_outputs(spark, numbers.to_count, cases | invalid_cases)


def test_parses_branch_codes(spark):
    invalid_cases = dict.fromkeys(["7.0", "SEDE", "", "\xa07", "\x007", "9" * 20, "٧"])
    assert_function_outputs(
        spark,
        numbers.branch_code,
        {"007": 7, "\v+7\n": 7, str(2**32): 2**32} | invalid_cases,
    )
    assert_function_outputs(
        spark,
        staged_branch,
        {" 7\xa0": "7", "nan": "0", "": "0", None: "0", "null": "null"},
    )


def test_parses_excel_serial_dates(spark):
    cases = {
        "0": date(1899, 12, 31),
        "0.5": date(1900, 1, 1),
        "59": date(1900, 2, 28),
        "60": date(1900, 2, 28),
        "61": date(1900, 3, 1),
        "2020": date(1905, 7, 12),
        "45000.75": date(2023, 3, 15),
        "2958465": date(9999, 12, 31),
    }
    invalid_cases = dict.fromkeys(["-1", "2958466", "20200115", "1e99", "1d"])
    assert_function_outputs(
        spark, lambda cell: dates.parse_date(cell, DATE_FORMATS), cases | invalid_cases
    )


def test_parses_date_strings(spark):
    cases = {
        " 2020-1-15\xa0": date(2020, 1, 15),
        "15-01-2020": date(2020, 1, 15),
        "3/4/2020": date(2020, 4, 3),
        "12/25/2020": date(2020, 12, 25),
        "29/2/2020": date(2020, 2, 29),
    }
    invalid_inputs = [
        "29/2/2021",
        "31/02/2020",
        "15/01/20",
        "2020-01-15 00:00:00",
        "0000-01-01",
        None,
    ]
    assert_function_outputs(
        spark,
        lambda cell: dates.parse_date(cell, DATE_FORMATS),
        cases | dict.fromkeys(invalid_inputs),
    )


def test_whole_years_counts_anniversaries(spark):
    cases = {
        date(2021, 2, 28): 0,
        date(2021, 3, 1): 1,
        date(2024, 2, 29): 4,
        date(2020, 1, 1): -1,
    }
    assert_function_outputs(
        spark,
        lambda end_date: dates.whole_years(F.lit(date(2020, 2, 29)), end_date),
        cases,
    )


def test_parses_periods_from_file_names(spark):
    cases = {
        "febrero-2026": date(2026, 2, 28),
        "ENERO-2024": date(2025, 1, 31),
        "ABRIL-MARZO-2026": date(2026, 3, 31),
        "SETIEMBRE-2025": date(2025, 12, 31),
    }
    assert_function_outputs(spark, periods.file_period, cases)
    assert_function_outputs(
        spark, periods.period_is_guessed, dict(zip(cases, [False, True, True, True]))
    )
    assert_function_outputs(
        spark, periods.period_label, {date(2025, 1, 31): "Pago nomina Enero 2025"}
    )


def test_profile_supports_custom_years(spark):
    custom_profile = Profile.from_json(
        '{"years": [2028], "gender_files": {"months": ["Mayo"]}}'
    )
    assert custom_profile.gender_files == TrustedFiles(["Mayo"])
    assert_function_outputs(
        spark,
        lambda name: periods.file_period(name, custom_profile),
        {"FEBRERO-2028": date(2028, 2, 29)},
    )
    fixed_year_profile = replace(custom_profile, years=(), default_year=2030)
    assert_function_outputs(
        spark,
        lambda name: periods.file_period(name, fixed_year_profile),
        {"MAYO-2028": date(2030, 5, 31)},
    )
    assert_function_outputs(
        spark, lambda name: periods.is_trusted(name, TrustedFiles(())), {"MAYO": False}
    )


def test_normalizes_gender_codes(spark):
    unknown_cases = dict.fromkeys(["m", "Mujer", " F ", "", None], "N")
    assert_function_outputs(
        spark,
        people.gender_code,
        {"masc.": "M", "M": "M", "Femenino": "F", "F": "F"} | unknown_cases,
    )
