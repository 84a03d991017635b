"""Pay period expressions. A workbook's file name is the only source of its pay month."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.dates import utc_date
from rosterflow.functions.text import first_matching_label
from rosterflow.profile import DEFAULT_PROFILE, Profile, TrustedFiles

GRACE_PERIOD_DAYS = 10


def _match_keywords(file_name: Column, keywords: list[str]) -> list[Column]:
    upper_name = F.upper(file_name)
    return [upper_name.contains(keyword.upper()) for keyword in keywords]


def file_period(file_name: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Extract the pay period from a file name as a month-end date.

    Uses the earliest calendar month if several match, and defaults to December if none do.
    """
    year_matches = _match_keywords(file_name, [str(year) for year in profile.years])
    month_matches = _match_keywords(file_name, list(profile.month_names))
    year = first_matching_label(zip(profile.years, year_matches), profile.default_year)
    month = first_matching_label(enumerate(month_matches, start=1), 12)
    return F.last_day(F.make_date(year, month, F.lit(1)))


def period_is_guessed(file_name: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Return true unless the file name contains exactly one month and exactly one known year."""

    def matches_exactly_one(keywords: list[str]) -> Column:
        return (
            sum(
                is_match.cast("int")
                for is_match in _match_keywords(file_name, keywords)
            )
            == 1
        )

    years = sorted({str(year) for year in (*profile.years, profile.default_year)})
    return ~(
        matches_exactly_one(list(profile.month_names)) & matches_exactly_one(years)
    )


def is_trusted(file_name: Column, trusted: TrustedFiles) -> Column:
    """Check whether the file name contains a trusted month and, if set, the trusted year."""
    in_month = reduce(
        operator.or_, _match_keywords(file_name, list(trusted.months)), F.lit(False)
    )
    return (
        in_month
        if trusted.year is None
        else file_name.contains(str(trusted.year)) & in_month
    )


def period_label(period: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """A label such as `Pago nomina Enero 2025`, whatever the locale."""
    month = F.get(F.lit(list(profile.month_names)), F.month(period) - 1)
    year = F.lpad(F.year(period).cast("string"), 4, "0")
    return F.concat_ws(" ", F.lit(profile.payroll_label), month, year)


def delay_days(received_at: Column, period: Column) -> Column:
    """Return the days from period end to file arrival. More than `GRACE_PERIOD_DAYS` is late."""
    return F.datediff(utc_date(received_at), period)
