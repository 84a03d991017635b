"""Date parsing for spreadsheet serials and text, and calendar arithmetic."""

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.numbers import to_number
from rosterflow.functions.text import first_matching_label, matches, strip

# Spreadsheets count 1 January 1900 as day 1 and incorrectly treat 1900 as a leap year.
_SERIAL_DAY_ONE = date(1900, 1, 1)
_LAST_SERIAL_BEFORE_LEAP_BUG = 59
_FIRST_SERIAL_PAST_9999 = 2_958_466

_SECONDS_PER_DAY = 86_400

# Regex for each field of a datetime pattern.
_FIELD_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}"} | dict.fromkeys("MdHms", "[0-9]{1,2}")


def serial_to_date(serial: Column) -> Column:
    """Convert a serial in the 1900 date system to a date; null if negative or past year 9999."""
    days = serial - F.when(serial > _LAST_SERIAL_BEFORE_LEAP_BUG, 2).otherwise(1)
    in_range = (serial >= 0) & (serial < _FIRST_SERIAL_PAST_9999)
    base_date = F.lit(_SERIAL_DAY_ONE.isoformat()).cast("date")
    return F.when(in_range, F.date_add(base_date, days.try_cast("int")))


def text_to_date(text: Column, fmt: str) -> Column:
    """Parse a date using a format made of `yyyy`, `M`, `d`, `H`, `m`, `s` and separators.

    A regex check runs first, because the parser throws a costly exception on every failure.
    """
    pattern = re.sub(
        "[A-Za-z]+", lambda match: _FIELD_PATTERNS[match[0]], re.escape(fmt)
    )
    return F.when(matches(text, pattern), F.try_to_date(text, fmt))


def _parse_by_format(text: Column, formats: Mapping[str, str]) -> dict[str, Column]:
    stripped = strip(text)
    parsed_dates = {name: text_to_date(stripped, fmt) for name, fmt in formats.items()}
    return {"serial": serial_to_date(to_number(stripped)), **parsed_dates}


def parse_date(text: Column, formats: Mapping[str, str]) -> Column:
    """Parse numbers as serials, and other text with the first format that yields a valid date."""
    return F.coalesce(*_parse_by_format(text, formats).values())


def detect_date_format(text: Column, formats: Mapping[str, str]) -> Column:
    """Return the format that `parse_date` uses: `serial`, a format name, or `invalid`."""
    parsed_dates = _parse_by_format(text, formats)
    return first_matching_label(
        ((name, parsed.isNotNull()) for name, parsed in parsed_dates.items()), "invalid"
    )


def previous_day(date_col: Column) -> Column:
    """Return the previous day, or null for null input."""
    return F.date_sub(date_col, 1)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_number(date_col: Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_end(month_index: Column) -> Column:
    """Return the last day of the month for a `month_number` index."""
    return F.last_day(
        F.add_months(F.lit("2000-01-01").cast("date"), month_index - (2000 * 12 + 1))
    )


def whole_years(start_date: Column, end_date: Column) -> Column:
    """Return the completed years between two dates; negative if `end_date` is earlier."""

    def month_day_key(date_col: Column) -> Column:
        return F.month(date_col) * 100 + F.dayofmonth(date_col)

    before_anniversary = month_day_key(end_date) < month_day_key(start_date)
    return F.year(end_date) - F.year(start_date) - before_anniversary.cast("int")
