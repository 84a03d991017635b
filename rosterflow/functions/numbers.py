"""Parse amounts, counts and codes from text. None of these functions raises on invalid input."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rosterflow.functions.text import matches, strip

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def to_money(amount: Column) -> Column:
    """Cast to `MONEY`, rounding half up to two decimals; null if non-numeric or on overflow."""
    return amount.try_cast(MONEY)


def total(amount: Column) -> Column:
    """Aggregate the amounts into an exact sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def clean_currency(text: Column, symbols: Iterable[str]) -> Column:
    """Remove currency symbols, digit separators and outer whitespace. Null becomes empty."""
    cleaned = F.coalesce(text, F.lit(""))
    for symbol in symbols:
        cleaned = F.replace(cleaned, F.lit(symbol))
    return strip(cleaned)


def is_amount(cleaned: Column) -> Column:
    """Check whether cleaned text is empty or plain digits, with or without decimals."""
    return matches(cleaned, r"(?:[0-9]+(?:\.[0-9]+)?)?")


def to_amount(cleaned: Column) -> Column:
    """Parse text validated by `is_amount`, returning 0 if it is empty or overflows."""
    return F.coalesce(F.when(cleaned != "", to_money(cleaned)), to_money(F.lit(0)))


def to_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a double; null if invalid.

    A plain cast would also accept `1d`, `NaN` and hexadecimal notation.
    """
    is_decimal = matches(
        text, r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    )
    return F.when(is_decimal, text.try_cast("double"))


def to_count(text: Column) -> Column:
    """Parse a number and truncate it toward zero; 0 if it is non-numeric or overflows 64 bits."""
    stripped = strip(text)
    integer_part = F.substring_index(stripped, ".", 1).try_cast("bigint")
    scientific_value = stripped.try_cast("decimal(38,19)").try_cast("bigint")
    count = F.when(matches(stripped, r"[+-]?[0-9]+(?:\.[0-9]*)?"), integer_part).when(
        F.abs(to_number(stripped)) >= 1, scientific_value
    )
    return F.coalesce(count, F.lit(0))


def branch_code(text: Column) -> Column:
    """Parse an integer code; null if invalid. For example, `007` gives 7 but `7.0` gives null."""
    return F.when(matches(text, r"\s*[+-]?[0-9]+\s*"), text.try_cast("bigint"))
