"""Column expressions for normalizing whitespace, case and accents."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property.
UNICODE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove outer whitespace, including the tabs and no-break spaces that `trim` leaves."""
    return F.btrim(text, F.lit(UNICODE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Strip the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"[{UNICODE_SPACE}]+", " "))


def has_text(text: Column) -> Column:
    """Check whether the text is neither null nor empty. Whitespace counts as text."""
    return text.isNotNull() & (text != "")


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def nullify(text: Column, null_values: Iterable[str]) -> Column:
    """Return the stripped text, or null if it exactly matches one of `null_values`."""
    stripped = strip(text)
    return F.when(~stripped.isin(*null_values), stripped)


def _replace_chars(text: Column, chars: str, replacements: str) -> Column:
    """Replace characters like `translate`, but several times faster for a few characters."""
    for char, replacement in zip(chars, replacements, strict=True):
        text = F.replace(text, F.lit(char), F.lit(replacement))
    return text


def normalize_header(text: Column) -> Column:
    """Lowercase the text and remove acute accents from vowels."""
    return _replace_chars(F.lower(text), "áéíóú", "aeiou")


def fold_name(text: Column) -> Column:
    """Normalize case, Spanish accents and whitespace so that name variants compare equal."""
    without_marks = F.regexp_replace(F.upper(text), "[\u0300-\u036f]", "")
    return normalize_whitespace(_replace_chars(without_marks, "ÁÉÍÓÚÜÑ", "AEIOUUN"))


def first_matching_label(
    cases: Iterable[tuple[object, Column]], otherwise: object = None
) -> Column:
    """Return the label of the first `(label, condition)` pair whose condition is true."""
    case_expr = None
    for label, condition in cases:
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)
