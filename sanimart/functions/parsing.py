"""Parsers for raw text fields in extracts. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, overlay, replace, trim, when

from sanimart.functions.text import full_match

# Number and date formats used by the data publishers.
INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_POINT_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
DECIMAL_COMMA_PATTERN = r"-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})++)(,[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
COMPACT_DATE_PATTERN = r"(?!0000)[0-9]{8}"
YEAR_PATTERN = r"(?!0000)[0-9]{4}"


def _null_unless_matches(raw: Column | str, pattern: str) -> Column:
    trimmed = trim(raw)
    return when(full_match(trimmed, pattern), trimmed)


def normalize_integer(raw: Column | str) -> Column:
    """Normalize text such as ` 007` so `try_cast` can only fail on overflow; null if malformed."""
    return _null_unless_matches(raw, INTEGER_PATTERN)


def normalize_decimal_point(raw: Column | str) -> Column:
    """Normalize text such as `1234.56` for `try_cast`; null if malformed."""
    return _null_unless_matches(raw, DECIMAL_POINT_PATTERN)


def normalize_decimal_comma(raw: Column | str) -> Column:
    """Normalize text such as `1.234,56` for `try_cast`; null if malformed."""
    without_thousands_sep = replace(
        _null_unless_matches(raw, DECIMAL_COMMA_PATTERN), lit("."), lit("")
    )
    return replace(without_thousands_sep, lit(","), lit("."))


def round_and_cast(numeric_text: Column, type_name: str) -> Column:
    """Cast text to a decimal or integer type, rounding half away from zero; null on overflow."""
    rounded = (
        numeric_text
        if type_name.startswith("decimal")
        else numeric_text.try_cast("decimal(18,0)")
    )
    return rounded.try_cast(type_name)


def parse_iso_date(raw: Column | str) -> Column:
    """Parse a yyyy-MM-dd date; null if invalid."""
    return _null_unless_matches(raw, ISO_DATE_PATTERN).try_cast("date")


def parse_compact_date(raw: Column | str) -> Column:
    """Parse a yyyyMMdd date; null if invalid."""
    digits = _null_unless_matches(raw, COMPACT_DATE_PATTERN)
    return overlay(overlay(digits, lit("-"), 7, 0), lit("-"), 5, 0).try_cast("date")


def period_start(raw: Column | str) -> Column:
    """Parse a yyyy-MM-dd date, or a bare year as 1 January of that year; null if invalid."""
    return _null_unless_matches(raw, f"{ISO_DATE_PATTERN}|{YEAR_PATTERN}").try_cast(
        "date"
    )
