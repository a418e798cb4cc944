"""Normalization of codes and names. Trimming removes only spaces, not other whitespace."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    nullif,
    split,
    substring,
    trim,
    upper,
    when,
)


def full_match(text: Column, pattern: str) -> Column:
    """Check that the entire text matches the pattern. Avoids `$`, which allows a final newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_code(text: Column | str) -> Column:
    return upper(trim(text))


def category_code(diagnosis: Column | str) -> Column:
    """Extract the three-character disease category from a code such as `a09`, `A091` or `A09.1`."""
    return substring(normalize_code(diagnosis), 1, 3)


def upper_initial(text: Column | str) -> Column:
    """Return the uppercased first letter, so that `m` and `Masculino` match; null if blank."""
    return upper(substring(trim_to_null(text), 1, 1))


def is_valid_authorisation(aih: Column | str) -> Column:
    """Check for a valid authorisation number: 13 digits, excluding the all-zero placeholder."""
    return full_match(trim(aih), "(?!0{13})[0-9]{13}")


def parse_authorisation_number(aih: Column | str) -> Column:
    """Parse an authorisation number as bigint; null if invalid."""
    return when(is_valid_authorisation(aih), trim(aih)).cast("bigint")


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none is true."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, or null if none is true."""
    labels = concat_ws(
        ";", *(when(condition, label) for label, condition in conditions.items())
    )
    return split(nullif(labels, lit("")), ";")
