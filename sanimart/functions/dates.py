"""Date arithmetic that is independent of the session time zone and locale."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    explode,
    lit,
    month,
    sequence,
    to_date,
    transform,
    trunc,
    year,
)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal; a plain `lit` would apply a time zone conversion."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def month_start(col: Column | str) -> Column:
    """Truncate a date or `timestamp_ntz` to the first day of its month."""
    return trunc(to_date(col), "month")


def week_start(col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(col, "week")


def month_index(col: Column | str) -> Column:
    """Return the months since January of year 0, so that differences count calendar months."""
    return year(col) * 12 + month(col) - 1


def year_month(col: Column | str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return date_format(to_date(col), "yyyy-MM")


def explode_months(start: Column, end: Column, step: int = 1) -> Column:
    """Generate a row for the first day of every `step`-th month, from `start`'s month to `end`."""
    offsets = sequence(lit(0), month_index(end) - month_index(start), lit(step))
    return explode(
        transform(offsets, lambda offset: add_months(month_start(start), offset))
    )


def explode_days(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from `start` to `end`, inclusive."""
    return explode(sequence(start, end))
