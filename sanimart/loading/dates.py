"""The date dimension. Keys are day offsets, so facts can compute them without a join."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    datediff,
    dayofyear,
    element_at,
    explode,
    lit,
    make_date,
    month,
    quarter,
    year,
)

from sanimart.model import ADMISSIONS, INVESTMENTS, SNAPSHOTS, TABLES, Table
from sanimart.operators.reshaping import union_all
from sanimart.sources.snowflake import CALENDAR
from sanimart.sources.store import Load
from sanimart.sources.warehouse import open_tables, open_warehouse

# Calendar metadata stored in the warehouse: the date with key 1, and the first and last dates.
ORIGIN, SPAN = "calendar_origin", "calendar_span"

# Portuguese month names, hardcoded so that the calendar does not depend on the locale.
MONTH_NAMES = [
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
]

# Maps each fact table's date columns to their calendar key columns.
DATE_KEYS = {
    ADMISSIONS.name: {
        "dt_internacao": "id_tempo_internacao",
        "dt_alta": "id_tempo_alta",
    },
    SNAPSHOTS.name: {"dt_referencia": "id_tempo"},
    INVESTMENTS.name: {"dt_referencia": "id_tempo"},
}


def build_calendar(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publishes the date dimension, with one row per day from the earliest to the latest fact date.

    An existing calendar in the target is extended. Keys start at 1 unless stored facts already
    reference them, in which case existing keys are preserved and earlier dates get 0 and below.
    """
    tables = open_tables(spark, source)
    date_range = get_date_range(
        (TABLES[name], tables.declared(TABLES[name])) for name in DATE_KEYS
    )
    warehouse = open_warehouse(spark, target)
    with warehouse.load() as load:
        extend_calendar(load, date_range)
    return warehouse.read(CALENDAR)


def get_date_range(facts: Iterable[tuple[Table, DataFrame]]) -> list[date]:
    """Returns the earliest and latest dates across the facts, or an empty list if there are none."""
    dates = union_all(
        df.select(explode(array(*DATE_KEYS[table.name])).alias("day"))
        for table, df in facts
    )
    return [day for day in dates.agg(F.min("day"), F.max("day")).first() if day]


def extend_calendar(load: Load, dates: list[date]) -> None:
    """Extends the stored calendar to cover `dates`, preserving keys that facts may reference."""
    all_dates = sorted(
        [*(load.progress(SPAN) or []), *(day.isoformat() for day in dates)]
    )
    span = all_dates[:1] + all_dates[-1:]
    if span == load.progress(SPAN):
        return
    load.record(SPAN, span)
    is_referenced = any(
        set(keys.values()) <= set(load.read(name).columns)
        for name, keys in DATE_KEYS.items()
        if load.has(name)
    )
    origin = load.progress(ORIGIN) if is_referenced else None
    load.record(ORIGIN, origin or min(span, default=None))
    load.replace(
        CALENDAR,
        _generate_calendar_rows(load, [date.fromisoformat(day) for day in span]),
    )


def with_calendar_keys(load: Load, table: Table, df: DataFrame) -> DataFrame:
    """Adds a calendar key for each date column of a fact table."""
    return df.withColumns(
        {
            key: _calendar_key(load, date_col)
            for date_col, key in DATE_KEYS[table.name].items()
        }
    )


def _calendar_key(load: Load, date_col: Column | str) -> Column:
    return (datediff(date_col, lit(load.progress(ORIGIN)).cast("date")) + 1).cast(
        "bigint"
    )


def _generate_calendar_rows(load: Load, span: list[date]) -> DataFrame:
    num_days = (span[1] - span[0]).days + 1 if span else 0
    day = date_add(lit(min(span, default=None)), col("id").cast("int"))
    days_in_year = dayofyear(make_date(year(day), lit(12), lit(31)))
    return load.store.spark.range(num_days, numPartitions=1).select(
        _calendar_key(load, day).alias("id_tempo"),
        day.alias("dt_referencia"),
        year(day).cast("smallint").alias("nu_ano"),
        month(day).cast("smallint").alias("nu_mes"),
        quarter(day).cast("smallint").alias("nu_trimestre"),
        ceil(month(day) / 6).cast("smallint").alias("nu_semestre"),
        element_at(lit(MONTH_NAMES), month(day)).alias("ds_mes"),
        (days_in_year == 366).alias("fl_ano_bissexto"),
    )
