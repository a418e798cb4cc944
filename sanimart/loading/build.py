"""Builds the full 18-table warehouse from the nine stored source tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from sanimart import model
from sanimart.functions.demographics import normalize_sex
from sanimart.loading.code_lists import with_lookup_keys
from sanimart.loading.dates import get_date_range, extend_calendar, with_calendar_keys
from sanimart.loading.diseases import validate_disease_list, stage_disease_level
from sanimart.loading.facts import summarize_codes_and_dates
from sanimart.loading.geography import stage_geography
from sanimart.loading.patients import build_age_bands, with_age_band
from sanimart.loading.validation import (
    BROKEN_RULES,
    filter_valid_rows,
    validate_rows,
    quarantine_table_name,
    rejected,
)
from sanimart.operators.concurrency import run_concurrently
from sanimart.operators.reshaping import union_all
from sanimart.plans import rules
from sanimart.plans.measures import admission_year, sum_measures
from sanimart.sources import snowflake
from sanimart.sources.scratch import discarding_scratch, materialize
from sanimart.sources.store import Load
from sanimart.sources.tables import Tables
from sanimart.sources.warehouse import Warehouse, open_tables, open_warehouse

CREATED_AT = "created_at"

# Tables in each level reference only earlier levels, so they can be validated concurrently.
TABLES_BY_DEPENDENCY_LEVEL = (
    (model.MUNICIPALITIES, model.DISEASES, model.BANDS, model.OUTCOMES, model.PATIENTS),
    (model.FACILITIES, model.SNAPSHOTS, model.INVESTMENTS),
    (model.ADMISSIONS,),
)
DERIVED_TABLES = (
    snowflake.REGIONS,
    snowflake.STATES,
    snowflake.HEALTH_REGIONS,
    snowflake.CALENDAR,
    snowflake.AGE_BANDS,
    snowflake.PROCEDURES,
    snowflake.BED_TYPES,
)


class ValidatedSources(Tables):
    """The valid rows of each source table. Foreign keys must match these, so rejections cascade."""

    def __init__(self, sources: Tables):
        self.judged: dict[str, DataFrame] = {}
        for tables in TABLES_BY_DEPENDENCY_LEVEL:
            tasks = (
                partial(self._judge, sources.declared(table), table) for table in tables
            )
            for table, validated in zip(tables, run_concurrently(*tasks), strict=True):
                self.judged[table.name] = validated

    def _judge(self, df: DataFrame, table: model.Table) -> DataFrame:
        if table is model.DISEASES:
            return validate_disease_list(df)
        validated = validate_rows(df, table, rules.get_parent_keys(table, self))
        # For the two large tables, revalidating a few columns is cheaper than materializing all.
        return (
            validated
            if table in (model.PATIENTS, model.ADMISSIONS)
            else materialize(validated)
        )

    def read(self, name: str) -> DataFrame:
        return filter_valid_rows(self.judged[name])


def build_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validates the source tables, publishes all 18 tables atomically, and returns row counts.

    A row is rejected if it violates a declared rule, duplicates the natural key of a row with a
    lower id, or references a row that wasn't loaded. Rejected rows are written to
    `rejected_<table>` with their violations. The build overwrites the target.
    """
    warehouse = open_warehouse(spark, target)
    build(warehouse, open_tables(spark, source))
    return count_table_rows(warehouse)


@discarding_scratch()
def build(warehouse: Warehouse, sources: Tables) -> None:
    valid_sources = ValidatedSources(sources)
    with warehouse.load(afresh=True) as load:
        created_at = warehouse.progress(CREATED_AT) or load.started_at.isoformat()
        load.record(CREATED_AT, created_at)
        run_concurrently(
            partial(_stage_facts, load, valid_sources),
            partial(
                _stage_dimensions,
                load,
                valid_sources,
                datetime.fromisoformat(created_at),
            ),
        )
        for table in model.STORED_TABLES:
            if not load.has(quarantine_table_name(table)):
                load.replace(
                    quarantine_table_name(table),
                    rejected(valid_sources.judged[table.name]),
                )


def _stage_dimensions(load: Load, sound: Tables, created_at: datetime) -> None:
    stage_geography(load, sound.municipalities, created_at)
    for level in snowflake.DISEASE_TABLES:
        stage_disease_level(load, sound.diseases, level, created_at)
    for table in (model.BANDS, model.OUTCOMES, model.FACILITIES):
        load.replace(table.name, sound.declared(table))
    load.replace(snowflake.AGE_BANDS, build_age_bands(load.store.spark))
    patients = sound.patients.withColumn("ds_sexo", normalize_sex("ds_sexo"))
    load.replace(model.PATIENTS.name, with_age_band(patients))


def _stage_facts(load: Load, sound: ValidatedSources) -> None:
    codes_and_dates = summarize_codes_and_dates(sound.admissions)
    small_facts = [
        (table, sound.declared(table)) for table in (model.SNAPSHOTS, model.INVESTMENTS)
    ]
    extend_calendar(
        load, get_date_range([(model.ADMISSIONS, codes_and_dates), *small_facts])
    )
    for table, df in small_facts:
        load.replace(table.name, with_calendar_keys(load, table, df))
    _write_admissions(load, sound.judged[model.ADMISSIONS.name], codes_and_dates)


def _write_admissions(load: Load, validated: DataFrame, codes: DataFrame) -> None:
    """Writes valid admissions by year and rejected ones to a separate partition, in one pass."""
    table = model.ADMISSIONS
    keyed = with_calendar_keys(load, table, with_lookup_keys(load, validated, codes))
    year = when(col(BROKEN_RULES).isNull(), admission_year().cast("string"))
    partitions = load.write_folders(table.name, keyed, year.otherwise("rejected"))
    rejected_partitions = [path for path in partitions if path.endswith("rejected")]
    year_partitions = [path for path in partitions if path not in rejected_partitions]
    load.attach(table.name, year_partitions, filter_valid_rows(keyed).schema)
    load.attach(quarantine_table_name(table), rejected_partitions, validated.schema)


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Counts `rows_loaded` and `rows_rejected` for the 18 tables from the published files."""
    quarantined = {
        table.name: warehouse.read(quarantine_table_name(table))
        for table in model.STORED_TABLES
    }
    rejected_diseases = quarantined.pop(model.DISEASES.name)
    for level, name in snowflake.DISEASE_TABLES.items():
        quarantined[name] = rejected_diseases.filter(col("tp_nivel") == level)
    table_names = [*quarantined, *DERIVED_TABLES]

    def to_count_rows(name: str, df: DataFrame, column: str) -> DataFrame:
        return df.select(lit(name).alias("table_name"), lit(1).alias(column))

    count_dfs = [
        warehouse.spark.tvf.explode(lit(table_names)).toDF("table_name"),
        *(
            to_count_rows(name, warehouse.read(name), "rows_loaded")
            for name in table_names
        ),
        *(to_count_rows(name, df, "rows_rejected") for name, df in quarantined.items()),
    ]
    return (
        union_all(count_dfs)
        .groupBy("table_name")
        .agg(*sum_measures("rows_loaded", "rows_rejected"))
    )
