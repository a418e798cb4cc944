"""Loads raw hospital extract files into the admissions, combined extract and landing tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from sanimart.functions.dates import timestamp_ntz_literal
from sanimart.functions.text import first_matching_label
from sanimart.loading.corrections import with_synced_death_flag
from sanimart.loading.facts import append_admissions, to_storage_layout
from sanimart.loading.increments import split_into_increments
from sanimart.loading.keys import with_surrogate_keys
from sanimart.loading.validation import ParsedLines
from sanimart.model import ADMISSIONS, CATEGORY, EXTRACT, PATIENTS, SEXES
from sanimart.operators.joins import lookup_join, broadcast_if_small
from sanimart.operators.reshaping import union_all
from sanimart.plans import extracts
from sanimart.plans.geography import match_municipality
from sanimart.plans.measures import MONEY_TOTAL_TYPE, money_or_zero
from sanimart.plans.rules import length_violations
from sanimart.sources.readers import FileLayout, with_declared_columns
from sanimart.sources.scratch import materialize
from sanimart.sources.store import Load
from sanimart.sources.tables import SourceFolder, Tables
from sanimart.sources.warehouse import Warehouse, open_warehouse

LOADED_LINES = "loaded_extract_lines"
REJECTED_LINES = "rejected_extract_lines"
COMBINED_EXTRACT = "combined_extract"
REJECTED_COMBINED_LINES = "rejected_combined_extract"
LANDING_TABLE = "landed_extract"
DELIVERIES = "extract_deliveries"

# Partition the landing table by a hash of the file name, so a reissue rewrites few unrelated lines.
BUCKET_LINES, FEWEST_BUCKETS = 2_000_000, 16

LINE_KEY = EXTRACT.key
DELIVERY_KEY = ["ds_arquivo", "dt_recebimento"]

# Admission attributes parsed from each valid hospital line.
LINE_VALUE_COLUMNS = (
    "id_municipio",
    "id_cid10_categoria",
    "dt_internacao",
    "dt_alta",
    "nu_idade_anos",
    "ds_sexo",
    "id_estabelecimento",
    "co_procedimento",
    "id_desfecho",
    "vl_total_internacao",
    "nu_dias_permanencia",
    "fl_obito",
    "co_aih",
)
# Lines from two sources describe the same admission if they match on all of these columns.
ADMISSION_MATCH_COLUMNS = (
    "id_municipio",
    "dt_internacao",
    "co_categoria",
    "nu_idade_anos",
    "ds_sexo",
    "vl_total_internacao",
)


def _parse_lines(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Parse each line into typed columns and a municipality key, keeping the original as `raw`."""
    typed_columns = (
        expr.alias(name) for name, expr in extracts.admission_column_mapping().items()
    )
    matched = match_municipality(lines, municipalities)
    raw = struct(*EXTRACT.columns).alias("raw")
    return matched.select(LINE_KEY, "ds_fonte", "id_municipio", *typed_columns, raw)


def _required_field_checks() -> dict[str, Column]:
    cost = col("vl_total_internacao")
    length_of_stay = col("nu_dias_permanencia")
    return {
        "municipality": col("id_municipio").isNull(),
        "date": col("dt_internacao").isNull(),
        "cost": cost.isNull() | (cost < 0),
        "stay": length_of_stay.isNull() | (length_of_stay < 0),
    }


def ingest_admissions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layout: FileLayout | None = None,
) -> DataFrame:
    """Load the hospital extract as admissions and return each line's values or `reject_reason`.

    A line with an age also creates a patient record. Rejected lines are stored with their raw text.
    Lines that an earlier run loaded or rejected are not written again.
    """
    source_tables = SourceFolder(spark, source)
    warehouse = open_warehouse(spark, target, source_tables)
    raw = extracts.filter_hospital_lines(source_tables.read(EXTRACT.name, layout))
    lines = parse_hospital_lines(raw, warehouse)
    with warehouse.load() as load:
        _stage_lines(load, warehouse.unseen(LOADED_LINES, lines.sound, LINE_KEY))
        load.append(
            REJECTED_LINES, warehouse.unseen(REJECTED_LINES, lines.faulty, LINE_KEY)
        )
    return lines.verdicts


def parse_hospital_lines(lines: DataFrame, tables: Tables) -> ParsedLines:
    """Parse the lines, resolve their codes to keys, and set `reject_reason` on invalid ones."""
    categories = tables.diseases.filter(col("tp_nivel") == CATEGORY)
    lookups = (
        categories.selectExpr("co_cid AS co_categoria", "id_cid AS id_cid10_categoria"),
        tables.outcomes.select("co_desfecho", "id_desfecho"),
        tables.facilities.select("co_cnes", "id_estabelecimento"),
    )
    rows = _parse_lines(lines, tables.municipalities)
    for lookup in lookups:
        code, key = lookup.columns
        rows = rows.join(
            broadcast_if_small(lookup.groupBy(code).agg(F.min(key).alias(key))),
            code,
            "left",
        )
    rows = with_synced_death_flag(
        rows.withColumn("fl_obito", lit(False)), tables.outcomes
    )

    violations = {
        **_required_field_checks(),
        "patient": (col("nu_idade_anos") < 0) | ~col("ds_sexo").isin(*SEXES),
        "length": greatest(*length_violations(EXTRACT).values()),
    }
    return ParsedLines(
        rows.withColumn("reject_reason", first_matching_label(violations)),
        LINE_VALUE_COLUMNS,
    )


def _stage_lines(load: Load, lines: DataFrame) -> None:
    now = timestamp_ntz_literal(load.started_at)
    has_age = col("nu_idade_anos").isNotNull()
    keyed = with_surrogate_keys(
        load, lines, [LINE_KEY], ADMISSIONS, PATIENTS
    ).withColumns(
        {
            PATIENTS.key: when(has_age, col(PATIENTS.key)),
            "dt_criacao": now,
            "dt_carga_etl": now,
        }
    )
    patients = with_declared_columns(keyed.filter(has_age), PATIENTS)
    load.append(PATIENTS.name, to_storage_layout(load, PATIENTS, patients))
    append_admissions(load, with_declared_columns(keyed, ADMISSIONS))
    load.append(LOADED_LINES, keyed.select(LINE_KEY, ADMISSIONS.key))


def ingest_integrated(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layout: FileLayout | None = None,
) -> DataFrame:
    """Publish the valid lines of both extract sources under a common schema and return them.

    Duplicates are kept. When an integrated line describes the same admission as a hospital line,
    its `same_as_line` holds the lowest matching hospital line id.
    """
    source_tables = SourceFolder(spark, source)
    parsed = _parse_lines(
        source_tables.read(EXTRACT.name, layout), source_tables.municipalities
    )
    lines = ParsedLines(
        parsed.withColumn(
            "reject_reason", first_matching_label(_required_field_checks())
        ),
        ["ds_fonte", *ADMISSION_MATCH_COLUMNS, "nu_dias_permanencia"],
    )
    warehouse = open_warehouse(spark, target)
    with warehouse.load() as load:
        load.replace(COMBINED_EXTRACT, _with_first_hospital_report(lines.sound))
        load.replace(REJECTED_COMBINED_LINES, lines.faulty)
    return warehouse.read(COMBINED_EXTRACT)


def _with_first_hospital_report(lines: DataFrame) -> DataFrame:
    # Use a struct as the join key so that its fields are compared null-safely.
    keyed = lines.withColumn("traits", struct(*ADMISSION_MATCH_COLUMNS))
    first_hospital_lines = (
        extracts.filter_hospital_lines(keyed)
        .groupBy("traits")
        .agg(F.min(LINE_KEY).alias("same_as_line"))
    )
    integrated = lookup_join(
        keyed.filter(extracts.is_integrated()),
        first_hospital_lines,
        "traits",
        spread_by=LINE_KEY,
    )
    return union_all([keyed.filter(~extracts.is_integrated()), integrated]).drop(
        "traits"
    )


def reload_reissued_files(
    spark: SparkSession, source: str, target: str | None = None, steps: int = 2
) -> DataFrame:
    """Load each file's latest delivery into the landing table and summarize deliveries per file."""
    lines = SourceFolder(spark, source).extract
    warehouse = open_warehouse(spark, target)
    for increment, watermark in split_into_increments(
        lines, steps, warehouse.progress(LANDING_TABLE)
    ):
        land_deliveries(warehouse, increment, watermark)

    def latest_value(column: str) -> Column:
        return max_by(column, "dt_recebimento")

    cost_change = latest_value("cost") - min_by("cost", "dt_recebimento")
    return (
        warehouse.read(DELIVERIES)
        .groupBy("ds_arquivo")
        .agg(
            count("*").alias("deliveries"),
            F.max("dt_recebimento").alias("current_delivery"),
            latest_value("lines").alias("current_lines"),
            (F.sum("lines") - latest_value("lines")).alias("replaced_lines"),
            latest_value("cost").alias("current_cost"),
            cost_change.cast(MONEY_TOTAL_TYPE).alias("cost_change"),
        )
    )


def land_deliveries(warehouse: Warehouse, lines: DataFrame, watermark: str) -> None:
    """Load complete deliveries into the landing table, keeping only the latest for each file.

    Deliveries may arrive out of order. An older one is only recorded in the deliveries table, and a
    duplicate is ignored.
    """
    cost = money_or_zero(F.sum(extracts.parse_field("vl_total")))
    incoming = lines.groupBy(DELIVERY_KEY).agg(
        count("*").alias("lines"), cost.alias("cost")
    )
    new_deliveries = materialize(warehouse.unseen(DELIVERIES, incoming, *DELIVERY_KEY))
    all_deliveries = (
        new_deliveries.unionByName(warehouse.read(DELIVERIES))
        if warehouse.has(DELIVERIES)
        else new_deliveries
    )
    replacements = materialize(
        extracts.get_latest_deliveries(all_deliveries).join(
            broadcast_if_small(new_deliveries), DELIVERY_KEY
        )
    )

    line_count = replacements.agg(F.sum("lines")).first()[0] or 0
    bucket = pmod(
        xxhash64("ds_arquivo"), lit(max(line_count // BUCKET_LINES, FEWEST_BUCKETS))
    )
    with warehouse.load() as load:
        load.drop_rows(LANDING_TABLE, replacements.select("ds_arquivo"), bucket)
        latest_lines = lookup_join(
            lines, replacements, DELIVERY_KEY, spread_by=LINE_KEY, how="left_semi"
        )
        load.append(LANDING_TABLE, latest_lines.select(EXTRACT.columns), bucket)
        load.append(DELIVERIES, new_deliveries)
        load.record(LANDING_TABLE, watermark)
