"""Find rows that violate type, not-null, primary key, unique, foreign key and value constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    rtrim,
    substring_index,
    trim,
    when,
)

from sanimart.functions.numbers import has_multiple_values
from sanimart.functions.text import all_matching_labels, trim_to_null
from sanimart.model import (
    ADMISSION_FIELDS,
    ADMISSIONS,
    CATEGORY,
    CHAPTER,
    DISEASES,
    EVENTS,
    EXTRACT,
    INDICATOR_EXTRACT,
    GROUP,
    MUNICIPALITIES,
    RAW_ADMISSION_FIELDS,
    STORED_TABLES,
    TABLES,
    UPDATE,
    Table,
)
from sanimart.operators.joins import is_broadcastable, lookup_join, broadcast_if_small
from sanimart.operators.reshaping import union_all
from sanimart.plans import extracts, rules
from sanimart.quality.findings import report_violations
from sanimart.sources import snowflake
from sanimart.sources.scratch import materialize
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import Warehouse, open_tables

# Maximum string lengths in the published schema, for columns where loads enforce a wider limit or none.
CODE_LENGTHS = {"co_procedimento": 10, "co_tipo_leito": 10}
GEOGRAPHY_LENGTHS = {
    "ds_regiao_saude": 150,
    "ds_tipo_regiao": 50,
    "ds_estado": 50,
    "ds_regiao": 20,
    "sg_uf": 2,
    "sg_regiao": 2,
}
DISEASE_LENGTHS = {
    "co_cid": {CHAPTER: 4, GROUP: 8, CATEGORY: 3},
    "ds_cid": {CHAPTER: 200, GROUP: 300, CATEGORY: 400},
}


def check_types(spark: SparkSession, source: str) -> DataFrame:
    """Report raw extract values invalid for their type: one row per line and field, with the raw value.

    `problem` is 'format', 'overflow' or 'length'. Missing values pass.
    """
    violations, problem_types = {}, {}
    for name in (*extracts.DATE_FIELDS, *extracts.NUMBER_FIELDS):
        violations[name] = (
            trim_to_null(name).isNotNull() & extracts.parse_field(name).isNull()
        )
        problem_types[name] = lit("format")
    for name in extracts.NUMBER_FIELDS:
        problem_types[name] = when(extracts.numeral(name).isNull(), "format").otherwise(
            "overflow"
        )
    for field in RAW_ADMISSION_FIELDS:
        if field.max_length:
            violations[field.name] = length(trim(field.name)) > field.max_length
            problem_types[field.name] = lit("length")

    lines = SourceFolder(spark, source).extract
    return lines.withColumn(
        "column_name", explode(all_matching_labels(violations))
    ).select(
        "id_linha",
        "column_name",
        _select_by_column_name(problem_types).alias("problem"),
        _select_by_column_name({name: col(name) for name in violations}).alias(
            "raw_value"
        ),
    )


def _select_by_column_name(values: dict[str, Column]) -> Column:
    column_name = col("column_name")
    return coalesce(
        *(when(column_name == name, value) for name, value in values.items())
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Report required values missing from events and extract lines: one row per record and column."""
    feeds = SourceFolder(spark, source)
    event_violations = rules.event_null_violations(ADMISSION_FIELDS)
    event_violations["id_internacao"] = (col("tp_operacao") == UPDATE) & col(
        "id_internacao"
    ).isNull()
    required_columns = (field.name for field in RAW_ADMISSION_FIELDS if field.required)
    extract_violations = {
        name: trim_to_null(name).isNull() for name in required_columns
    }
    return (
        report_violations(feeds.events, EVENTS, event_violations, "column_name")
        .distinct()
        .unionByName(
            report_violations(feeds.extract, EXTRACT, extract_violations, "column_name")
        )
    )


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """Report null or duplicate keys in the feeds, and admissions targeted by multiple updates."""
    feeds = SourceFolder(spark, source)
    updates = feeds.events.filter(col("tp_operacao") == UPDATE).select(
        EVENTS.key, ADMISSIONS.key
    )
    return union_all(
        [
            _find_null_or_duplicate_keys(feeds.events, EVENTS, EVENTS.key),
            _find_null_or_duplicate_keys(
                feeds.figures, INDICATOR_EXTRACT, INDICATOR_EXTRACT.key
            ),
            _find_null_or_duplicate_keys(updates.distinct(), EVENTS, ADMISSIONS.key),
        ]
    )


def _find_null_or_duplicate_keys(df: DataFrame, table: Table, key: str) -> DataFrame:
    return (
        df.groupBy(col(key).alias("key_value"))
        .agg(count("*").alias("occurrences"))
        .filter((col("occurrences") > 1) | col("key_value").isNull())
        .select(lit(table.name).alias("table_name"), lit(key).alias("key_column"), "*")
    )


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Report every row with a duplicate natural key, with that key's lowest row id and row count.

    Admissions that share an authorisation number are also reported, but only as a warning, since a
    continued stay legitimately keeps its number.
    """
    tables = open_tables(spark, source)
    keys = [(table, key) for table in STORED_TABLES for key in table.natural_keys]
    keys.append((ADMISSIONS, ("co_aih",)))
    return union_all(
        _find_duplicate_key_rows(tables.declared(table), table, key)
        for table, key in keys
    )


def _find_duplicate_key_rows(
    df: DataFrame, table: Table, key: tuple[str, ...]
) -> DataFrame:
    duplicates = rules.find_duplicate_keys(df, key, table.key)
    if not is_broadcastable(df):
        duplicates = materialize(duplicates)
    return lookup_join(df, duplicates, key, spread_by=table.key, how="inner").select(
        lit(table.name).alias("table_name"),
        lit(",".join(key)).alias("rule"),
        col(table.key).alias("row_key"),
        "first_row_key",
        "copies",
    )


def check_foreign_keys(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Report orphaned foreign keys in the stored tables and, if present, the event feed.

    Null foreign keys pass. In a built warehouse, references to the derived tables are also checked.
    """
    tables = open_tables(spark, source)
    is_built = isinstance(tables, Warehouse) and tables.has(snowflake.AGE_BANDS)
    foreign_keys = {
        table.name: rules.get_parent_keys(table, tables) for table in STORED_TABLES
    }
    dfs = {table.name: tables.declared(table) for table in STORED_TABLES}
    for name, derived_parents in snowflake.FOREIGN_KEYS.items() if is_built else ():
        dfs[name] = tables.current(name)
        for column, parent in zip(
            derived_parents, map(tables.read, derived_parents.values()), strict=True
        ):
            foreign_keys.setdefault(name, {})[column] = parent.select(parent.columns[0])
    findings = [
        _find_orphan_rows(dfs[name], name, parents)
        for name, parents in foreign_keys.items()
        if parents
    ]

    if tables.holds(EVENTS):
        update_target_id = when(col("tp_operacao") == UPDATE, col(ADMISSIONS.key))
        parents = rules.get_parent_keys(EVENTS, tables)
        parents[ADMISSIONS.key] = tables.admissions.select(ADMISSIONS.key)
        events = tables.events.withColumn(ADMISSIONS.key, update_target_id)
        findings.append(_find_orphan_rows(events, EVENTS.name, parents).distinct())
    return union_all(findings)


def _find_orphan_rows(
    df: DataFrame, table_name: str, parents: dict[str, DataFrame]
) -> DataFrame:
    key = TABLES[table_name].key if table_name in TABLES else df.columns[0]
    checked, violations = rules.check_links(df, key, parents)
    return checked.withColumn(
        "column_name", explode(all_matching_labels(violations))
    ).select(
        lit(table_name).alias("table_name"),
        col(key).alias("row_key"),
        "column_name",
        _select_by_column_name({name: col(name) for name in parents}).alias(
            "missing_id"
        ),
    )


def check_value_rules(spark: SparkSession, source: str) -> DataFrame:
    """Report stored rows outside a declared bound, range or domain, and conflicting outcome flags."""
    tables = open_tables(spark, source)
    return union_all(
        report_violations(tables.declared(table), table, violations)
        for table in STORED_TABLES
        if (violations := rules.value_violations(table))
    )


def check_lengths_and_codes(spark: SparkSession, source: str) -> DataFrame:
    """Warn about overlong strings, incomplete disease rows and ambiguous state or region abbreviations.

    `problem` is 'length', 'missing' or 'shared'. Trailing spaces are ignored. No rows are
    rejected: loads enforce only the limits in `sanimart.model`.
    """
    tables = open_tables(spark, source)
    level = col("tp_nivel")
    disease_limits = {
        name: coalesce(
            *(when(level == level_name, limit) for level_name, limit in limits.items())
        )
        for name, limits in DISEASE_LENGTHS.items()
    }
    required_when = dict.fromkeys(
        ("co_cid_inicio", "co_cid_fim"), level.isin(CHAPTER, GROUP)
    )
    required_when["ds_abreviada"] = level == CATEGORY
    missing = {
        name: is_required & col(name).isNull()
        for name, is_required in required_when.items()
    }

    municipalities, shared = tables.municipalities, {}
    for name, code in (("sg_uf", "co_uf"), ("sg_regiao", "co_regiao")):
        flags = tables.municipalities.groupBy(name).agg(
            has_multiple_values(col(code)).alias(f"_shared_{name}")
        )
        municipalities, shared[name] = municipalities.join(
            broadcast_if_small(flags), name, "left"
        ), col(f"_shared_{name}")

    findings = [
        _build_column_warnings(tables.admissions, ADMISSIONS, CODE_LENGTHS),
        _build_column_warnings(
            municipalities, MUNICIPALITIES, GEOGRAPHY_LENGTHS, shared=shared
        ),
        _build_column_warnings(
            tables.diseases, DISEASES, disease_limits, missing=missing
        ),
    ]
    if tables.holds(EVENTS):
        findings.append(
            _build_column_warnings(tables.events, EVENTS, CODE_LENGTHS).distinct()
        )
    return union_all(findings)


def _build_column_warnings(
    df: DataFrame,
    table: Table,
    max_lengths: dict[str, int | Column],
    **extra_violations: rules.Violations,
) -> DataFrame:
    too_long = {
        name: length(rtrim(name)) > limit for name, limit in max_lengths.items()
    }
    violations = rules.prefix_violations(
        length=rules.length_violations(table) | too_long, **extra_violations
    )
    return report_violations(df, table, violations).select(
        "table_name",
        "row_key",
        substring_index("rule", ":", -1).alias("column_name"),
        substring_index("rule", ":", 1).alias("problem"),
    )
