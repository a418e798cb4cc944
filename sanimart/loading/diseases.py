"""Loads the disease list into the chapter, group and category tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from sanimart.functions.dates import timestamp_ntz_literal
from sanimart.functions.text import all_matching_labels, normalize_code
from sanimart.loading.validation import (
    BROKEN_RULES,
    filter_valid_rows,
    validate_rows,
    quarantine_table_name,
    rejected,
)
from sanimart.model import CATEGORY, CHAPTER, DISEASES, GROUP
from sanimart.operators.joins import broadcast_if_small
from sanimart.plans import rules
from sanimart.plans.diseases import match_codes_to_ranges
from sanimart.sources.readers import FileLayout
from sanimart.sources.scratch import materialize
from sanimart.sources.snowflake import DISEASE_TABLES, extract_disease_level
from sanimart.sources.store import Load
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import open_warehouse


def ingest_icd(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layout: FileLayout | None = None,
) -> DataFrame:
    """Loads the three disease tables, and returns each category with its group and chapter.

    Codes are normalized and duplicates quarantined. Missing parents are resolved by code range.
    """
    raw = SourceFolder(spark, source).read(DISEASES.name, layout)
    code_cols = ("co_cid", "co_cid_inicio", "co_cid_fim")
    normalized = raw.withColumns({name: normalize_code(name) for name in code_cols})
    checked, duplicate_violations = rules.check_natural_keys(normalized, DISEASES)
    violations = all_matching_labels(
        rules.prefix_violations(
            unique=duplicate_violations, level=_unknown_level_check()
        )
    )
    validated = materialize(
        checked.select(*DISEASES.columns, violations.alias(BROKEN_RULES))
    )
    valid_by_level = {
        level: filter_valid_rows(validated).filter(col("tp_nivel") == level)
        for level in DISEASE_TABLES
    }
    resolved_by_level = {
        CHAPTER: valid_by_level[CHAPTER],
        GROUP: _resolve_parent_keys(
            valid_by_level[GROUP], valid_by_level[CHAPTER], "co_cid_inicio"
        ),
        CATEGORY: _resolve_parent_keys(
            valid_by_level[CATEGORY], valid_by_level[GROUP], "co_cid"
        ),
    }

    warehouse = open_warehouse(spark, target)
    with warehouse.load() as load:
        for level, df in resolved_by_level.items():
            stage_disease_level(load, df, level, load.started_at)
        load.replace(quarantine_table_name(DISEASES), rejected(validated))

    chapters, groups, categories = (
        warehouse.read(name) for name in DISEASE_TABLES.values()
    )
    return (
        categories.join(broadcast_if_small(groups), "id_grupo", "left")
        .join(broadcast_if_small(chapters), "id_capitulo", "left")
        .select(
            "id_categoria",
            "co_categoria",
            "id_grupo",
            "co_grupo",
            "id_capitulo",
            "co_capitulo",
            "fl_notificacao_compulsoria",
            "fl_veiculacao_hidrica",
            "fl_doenca_cronica",
            "fl_infectocontagioso",
        )
    )


def _unknown_level_check() -> rules.Violations:
    return {"tp_nivel": ~col("tp_nivel").isin(*DISEASE_TABLES)}


def _resolve_parent_keys(
    children: DataFrame, parents: DataFrame, code_col: str
) -> DataFrame:
    """Keeps `id_pai` if it matches a parent, else uses the parent whose range contains the code."""
    parent_keys = parents.selectExpr("id_cid AS id_pai", "id_cid AS stated_parent")
    return (
        children.join(broadcast_if_small(parent_keys), "id_pai", "left")
        .join(
            broadcast_if_small(
                match_codes_to_ranges(children.select(code_col), parents)
            ),
            code_col,
            "left",
        )
        .withColumn("id_pai", coalesce("stated_parent", "container_id"))
    )


def stage_disease_level(
    load: Load, diseases: DataFrame, level: str, created_at: datetime
) -> None:
    df = extract_disease_level(diseases, level).withColumn(
        "dt_criacao", timestamp_ntz_literal(created_at)
    )
    load.replace(DISEASE_TABLES[level], df)


def validate_disease_list(diseases: DataFrame) -> DataFrame:
    """Validates the disease list as is, cascading rejections to all descendants."""
    parent_keys = {"id_pai": diseases.select(DISEASES.key)}
    validated = materialize(
        validate_rows(diseases, DISEASES, parent_keys, level=_unknown_level_check())
    )
    orphan_violation = all_matching_labels(
        rules.prefix_violations(link={"id_pai": col("orphan")})
    )
    while True:
        rejected_parents = rejected(validated).selectExpr(
            "id_cid AS id_pai", "true AS orphan"
        )
        flagged = validated.join(broadcast_if_small(rejected_parents), "id_pai", "left")
        if filter_valid_rows(flagged).filter("orphan").isEmpty():
            return validated
        violations = coalesce(BROKEN_RULES, orphan_violation)
        validated = materialize(
            flagged.select(*DISEASES.columns, violations.alias(BROKEN_RULES))
        )
