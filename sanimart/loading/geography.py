"""Normalizes the flat municipality list into region, state, health region and municipality tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, rtrim, upper

from sanimart.functions.dates import timestamp_ntz_literal
from sanimart.functions.numbers import safe_divide
from sanimart.loading.validation import (
    filter_valid_rows,
    validate_rows,
    quarantine_table_name,
    rejected,
)
from sanimart.model import MUNICIPALITIES
from sanimart.operators.concurrency import run_concurrently
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.numbering import number_rows
from sanimart.operators.reshaping import first_per_key
from sanimart.sources import snowflake
from sanimart.sources.readers import FileLayout
from sanimart.sources.scratch import materialize
from sanimart.sources.store import Load
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import open_warehouse


def ingest_geography(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layout: FileLayout | None = None,
) -> DataFrame:
    """Load the four geography tables and return each valid municipality with its hierarchy."""
    municipalities = SourceFolder(spark, source).read(MUNICIPALITIES.name, layout)
    validated = materialize(validate_rows(municipalities, MUNICIPALITIES))
    warehouse = open_warehouse(spark, target)
    with warehouse.load() as load:
        stage_geography(load, filter_valid_rows(validated), load.started_at)
        load.replace(quarantine_table_name(MUNICIPALITIES), rejected(validated))
    return snowflake.join_geography_levels(warehouse).select(
        "id_municipio",
        "ds_municipio",
        "ds_municipio_upper",
        "nu_densidade_demo",
        "id_regiao_saude",
        "ds_regiao_saude",
        "id_estado",
        "ds_estado",
        "id_regiao",
        "ds_regiao",
    )


def _build_hierarchy_level(
    municipalities: DataFrame, codes: list[str], key: str
) -> DataFrame:
    """Return one keyed row per code, taking its name and parent from the lowest-id municipality."""
    deduplicated = first_per_key(
        municipalities.dropna(subset=codes), codes, MUNICIPALITIES.key
    )
    return number_rows(deduplicated, codes, key).rows


def stage_geography(
    load: Load, municipalities: DataFrame, created_at: datetime
) -> None:
    """Normalize valid rows of the flat list into the four tables, preserving municipality ids."""
    regions, states, health_regions = run_concurrently(
        partial(_build_hierarchy_level, municipalities, ["co_regiao"], "id_regiao"),
        partial(_build_hierarchy_level, municipalities, ["co_uf"], "id_estado"),
        partial(
            _build_hierarchy_level,
            municipalities,
            ["co_uf", "co_regiao_saude"],
            "id_regiao_saude",
        ),
    )
    region_keys = broadcast_if_small(regions.select("co_regiao", "id_regiao"))
    state_keys = broadcast_if_small(states.select("co_uf", "id_estado"))

    load.replace(
        snowflake.REGIONS,
        regions.select("id_regiao", "co_regiao", "ds_regiao", "sg_regiao"),
    )
    load.replace(
        snowflake.STATES,
        states.join(region_keys, "co_regiao").select(
            "id_estado",
            "id_regiao",
            "co_uf",
            "sg_uf",
            "ds_estado",
            format_string("%02d", "co_uf").alias("co_ibge_uf"),
        ),
    )
    load.replace(
        snowflake.HEALTH_REGIONS,
        health_regions.join(state_keys, "co_uf").select(
            "id_regiao_saude",
            "id_estado",
            "co_regiao_saude",
            "ds_regiao_saude",
            "ds_tipo_regiao",
        ),
    )
    load.replace(
        MUNICIPALITIES.name, build_municipality_rows(load, municipalities, created_at)
    )


def derived_municipality_columns() -> dict[str, Column]:
    """Return the expressions for the municipality table's derived columns."""
    return {
        "ds_municipio_upper": upper(rtrim("ds_municipio")),
        "nu_densidade_demo": safe_divide(col("nu_populacao"), col("nu_area_km2")),
    }


def with_hierarchy_keys(load: Load, municipalities: DataFrame) -> DataFrame:
    """Add state and health region keys to rows of the flat list, or null where unmatched."""
    states = load.read(snowflake.STATES).select("co_uf", "id_estado")
    join_keys = ["id_estado", "co_regiao_saude"]
    health_regions = load.read(snowflake.HEALTH_REGIONS).select(
        *join_keys, "id_regiao_saude"
    )
    with_state_key = municipalities.join(broadcast_if_small(states), "co_uf", "left")
    return with_state_key.join(broadcast_if_small(health_regions), join_keys, "left")


def build_municipality_rows(
    load: Load, municipalities: DataFrame, created_at: datetime
) -> DataFrame:
    """Convert rows of the flat list to the schema of the normalized municipality table."""
    rows = with_hierarchy_keys(load, municipalities).withColumns(
        derived_municipality_columns()
    )
    return rows.select(
        "id_municipio",
        "id_estado",
        "id_regiao_saude",
        "co_ibge_7",
        "co_ibge_6",
        "co_mun_res",
        rtrim("ds_municipio").alias("ds_municipio"),
        "ds_municipio_upper",
        "nu_populacao",
        "nu_area_km2",
        "nu_densidade_demo",
        "fl_capital",
        timestamp_ntz_literal(created_at).alias("dt_criacao"),
        timestamp_ntz_literal(created_at).alias("dt_atualizacao"),
    )
