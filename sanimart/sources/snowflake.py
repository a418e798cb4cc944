"""The published 18-table snowflake schema, with one table per geography and disease level."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sanimart import model
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.reshaping import union_all
from sanimart.sources.tables import Tables

REGIONS = "dim_regiao_geografica"
STATES = "dim_estado"
HEALTH_REGIONS = "dim_regiao_saude"
CALENDAR = "dim_tempo"
AGE_BANDS = "dim_faixa_etaria"
PROCEDURES = "dim_procedimento"
BED_TYPES = "dim_tipo_leito"

DISEASE_TABLES = {
    model.CHAPTER: "dim_cid10_capitulo",
    model.GROUP: "dim_cid10_grupo",
    model.CATEGORY: "dim_cid10_categoria",
}

# Foreign keys specific to the snowflake schema: table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    STATES: {"id_regiao": REGIONS},
    HEALTH_REGIONS: {"id_estado": STATES},
    model.MUNICIPALITIES.name: {"id_estado": STATES, "id_regiao_saude": HEALTH_REGIONS},
    model.PATIENTS.name: {"id_faixa_etaria": AGE_BANDS},
    model.SNAPSHOTS.name: {"id_tempo": CALENDAR},
    model.INVESTMENTS.name: {"id_tempo": CALENDAR},
    model.ADMISSIONS.name: {
        "id_tempo_internacao": CALENDAR,
        "id_tempo_alta": CALENDAR,
        "id_procedimento": PROCEDURES,
        "id_tipo_leito": BED_TYPES,
    },
}

# Column mapping per disease level: flat dimension column -> level table column.
DISEASE_COLUMNS = {
    model.CHAPTER: {
        "id_cid": "id_capitulo",
        "co_cid": "co_capitulo",
        "ds_cid": "ds_capitulo",
        "co_cid_inicio": "co_cid_inicio",
        "co_cid_fim": "co_cid_fim",
        "fl_infectocontagioso": "fl_infectocontagioso",
    },
    model.GROUP: {
        "id_cid": "id_grupo",
        "id_pai": "id_capitulo",
        "co_cid": "co_grupo",
        "ds_cid": "ds_grupo",
        "co_cid_inicio": "co_cid_inicio",
        "co_cid_fim": "co_cid_fim",
        "fl_veiculacao_hidrica": "fl_veiculacao_hidrica",
        "fl_doenca_cronica": "fl_doenca_cronica",
    },
    model.CATEGORY: {
        "id_cid": "id_categoria",
        "id_pai": "id_grupo",
        "co_cid": "co_categoria",
        "ds_cid": "ds_categoria",
        "ds_abreviada": "ds_categoria_abreviada",
        "fl_notificacao_compulsoria": "fl_notificacao_compulsoria",
    },
}


def extract_disease_level(diseases_df: DataFrame, level: str) -> DataFrame:
    """Select one level of the flat disease dimension, using its snowflake table's column names."""
    columns = [
        col(flat_col).alias(level_col)
        for flat_col, level_col in DISEASE_COLUMNS[level].items()
    ]
    return diseases_df.filter(col("tp_nivel") == level).select(columns)


def flatten_diseases(tables: Tables) -> DataFrame:
    """Union the chapter, group and category tables into the flat disease dimension."""
    level_dfs = [
        tables.read(DISEASE_TABLES[level]).select(
            lit(level).alias("tp_nivel"),
            *(
                col(level_col).alias(flat_col)
                for flat_col, level_col in column_map.items()
            ),
        )
        for level, column_map in DISEASE_COLUMNS.items()
    ]
    return union_all(level_dfs).select(model.DISEASES.columns)


def flatten_municipalities(tables: Tables) -> DataFrame:
    """Denormalize municipalities with the codes and names of their health region, state and region."""
    return join_geography_levels(tables).select(model.MUNICIPALITIES.columns)


def join_geography_levels(tables: Tables) -> DataFrame:
    """Join the four geography tables, taking the state from the municipality, not its health region."""
    return (
        tables.read(model.MUNICIPALITIES.name)
        .join(
            broadcast_if_small(tables.read(HEALTH_REGIONS).drop("id_estado")),
            "id_regiao_saude",
            "left",
        )
        .join(broadcast_if_small(tables.read(STATES)), "id_estado")
        .join(broadcast_if_small(tables.read(REGIONS)), "id_regiao")
    )
