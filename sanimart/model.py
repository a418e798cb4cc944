"""Schemas and data quality constraints for the input tables.

Parquet does not enforce these constraints, so they are declared here as metadata and applied by
`sanimart.quality` and `sanimart.loading`. Table and column names are Portuguese, like the sources.
Prefixes: id_ key, co_ code, ds_ text, sg_ abbreviation, nu_ number, vl_ money, fl_ flag, dt_ time.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Field:
    """A column definition and its column-level constraints. Nulls violate only `required`."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    positive: bool = False
    one_of: tuple[str, ...] = ()
    parent: str | None = None
    default: int | bool | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first column is the primary key.

    `row_checks` maps constraint names to multi-column SQL predicates; false means a violation.
    """

    name: str
    fields: tuple[Field, ...]
    natural_keys: tuple[tuple[str, ...], ...] = ()
    row_checks: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


SEXES = ("M", "F", "I")

# Values of tp_nivel, tp_operacao and ds_fonte.
CHAPTER = "capitulo"
GROUP = "grupo"
CATEGORY = "categoria"
INSERT, UPDATE = "I", "U"
HOSPITAL_SOURCE = "hospitalar"
INTEGRATED_SOURCE = "integrado"

# Thresholds for low and high sewage treatment coverage, as a percentage of the population.
LOW_COVERAGE, HIGH_COVERAGE = 50, 90

MUNICIPALITIES = Table(
    "dim_municipio",
    (
        Field("id_municipio", "bigint", required=True),
        Field("co_ibge_7", "bigint", required=True),
        Field("co_ibge_6", "bigint", required=True),
        Field("co_mun_res", "bigint", required=True),
        Field("ds_municipio", required=True, max_length=100),
        Field("nu_populacao", "int", positive=True),
        Field("nu_area_km2", "decimal(12,4)", positive=True),
        Field("fl_capital", "boolean", default=False),
        Field("co_regiao_saude", "int"),
        Field("ds_regiao_saude"),
        Field("ds_tipo_regiao"),
        Field("co_uf", "smallint", required=True),
        Field("sg_uf", required=True),
        Field("ds_estado", required=True),
        Field("co_regiao", "smallint", required=True),
        Field("sg_regiao", required=True),
        Field("ds_regiao", required=True),
    ),
    natural_keys=(("co_ibge_7",), ("co_ibge_6",), ("co_mun_res",)),
)

DISEASES = Table(
    "dim_cid10",
    (
        Field("id_cid", "bigint", required=True),
        Field("id_pai", "bigint", parent="dim_cid10"),
        Field("tp_nivel", required=True),
        Field("co_cid", required=True, max_length=8),
        Field("ds_cid", required=True, max_length=400),
        Field("ds_abreviada", max_length=100),
        Field("co_cid_inicio", max_length=3),
        Field("co_cid_fim", max_length=3),
        Field("fl_infectocontagioso", "boolean", default=False),
        Field("fl_veiculacao_hidrica", "boolean", default=False),
        Field("fl_doenca_cronica", "boolean", default=False),
        Field("fl_notificacao_compulsoria", "boolean", default=False),
    ),
    natural_keys=(("tp_nivel", "co_cid"),),
)

BANDS = Table(
    "dim_nivel_saneamento",
    (
        Field("id_nivel_saneamento", "bigint", required=True),
        Field("ds_nivel", required=True, max_length=30),
        Field("nu_perc_min", "decimal(5,2)", required=True, minimum=0),
        Field("nu_perc_max", "decimal(5,2)", maximum=100),
        Field("co_cor_hex", max_length=7),
    ),
    natural_keys=(("ds_nivel",),),
)

OUTCOMES = Table(
    "dim_desfecho_internacao",
    (
        Field("id_desfecho", "bigint", required=True),
        Field("co_desfecho", "bigint", required=True),
        Field("ds_desfecho", required=True, max_length=60),
        Field("fl_obito", "boolean", default=False),
        Field("fl_alta", "boolean", default=False),
        Field("fl_transferencia", "boolean", default=False),
    ),
    natural_keys=(("co_desfecho",),),
    row_checks={
        "exclusive_flags": "int(fl_obito) + int(fl_alta) + int(fl_transferencia) <= 1"
    },
)

FACILITIES = Table(
    "dim_estabelecimento_saude",
    (
        Field("id_estabelecimento", "bigint", required=True),
        Field("id_municipio", "bigint", parent=MUNICIPALITIES.name),
        Field("co_cnes", "bigint", required=True),
        Field("ds_estabelecimento", required=True, max_length=200),
        Field("ds_natureza_juridica", max_length=80),
        Field("ds_tipo_unidade", max_length=80),
        Field("nu_leitos_sus", "smallint"),
        Field("fl_ativo", "boolean", default=True),
    ),
    natural_keys=(("co_cnes",),),
)

PATIENTS = Table(
    "dim_paciente",
    (
        Field("id_paciente", "bigint", required=True),
        Field("nu_idade_anos", "smallint", required=True, minimum=0),
        Field("ds_sexo", one_of=SEXES),
        Field("ds_raca_cor", max_length=30),
        Field("ds_escolaridade", max_length=50),
        Field("dt_criacao", "timestamp_ntz"),
    ),
)

SNAPSHOTS = Table(
    "fato_indicadores_sociais",
    (
        Field("id_indicador", "bigint", required=True),
        Field("id_municipio", "bigint", required=True, parent=MUNICIPALITIES.name),
        Field("dt_referencia", "date", required=True),
        Field("id_nivel_saneamento", "bigint", parent=BANDS.name),
        Field("nu_perc_esgoto_tratado", "decimal(5,2)", minimum=0, maximum=100),
        Field("nu_perc_agua_tratada", "decimal(5,2)", minimum=0, maximum=100),
        Field("vl_renda_media_per_capita", "decimal(10,2)"),
        Field("nu_idhm", "decimal(5,4)", minimum=0, maximum=1),
        Field("nu_populacao", "int", positive=True),
        Field("ds_ano_referencia", "smallint", minimum=2000, maximum=2030),
        Field("dt_carga_etl", "timestamp_ntz"),
    ),
    natural_keys=(("id_municipio", "dt_referencia"),),
)

INVESTMENTS = Table(
    "dim_investimento_infraestrutura",
    (
        Field("id_investimento", "bigint", required=True),
        Field("id_municipio", "bigint", required=True, parent=MUNICIPALITIES.name),
        Field("dt_referencia", "date", required=True),
        Field("ds_tipo_investimento", required=True, max_length=80),
        Field("vl_investimento", "decimal(15,2)", required=True, minimum=0),
    ),
    natural_keys=(("id_municipio", "dt_referencia", "ds_tipo_investimento"),),
)

# Admission attributes shared by the fact table and the event feed.
ADMISSION_FIELDS = (
    Field("id_cid10_categoria", "bigint", parent=DISEASES.name),
    Field("id_municipio", "bigint", required=True, parent=MUNICIPALITIES.name),
    Field("dt_internacao", "date", required=True),
    Field("dt_alta", "date"),
    Field("id_paciente", "bigint", parent=PATIENTS.name),
    Field("id_estabelecimento", "bigint", parent=FACILITIES.name),
    Field("co_procedimento"),
    Field("id_desfecho", "bigint", parent=OUTCOMES.name),
    Field("co_tipo_leito"),
    Field("vl_total_internacao", "decimal(12,2)", required=True, minimum=0),
    Field("nu_dias_permanencia", "smallint", required=True, minimum=0),
    Field("nu_dias_uti", "smallint", minimum=0, default=0),
    Field("fl_obito", "boolean", default=False),
    Field("fl_internacao_eletiva", "boolean", default=False),
    Field("fl_gestante", "boolean", default=False),
    Field("co_aih", max_length=13),
    Field("ds_competencia", max_length=6),
)
ADMISSION_COLUMNS = [f.name for f in ADMISSION_FIELDS]

ADMISSIONS = Table(
    "fato_internacoes",
    (
        Field("id_internacao", "bigint", required=True),
        *ADMISSION_FIELDS,
        Field("dt_carga_etl", "timestamp_ntz"),
    ),
)

# Admission insert and update events. Null means "not provided" unless ls_nulas lists the column.
EVENTS = Table(
    "lote_internacoes",
    (
        Field("id_evento", "bigint", required=True),
        Field("id_lote", "bigint", required=True),
        Field("tp_operacao", required=True),
        Field("dt_evento", "timestamp_ntz", required=True),
        Field("dt_recebimento", "timestamp_ntz", required=True),
        Field("id_internacao", "bigint"),
        *ADMISSION_FIELDS,
        Field("ls_nulas", "array<string>", required=True),
    ),
)

# The fields of a hospital file, as raw strings.
RAW_ADMISSION_FIELDS = (
    Field("co_aih", max_length=13),
    Field("co_cid"),
    Field("co_municipio", required=True),
    Field("sg_uf"),
    Field("dt_internacao", required=True),
    Field("dt_alta"),
    Field("nu_idade", required=True),
    Field("ds_sexo"),
    Field("vl_total", required=True),
    Field("nu_dias_permanencia", required=True),
    Field("co_procedimento", max_length=10),
    Field("co_desfecho"),
    Field("co_cnes"),
    Field("ds_observacao"),
)

# Records from the monthly hospital files, with their source, file name and received timestamp.
EXTRACT = Table(
    "extrato_internacoes",
    (
        Field("id_linha", "bigint", required=True),
        Field("ds_fonte", required=True),
        Field("ds_arquivo", required=True),
        Field("dt_recebimento", "timestamp_ntz", required=True),
        *RAW_ADMISSION_FIELDS,
    ),
)

# Published social indicators and infrastructure payments, one value per row, as raw strings.
INDICATOR_EXTRACT = Table(
    "extrato_indicadores",
    (
        Field("id_linha", "bigint", required=True),
        Field("dt_recebimento", "timestamp_ntz", required=True),
        Field("co_municipio"),
        Field("ds_periodo"),
        Field("ds_variavel"),
        Field("ds_tipo_investimento"),
        Field("ds_valor"),
    ),
)

# Population by age band. Reference data from outside the warehouse, used for rate denominators.
AGE_POPULATIONS = Table(
    "populacao_etaria",
    (
        Field("id_populacao", "bigint", required=True),
        Field("id_municipio", "bigint", required=True, parent=MUNICIPALITIES.name),
        Field("nu_ano", "smallint", required=True),
        Field("nu_idade_min", "smallint", required=True),
        Field("nu_idade_max", "smallint", required=True),
        Field("nu_populacao", "int", positive=True),
    ),
    natural_keys=(("id_municipio", "nu_ano", "nu_idade_min", "nu_idade_max"),),
)

# In foreign key dependency order: parent tables precede their children.
STORED_TABLES = (
    MUNICIPALITIES,
    DISEASES,
    BANDS,
    OUTCOMES,
    PATIENTS,
    FACILITIES,
    SNAPSHOTS,
    INVESTMENTS,
    ADMISSIONS,
)
FEEDS = (EVENTS, EXTRACT, INDICATOR_EXTRACT)
TABLES = {table.name: table for table in (*STORED_TABLES, *FEEDS, AGE_POPULATIONS)}
