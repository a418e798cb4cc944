"""Admission-level reports joined to dimensions and snapshots, for analysis and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, year

from sanimart.functions.dates import year_month
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.ranges import as_of_join
from sanimart.plans.diseases import (
    FIRST_TARGET_CODE,
    LAST_TARGET_CODE,
    filter_by_code_range,
    with_disease,
)
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import (
    LAST_STUDY_YEAR,
    STUDY_YEARS,
    admission_year,
    in_study_period,
)
from sanimart.plans.patients import with_patient
from sanimart.plans.snapshots import (
    COVERAGE,
    INCOME,
    INDICATORS,
    MUNICIPALITY_YEAR,
    daily_snapshots,
    yearly_snapshots,
)
from sanimart.sources.readers import text_reader, write_text
from sanimart.sources.warehouse import open_tables, open_warehouse

STUDY_EXPORT = "study_export"


def join_same_year(spark: SparkSession, source: str) -> DataFrame:
    """Left join each admission to its municipality's latest snapshot of the same year."""
    tables = open_tables(spark, source)
    snapshot_cols = [
        "id_indicador",
        "dt_referencia",
        "id_nivel_saneamento",
        *INDICATORS,
    ]
    return (
        tables.admissions.select("id_internacao", "id_municipio", admission_year())
        .join(
            broadcast_if_small(yearly_snapshots(tables.snapshots)),
            MUNICIPALITY_YEAR,
            "left",
        )
        .select("id_internacao", *MUNICIPALITY_YEAR, *snapshot_cols)
    )


def join_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Left join each admission to the latest snapshot as of its admission date, with no age limit."""
    tables = open_tables(spark, source)
    snapshot_cols = ["id_indicador", "dt_referencia", COVERAGE, INCOME]
    snapshots_df = daily_snapshots(
        tables.snapshots.select("id_municipio", *snapshot_cols)
    )
    joined_df = as_of_join(
        tables.admissions,
        snapshots_df,
        ["id_municipio"],
        "dt_internacao",
        valid_from="dt_referencia",
    )
    snapshot_age = datediff("dt_internacao", "dt_referencia").alias("snapshot_age_days")
    return joined_df.select("id_internacao", *snapshot_cols, snapshot_age)


def join_admission_details(spark: SparkSession, source: str) -> DataFrame:
    """Denormalize admissions with residence, disease hierarchy, patient, facility and outcome.

    The patient join is the only one that may shuffle, so it runs first, while rows are still narrow.
    """
    tables = open_tables(spark, source)
    patient_cols = ["nu_idade_anos", "ds_sexo", "ds_raca_cor"]
    residence_cols = ["ds_municipio", "ds_regiao_saude", "sg_uf", "ds_regiao"]
    disease_cols = ["co_categoria", "co_grupo", "co_capitulo"]
    care_municipality = col("ds_municipio").alias("care_municipality")
    facilities_df = with_municipality(
        tables.facilities, tables.municipalities, care_municipality, how="left"
    )

    df = with_patient(tables.admissions, tables.patients, *patient_cols)
    df = with_municipality(df, tables.municipalities, *residence_cols, how="left")
    return (
        with_disease(df, tables.diseases, *disease_cols)
        .join(
            broadcast_if_small(facilities_df.drop("id_municipio")),
            "id_estabelecimento",
            "left",
        )
        .join(
            broadcast_if_small(tables.outcomes.select("id_desfecho", "ds_desfecho")),
            "id_desfecho",
            "left",
        )
        .select(
            "id_internacao",
            year_month("dt_internacao").alias("admission_month"),
            year_month("dt_alta").alias("discharge_month"),
            "co_procedimento",
            "co_tipo_leito",
            "vl_total_internacao",
            "nu_dias_permanencia",
            "fl_obito",
            *residence_cols,
            *disease_cols,
            *patient_cols,
            "ds_estabelecimento",
            "care_municipality",
            "ds_desfecho",
        )
    )


def export_study_period(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    last_year: int = LAST_STUDY_YEAR,
    years: int = STUDY_YEARS,
) -> DataFrame:
    """Export the study period's target-disease admissions as CSV and read them back.

    Each run writes a new folder partitioned by year, which supersedes the previous export once
    the write completes. `Warehouse.export("study_export")` returns the current folder, and
    `Warehouse.superseded_folders()` lists the previous ones.
    """
    tables = open_tables(spark, source)
    df = tables.admissions.filter(in_study_period(last_year, years))
    df = filter_by_code_range(df, tables.diseases, FIRST_TARGET_CODE, LAST_TARGET_CODE)
    df = with_patient(
        df, tables.patients, "nu_idade_anos", "ds_sexo", among=tables.admissions
    )
    residence_cols = ("co_ibge_7", "ds_municipio", "sg_uf")
    df = with_municipality(df, tables.municipalities, *residence_cols, how="left")
    export_df = df.selectExpr(
        "id_internacao",
        "co_categoria AS icd_code",
        "co_ibge_7 AS municipality_code",
        "ds_municipio AS municipality",
        "sg_uf AS state",
        "dt_internacao AS admitted_on",
        "nu_idade_anos AS age",
        "ds_sexo AS sex",
        "vl_total_internacao AS total_cost",
        "nu_dias_permanencia AS stay_days",
        "fl_obito AS died",
        "co_aih AS aih",
    )

    with open_warehouse(spark, target).load() as load:
        folder = load.export_folder(STUDY_EXPORT)
        write_text(export_df.withColumn("year", year("admitted_on")), folder, "year")
    return (
        text_reader(spark)
        .schema(export_df.schema)
        .csv(folder, lineSep="\n")
        .drop("year")
    )
