"""Age bands and demographic profiles of patient records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, nullif, rtrim, struct

from sanimart.functions.demographics import (
    AGE_BANDS,
    age_band_id,
    age_band_label,
    normalize_sex,
)
from sanimart.model import PATIENTS
from sanimart.operators.joins import lookup_join
from sanimart.operators.numbering import number_rows
from sanimart.sources.warehouse import open_tables, publish

PATIENT_PROFILES = "patient_profiles"


def build_age_bands(spark: SparkSession) -> DataFrame:
    rows = [
        struct(
            lit(band.id).cast("bigint").alias("id_faixa_etaria"),
            lit(band.label).alias("ds_faixa_etaria"),
            lit(band.youngest).cast("smallint").alias("nu_idade_min"),
            lit(band.oldest).cast("smallint").alias("nu_idade_max"),
            lit(band.life_stage).alias("ds_grupo_etario"),
        )
        for band in AGE_BANDS
    ]
    return spark.tvf.inline(array(*rows))


def with_age_band(patients: DataFrame) -> DataFrame:
    return patients.withColumn("id_faixa_etaria", age_band_id(col("nu_idade_anos")))


def build_patient_profiles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the distinct demographic profiles and return each patient record with its profile.

    Strings are right-trimmed, empty strings become null, and comparisons are null-safe. Invalid
    values are kept.
    """
    string_columns = {
        "ds_sexo": normalize_sex("ds_sexo"),
        "ds_raca_cor": rtrim("ds_raca_cor"),
        "ds_escolaridade": rtrim("ds_escolaridade"),
    }
    profile_columns = ["nu_idade_anos", *string_columns]
    cleaned_columns = {
        name: nullif(expr, lit("")) for name, expr in string_columns.items()
    }
    patients = open_tables(spark, source).patients.withColumns(cleaned_columns)

    profile_counts = patients.groupBy(profile_columns).agg(
        count("*").alias("profile_size")
    )
    age_band = age_band_label(col("nu_idade_anos")).alias("age_band")
    numbered = number_rows(profile_counts, profile_columns, "profile_id").rows
    profile_rows = numbered.select(
        "profile_id", *profile_columns, age_band, "profile_size"
    )
    profiles = publish(profile_rows, PATIENT_PROFILES, target)

    # Use a struct as the join key so that its fields are compared null-safely.
    join_key = struct(*profile_columns).alias("profile")
    keyed = patients.select(PATIENTS.key, join_key)
    return lookup_join(
        keyed, profiles.select("*", join_key), "profile", PATIENTS.key
    ).drop("profile")
