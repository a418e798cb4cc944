"""Joins to the patient dimension, the only dimension that grows with the admissions table.

All unidentified patients share one record, so the join is always skewed on that key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sanimart.operators.joins import lookup_join

MAX_CHILD_AGE = 12


def with_patient(
    admissions: DataFrame,
    patients: DataFrame,
    *columns: str | Column,
    how: str = "left",
    among: DataFrame | None = None,
) -> DataFrame:
    """Join the given patient columns to the admissions.

    If `admissions` is derived from a stored table, pass that table as `among` so its hot keys are
    detected only once.
    """
    patient_lookup = patients.select("id_paciente", *columns)
    return lookup_join(
        admissions, patient_lookup, "id_paciente", "id_internacao", how, keys_like=among
    )


def is_child(max_age: int = MAX_CHILD_AGE) -> Column:
    return col("nu_idade_anos").between(0, max_age)
