"""Moves rows older than the study window from the live tables to archive tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit

from sanimart.loading.facts import merge_corrections
from sanimart.loading.keys import archive_table_name
from sanimart.model import ADMISSIONS, PATIENTS, Table
from sanimart.operators.joins import broadcast_if_small
from sanimart.plans.measures import STUDY_YEARS, admission_year, admitted_before
from sanimart.sources.scratch import discarding_scratch, materialize
from sanimart.sources.warehouse import Warehouse, open_tables, open_warehouse


def archive_old_admissions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    years: int = STUDY_YEARS,
) -> DataFrame:
    """Archives admissions before the last `years` calendar years and returns each row's location.

    Patients with archived admissions are copied to the archive, and deleted from the live table
    unless a live admission references them. This preserves referential integrity within both the
    live and the archive tables. All changes are committed in a single load.
    """
    warehouse = open_warehouse(spark, target, open_tables(spark, source))
    merge_corrections(warehouse)
    _archive_admissions(warehouse, years)

    def get_row_locations(table: Table) -> DataFrame:
        def read_keys(name: str) -> DataFrame:
            return warehouse.read(name).select(
                lit(table.name).alias("table_name"),
                col(table.key).alias("row_key"),
                lit(name == table.name).alias("in_live"),
                lit(name != table.name).alias("in_archive"),
            )

        return read_keys(table.name).union(read_keys(archive_table_name(table)))

    location_flags = (bool_or(flag).alias(flag) for flag in ("in_live", "in_archive"))
    patients = (
        get_row_locations(PATIENTS)
        .groupBy("table_name", "row_key")
        .agg(*location_flags)
    )
    return get_row_locations(ADMISSIONS).union(patients)


@discarding_scratch()
def _archive_admissions(warehouse: Warehouse, years: int) -> None:
    admissions = warehouse.read(ADMISSIONS.name)
    patient_key = PATIENTS.key
    year = admission_year()
    latest_year = admissions.agg(F.year(F.max("dt_internacao"))).first()[0]
    is_old = admitted_before(latest_year - years + 1) if latest_year else lit(False)
    affected_patients = materialize(
        admissions.groupBy(patient_key)
        .agg(bool_or(is_old).alias("any_old"), bool_and(is_old).alias("all_old"))
        .filter("any_old")
    )
    patient_rows = warehouse.read(PATIENTS.name).join(
        broadcast_if_small(affected_patients), patient_key, "left_semi"
    )
    with warehouse.load() as load:
        load.append(archive_table_name(ADMISSIONS), admissions.filter(is_old), year)
        load.rewrite(
            ADMISSIONS.name,
            lambda df: df.filter(is_old),
            lambda df: df.filter(~is_old),
            year,
        )
        load.append(
            archive_table_name(PATIENTS),
            warehouse.unseen(archive_table_name(PATIENTS), patient_rows, patient_key),
        )
        load.drop_rows(
            PATIENTS.name, affected_patients.filter("all_old").select(patient_key)
        )
