"""Links patient transfers to their admissions at the receiving facility."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    date_add,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from sanimart.functions.text import first_matching_label
from sanimart.model import ADMISSIONS
from sanimart.operators.joins import lookup_join, broadcast_if_small
from sanimart.operators.reshaping import overall
from sanimart.sources.scratch import materialize
from sanimart.sources.warehouse import open_tables

ADMISSION_KEY = ADMISSIONS.key
PATIENT_DAY_KEY = ["id_paciente", "dt_internacao"]


def transfer_pathways(
    spark: SparkSession, source: str, within_days: int = 1
) -> DataFrame:
    """Return each transfer with its receiving admission, if any, and its `status`.

    The receiving admission is the patient's earliest admission at another facility between the
    discharge date and `within_days` later, with ties broken by lowest id. To avoid a pairwise
    self-join, only the first two facilities per patient and day are kept; at most one of them can
    be the sending facility.
    """
    tables = open_tables(spark, source)
    facility, admit_date, discharge_date = map(
        col, ("id_estabelecimento", "dt_internacao", "dt_alta")
    )
    # Treat each admission with a null facility as being at a distinct facility.
    facility_key = struct(
        facility, when(facility.isNull(), col(ADMISSION_KEY)).alias("alone")
    )
    admissions = tables.admissions.withColumn("place", facility_key)
    transfer_outcomes = broadcast_if_small(tables.outcomes.filter("fl_transferencia"))
    transfers = materialize(
        admissions.join(transfer_outcomes, "id_desfecho", "left_semi").select(
            ADMISSION_KEY, *PATIENT_DAY_KEY, "dt_alta", "place"
        )
    )

    is_traceable = (
        col("id_paciente").isNotNull() & (discharge_date >= admit_date)
    ).eqNullSafe(True)
    candidate_days = (
        transfers.filter(is_traceable)
        .withColumn("wait_days", explode(sequence(lit(0), lit(within_days))))
        .withColumn("dt_internacao", date_add(discharge_date, "wait_days"))
    )
    patient_days = materialize(candidate_days.select(PATIENT_DAY_KEY).distinct())
    patient_day_window = Window.partitionBy(PATIENT_DAY_KEY).orderBy("admission")
    arrivals = materialize(
        lookup_join(
            admissions,
            patient_days,
            PATIENT_DAY_KEY,
            ADMISSION_KEY,
            "left_semi",
            keys_like=tables.admissions,
        )
        .groupBy(*PATIENT_DAY_KEY, "place")
        .agg(F.min(ADMISSION_KEY).alias("admission"))
        .withColumn("turn", row_number().over(patient_day_window))
        .filter(col("turn") <= 2)
        .groupBy(PATIENT_DAY_KEY)
        .agg(collect_list(struct("admission", "place")).alias("arrivals"))
    )
    first_external_arrival = array_min(
        F.filter("arrivals", lambda x: x.place != col("place"))
    )
    receiving_admissions = (
        lookup_join(candidate_days, arrivals, PATIENT_DAY_KEY, ADMISSION_KEY, "inner")
        .withColumn("arrival", first_external_arrival)
        .filter(col("arrival").isNotNull())
        .groupBy(ADMISSION_KEY)
        .agg(F.min(struct("wait_days", "arrival")).alias("earliest"))
        .select(ADMISSION_KEY, "earliest.*")
    )
    status_conditions = {
        "untraceable": ~is_traceable,
        "arrived": col("arrival").isNotNull(),
        "pending": date_add(discharge_date, within_days)
        > overall(admissions, F.max(admit_date)),
    }
    return transfers.join(receiving_admissions, ADMISSION_KEY, "left").select(
        ADMISSION_KEY,
        "id_paciente",
        col("place.id_estabelecimento").alias("from_facility"),
        discharge_date.alias("left_on"),
        first_matching_label(status_conditions, otherwise="not_arrived").alias(
            "status"
        ),
        col("arrival.admission").alias("receiving_admission"),
        col("arrival.place.id_estabelecimento").alias("to_facility"),
        "wait_days",
    )
