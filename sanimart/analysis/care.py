"""Hospital care metrics: readmissions, care episodes and bed occupancy.

Both keys are skewed: all unidentified patients share one patient record, and one hospital can be
far larger than the rest. Admissions are therefore aggregated by day before any window over patient
or facility, which bounds each window partition by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_set,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    floor,
    greatest,
    last_day,
    lead,
    least,
    lit,
    min_by,
    posexplode_outer,
    stack,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from sanimart.functions.dates import explode_months
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.sizing import estimate_partition_count
from sanimart.plans.diseases import filter_by_disease_flag
from sanimart.plans.measures import (
    MONEY_TOTAL_TYPE,
    admission_count,
    is_true,
    sum_measures,
    total_cost,
)
from sanimart.sources.warehouse import open_tables

DAYS_PER_BUCKET = 32


def readmissions(spark: SparkSession, source: str, within_days: int = 30) -> DataFrame:
    """Compute the readmission rate after chronic-disease discharges, by municipality and year.

    A readmission is any admission of the same patient 1 to `within_days` days after discharge.
    Dates are bucketed, and a patient's admission days in each bucket and the next are encoded as
    one bitmap. Each discharge then needs one lookup and a bit test, which avoids a pairwise
    self-join of admissions.
    """
    if not 1 <= within_days <= DAYS_PER_BUCKET:
        raise ValueError(f"within_days must be from 1 to {DAYS_PER_BUCKET}")
    tables = open_tables(spark, source)
    identified_admissions = tables.admissions.filter(col("id_paciente").isNotNull())

    def date_bucket(date_col: str) -> Column:
        return floor(unix_date(date_col) / DAYS_PER_BUCKET).cast("int")

    def shift_mask_to_date(date_col: str, mask: int) -> Column:
        day_offset = unix_date(date_col) - col("block") * DAYS_PER_BUCKET
        return call_function("shiftleft", lit(mask).cast("bigint"), day_offset)

    candidate_buckets = array(
        date_bucket("dt_internacao"), date_bucket("dt_internacao") - 1
    )
    admission_bitmaps = (
        identified_admissions.withColumn("block", explode(candidate_buckets))
        .groupBy("id_paciente", "block")
        .agg(bit_or(shift_mask_to_date("dt_internacao", 1)).alias("days"))
    )
    is_live_discharge = ~is_true("fl_obito") & (col("dt_alta") >= col("dt_internacao"))
    discharges = (
        filter_by_disease_flag(
            identified_admissions.filter(is_live_discharge), tables.diseases, "chronic"
        )
        .groupBy("id_paciente", "dt_alta", "id_municipio")
        .count()
        .withColumn("block", date_bucket("dt_alta"))
    )
    follow_up_mask = (2**within_days - 1) << 1
    is_readmitted = (
        col("days").bitwiseAND(shift_mask_to_date("dt_alta", follow_up_mask)) != 0
    )
    return (
        discharges.join(admission_bitmaps, ["id_paciente", "block"], "left")
        .groupBy("id_municipio", year("dt_alta").alias("year"))
        .agg(
            F.sum("count").alias("discharges"),
            F.sum(when(is_readmitted, col("count")).otherwise(0)).alias("readmitted"),
        )
        .withColumn("readmission_rate", col("readmitted") / col("discharges"))
    )


def care_episodes(spark: SparkSession, source: str, gap_days: int = 1) -> DataFrame:
    """Merge each patient's transfers, continued stays and overlapping admissions into episodes.

    An admission extends the current episode if it starts at most `gap_days` after the running
    maximum end date. Each admission with a null patient ID is its own episode.
    """
    admissions = open_tables(spark, source).admissions
    stays = admissions.withColumns(
        {
            "started_on": col("dt_internacao"),
            "ended_on": date_add(
                "dt_internacao", greatest("nu_dias_permanencia", lit(0))
            ),
            "died": is_true("fl_obito"),
        }
    )
    standalone_episodes = stays.filter(col("id_paciente").isNull()).select(
        col("id_internacao").alias("episode_id"),
        "id_paciente",
        "started_on",
        "ended_on",
        lit(1).cast("bigint").alias("admissions"),
        col("id_estabelecimento").isNotNull().cast("bigint").alias("facilities"),
        col("vl_total_internacao").cast(MONEY_TOTAL_TYPE).alias("total_cost"),
        "died",
    )
    identified_stays = stays.filter(col("id_paciente").isNotNull())
    return standalone_episodes.unionByName(
        _merge_stays_into_episodes(
            identified_stays, gap_days, estimate_partition_count(admissions)
        )
    )


def _merge_stays_into_episodes(
    stays: DataFrame, gap_days: int, num_partitions: int
) -> DataFrame:
    """Sessionize stays with a non-null patient ID, using `num_partitions` partitions by patient.

    Most episodes are a single stay, so a task's sort and each of its aggregations hold about one
    row per stay. Its memory use is therefore many times its shuffle read size.
    """
    daily_stays = stays.groupBy("id_paciente", "started_on").agg(
        F.min("id_internacao").alias("episode_id"),
        F.max("ended_on").alias("ended_on"),
        F.max("died").alias("died"),
        collect_set("id_estabelecimento").alias("facilities_of_day"),
        admission_count(),
        total_cost(),
    )
    patient_window = Window.partitionBy("id_paciente").orderBy("started_on")
    latest_end = F.max("ended_on").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = (
        daily_stays.repartition(num_partitions, "id_paciente")
        .withColumn("opens", datediff("started_on", latest_end) > gap_days)
        .withColumn("episode", count_if("opens").over(patient_window))
    )

    # Each day explodes to one row per facility. Keep its totals on the first to avoid double counting.
    is_first = zeroifnull("position") == 0
    return (
        sessionized.select(
            "*", posexplode_outer("facilities_of_day").alias("position", "facility")
        )
        .withColumns(
            {name: when(is_first, col(name)) for name in ("admissions", "total_cost")}
        )
        .groupBy("id_paciente", "episode")
        .agg(
            F.min("episode_id").alias("episode_id"),
            F.min("started_on").alias("started_on"),
            F.max("ended_on").alias("ended_on"),
            F.max("died").alias("died"),
            count_distinct("facility").alias("facilities"),
            *sum_measures("admissions", "total_cost"),
        )
        .drop("episode")
    )


def bed_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Compute bed-days, peak census and occupancy per facility and month.

    Each stay emits a +1 event on its first day and a -1 event after its last. A running sum of
    these deltas gives the census, so a stay needs only two rows regardless of its length.
    """
    tables = open_tables(spark, source)
    admission_date = col("dt_internacao")
    length_of_stay = col("nu_dias_permanencia")
    bed_deltas = stack(
        lit(2),
        admission_date,
        lit(1),
        date_add(admission_date, length_of_stay),
        lit(-1),
    )
    facility_window = Window.partitionBy("id_estabelecimento").orderBy("day")
    census_intervals = (
        tables.admissions.filter(length_of_stay > 0)
        .select("id_estabelecimento", bed_deltas.alias("day", "change"))
        .groupBy("id_estabelecimento", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("beds", F.sum("change").over(facility_window))
        .withColumn("last_day", date_sub(lead("day").over(facility_window), 1))
        .filter(col("beds") > 0)
    )

    public_beds = tables.facilities.select("id_estabelecimento", "nu_leitos_sus")
    month_end = last_day("month")
    overlap_start = greatest("day", "month")
    overlap_end = least("last_day", month_end)
    capacity = when(
        col("nu_leitos_sus") > 0, col("nu_leitos_sus") * dayofmonth(month_end)
    )
    return (
        census_intervals.withColumn(
            "month", explode_months(col("day"), col("last_day"))
        )
        .groupBy("id_estabelecimento", "month")
        .agg(
            F.sum(col("beds") * (datediff(overlap_end, overlap_start) + 1)).alias(
                "bed_days"
            ),
            F.max("beds").alias("peak_beds"),
            min_by(overlap_start, struct(-col("beds"), overlap_start)).alias(
                "peak_day"
            ),
        )
        .join(broadcast_if_small(public_beds), "id_estabelecimento")
        .withColumn("occupancy", col("bed_days") / capacity)
        .drop("nu_leitos_sus")
    )
