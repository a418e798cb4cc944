"""Streaming aggregations that maintain running totals and latest values for admissions and indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    explode,
    size,
    struct,
)

from sanimart.functions.dates import week_start
from sanimart.model import ADMISSIONS, INDICATOR_EXTRACT, LOW_COVERAGE
from sanimart.operators.joins import broadcast_if_small
from sanimart.plans.diseases import filter_by_disease_flag
from sanimart.plans.figures import SEWAGE_VARIABLE, parse_indicator_lines
from sanimart.plans.geography import with_municipality
from sanimart.plans.measures import admission_year, death_count, standard_aggregates
from sanimart.plans.snapshots import COVERAGE, MUNICIPALITY_YEAR, yearly_band_labels
from sanimart.reports.load_control import loads_by_month
from sanimart.sources.scratch import materialize
from sanimart.sources.warehouse import open_tables, open_warehouse
from sanimart.streaming.feeds import (
    DEFAULT_BATCH_BYTES,
    DEFAULT_BATCHES,
    BatchSize,
    StreamJob,
)

CASE_COLUMNS = ("id_cid10_categoria", "id_municipio", "dt_internacao", "fl_obito")


def _create_stream_job(
    spark: SparkSession,
    source: str,
    target: str | None,
    name: str,
    batch_size: BatchSize,
) -> StreamJob:
    return StreamJob(
        name, open_tables(spark, source), open_warehouse(spark, target), batch_size
    )


def stream_load_control(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Maintain the row count and latest load time for each load month."""
    job = _create_stream_job(
        spark, source, target, "live_load_control", BatchSize(batches, batch_bytes)
    )
    return job.keep_current(loads_by_month(job.arrivals(ADMISSIONS, ["dt_carga_etl"])))


def stream_chronic_mortality(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Maintain chronic-disease admissions, cost and deaths by state, year and coverage band."""
    job = _create_stream_job(
        spark, source, target, "live_chronic_mortality", BatchSize(batches, batch_bytes)
    )
    bands = yearly_band_labels(job.feeds.snapshots, job.feeds.bands)
    bands_with_state = materialize(
        with_municipality(bands, job.feeds.municipalities, "co_uf")
    )
    admissions = job.arrivals(ADMISSIONS, [*CASE_COLUMNS, "vl_total_internacao"])
    totals_by_band = (
        filter_by_disease_flag(admissions, job.feeds.diseases, "chronic")
        .withColumn("year", admission_year())
        .join(broadcast_if_small(bands_with_state), MUNICIPALITY_YEAR)
        .groupBy("co_uf", "year", "ds_nivel")
        .agg(*standard_aggregates())
        .withColumn("death_rate", col("deaths") / col("admissions"))
    )
    return job.keep_current(totals_by_band)


def stream_notifiable_windows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    weeks: int = 4,
) -> DataFrame:
    """Maintain notifiable-disease case counts per state in windows of `weeks` weeks, sliding weekly.

    Windows are computed on dates, so they don't depend on the time zone. The exact distinct count of
    municipalities uses a set per window, whose size is bounded by the state's municipalities.
    """
    job = _create_stream_job(
        spark,
        source,
        target,
        "live_notifiable_windows",
        BatchSize(batches, batch_bytes),
    )
    admissions = job.arrivals(ADMISSIONS, CASE_COLUMNS)
    cases = filter_by_disease_flag(admissions, job.feeds.diseases, "notifiable")
    window_starts = array(
        *(date_sub(week_start("dt_internacao"), 7 * offset) for offset in range(weeks))
    )
    windows = (
        with_municipality(cases, job.feeds.municipalities, "co_uf")
        .withColumn("window_start", explode(window_starts))
        .groupBy("co_uf", "window_start")
        .agg(
            date_add("window_start", 7 * weeks).alias("window_end"),
            count("*").alias("cases"),
            death_count(),
            size(collect_set("id_municipio")).cast("bigint").alias("municipalities"),
        )
    )
    return job.keep_current(windows, key=["co_uf", "window_start"])


def stream_latest_coverage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Maintain each municipality's latest sewage coverage as indicator values and revisions arrive.

    Records are ordered by reference period, then by receipt, so a late revision of an older period
    doesn't replace a newer period's value.
    """
    job = _create_stream_job(
        spark, source, target, "live_coverage", BatchSize(batches, batch_bytes)
    )
    latest_record = F.max(
        struct("dt_referencia", "dt_recebimento", "id_linha", COVERAGE)
    )
    latest_coverage = (
        parse_indicator_lines(
            job.arrivals(INDICATOR_EXTRACT), job.feeds.municipalities, [SEWAGE_VARIABLE]
        )
        .filter(col("reject_reason").isNull())
        .groupBy("id_municipio")
        .agg(
            latest_record.dt_referencia.alias("dt_referencia"),
            latest_record[COVERAGE].alias("coverage"),
            latest_record.id_linha.alias("id_linha"),
            (latest_record[COVERAGE] < LOW_COVERAGE).alias("low_coverage"),
        )
    )
    return job.keep_current(latest_coverage, key=["id_municipio"])
