"""Streaming jobs that load admission inserts, apply updates and flag duplicate authorisations."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, rtrim, xxhash64

from sanimart.loading import events
from sanimart.loading.facts import get_possibly_corrected_admissions
from sanimart.model import ADMISSIONS, EVENTS
from sanimart.operators.joins import lookup_join, broadcast_if_small, without
from sanimart.plans.measures import money_or_zero
from sanimart.sources.scratch import materialize, create_scratch_folder
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import Warehouse, open_warehouse
from sanimart.streaming.feeds import (
    DEFAULT_BATCH_BYTES,
    DEFAULT_BATCHES,
    BatchSize,
    StreamJob,
)

SEEN_AUTHORISATIONS = "seen_authorisations"
DUPLICATE_WARNINGS = "repeated_authorisations"
AUTHORISATION_BUCKETS = 16


def _create_stream_job(
    spark: SparkSession,
    source: str,
    target: str | None,
    name: str,
    batch_size: BatchSize,
) -> StreamJob:
    feeds = SourceFolder(spark, source)
    return StreamJob(name, feeds, open_warehouse(spark, target, feeds), batch_size)


def stream_admissions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Load insert events exactly once as their files arrive, and return the inserted admissions."""
    job = _create_stream_job(
        spark, source, target, "inserts", BatchSize(batches, batch_bytes)
    )
    job.catch_up(events.filter_inserts(job.arrivals(EVENTS)), events.register_inserts)
    return events.get_inserted_admissions(job.warehouse)


def stream_admission_updates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Apply update events, tolerating late or duplicate delivery, and return the corrected admissions.

    Each batch upserts into `corrected_admissions`, which warehouse readers see immediately. The year
    partitions are rewritten by the next batch job, or on demand by `facts.merge_corrections`.
    """
    job = _create_stream_job(
        spark, source, target, "updates", BatchSize(batches, batch_bytes)
    )
    job.catch_up(events.filter_updates(job.arrivals(EVENTS)), events.apply_updates)
    update_counts = events.count_applied_updates(job.warehouse)
    return (
        get_possibly_corrected_admissions(job.warehouse)
        .join(broadcast_if_small(update_counts), ADMISSIONS.key)
        .drop("dt_carga_etl")
    )


def stream_repeated_aih(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Flag inserts whose authorisation number (AIH) is already stored or appeared earlier in the feed."""
    job = _create_stream_job(
        spark, source, target, DUPLICATE_WARNINGS, BatchSize(batches, batch_bytes)
    )
    columns = [EVENTS.key, "tp_operacao", "co_aih", "vl_total_internacao"]
    tracker = DuplicateAuthorisationTracker(job.warehouse.admissions)
    try:
        job.catch_up(events.filter_inserts(job.arrivals(EVENTS, columns)), tracker.warn)
    finally:
        tracker.scratch.discard()
    return job.warehouse.read(DUPLICATE_WARNINGS)


def _bucket() -> Column:
    return pmod(xxhash64("co_aih"), lit(AUTHORISATION_BUCKETS)).alias("bucket")


def _filter_valid_authorisations(df: DataFrame) -> DataFrame:
    """Right-trim authorisation numbers and drop empty or all-zero ones, which are placeholders."""
    return df.withColumn("co_aih", rtrim("co_aih")).filter(col("co_aih").rlike("[^0]"))


class DuplicateAuthorisationTracker:
    """Counts the records per authorisation number during one run of the stream.

    Admissions are scanned once, on the first batch. Their counts, the seen inserts and the warnings
    are all hash-partitioned by authorisation number, so a batch reads only the buckets it needs.
    """

    def __init__(self, admissions: DataFrame):
        self._admissions = admissions
        self.scratch = create_scratch_folder(admissions.sparkSession, "numbers")

    @cached_property
    def _stored(self) -> DataFrame:
        folder = f"{self.scratch.path}/counts"
        valid_df = _filter_valid_authorisations(self._admissions)
        counts = valid_df.groupBy("co_aih").agg(
            count("*").alias("stored_rows"), _bucket()
        )
        counts.sortWithinPartitions("bucket", "co_aih").write.partitionBy(
            "bucket"
        ).parquet(folder)
        return counts.sparkSession.read.schema(counts.schema).parquet(folder)

    def warn(self, warehouse: Warehouse, inserts: DataFrame) -> None:
        """Upsert duplicate warnings for a batch. Redelivered events don't count as duplicates."""
        columns = [EVENTS.key, "co_aih", "vl_total_internacao"]
        new_inserts = all_inserts = materialize(
            _filter_valid_authorisations(inserts).select(columns).distinct()
        )
        batch_keys = new_inserts.select("co_aih").distinct()
        buckets = [
            row.bucket for row in new_inserts.select(_bucket()).distinct().collect()
        ]
        if warehouse.has(SEEN_AUTHORISATIONS):
            seen = warehouse.read_parts(SEEN_AUTHORISATIONS, buckets)
            prior_inserts = materialize(
                lookup_join(seen, batch_keys, "co_aih", EVENTS.key, how="left_semi")
            )
            new_inserts = without(new_inserts, prior_inserts.select(EVENTS.key))
            all_inserts = new_inserts.unionByName(prior_inserts)

        insert_stats = all_inserts.groupBy("co_aih").agg(
            count("*").alias("inserted_rows"),
            F.min(EVENTS.key).alias("first_event"),
            F.max(EVENTS.key).alias("last_event"),
            money_or_zero(F.sum("vl_total_internacao")).alias("inserted_cost"),
        )
        stored_counts = self._stored.filter(col("bucket").isin(buckets))
        warnings = materialize(
            insert_stats.join(
                stored_counts.join(
                    broadcast_if_small(batch_keys), "co_aih", "left_semi"
                ),
                "co_aih",
                "left",
            )
            .fillna({"stored_rows": 0})
            .filter(col("inserted_rows") + col("stored_rows") > 1)
            .select(*insert_stats.columns[:2], "stored_rows", *insert_stats.columns[2:])
        )
        with warehouse.load() as load:
            load.append(SEEN_AUTHORISATIONS, new_inserts, _bucket())
            load.upsert(DUPLICATE_WARNINGS, warnings, ["co_aih"], _bucket())
