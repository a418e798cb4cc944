"""Batch jobs that insert into, update and repair the admissions table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    substring_index,
    transform,
    when,
)

from sanimart.functions.dates import timestamp_ntz_literal
from sanimart.functions.text import first_matching_label
from sanimart.loading import events
from sanimart.loading.corrections import with_synced_death_flag
from sanimart.loading.facts import (
    add_missing_rows,
    append_admissions,
    merge_corrections,
)
from sanimart.loading.increments import split_into_increments
from sanimart.loading.validation import BROKEN_RULES, rejected
from sanimart.model import ADMISSIONS, EVENTS, PATIENTS
from sanimart.operators.joins import lookup_join, broadcast_if_small
from sanimart.operators.reshaping import union_all
from sanimart.plans.measures import (
    admission_count,
    admission_year,
    money_or_zero,
    total_cost,
)
from sanimart.sources.scratch import discarding_scratch, materialize
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import Warehouse, open_warehouse

ADMISSION_KEY = ADMISSIONS.key
BATCH_VERDICTS = "batch_verdicts"
BATCH_VIOLATIONS = "batch_violations"
PENDING_BATCH_ROWS = "unwritten_batch_rows"


def register_admissions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the feed's valid inserts to the admissions table and return all inserted admissions.

    New rows get default values, sequential keys in event order, their receipt time as load time and
    their outcome's death flag. Invalid inserts are rejected individually with their rule violations.
    """
    feeds = SourceFolder(spark, source)
    warehouse = open_warehouse(spark, target, feeds)
    events.register_inserts(warehouse, feeds.events)
    return events.get_inserted_admissions(warehouse)


def validated_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each batch of inserts atomically and return the validation result of every batch.

    The invalid rows of rejected batches are listed in `batch_violations`. A rejected batch is kept
    and revalidated on the next run, so it loads once the cause, such as a missing facility, is fixed.
    A committed batch is closed: its late-arriving rows count toward `rows_offered`, but are listed
    as `late:id_lote` instead of being written.
    """
    feeds = SourceFolder(spark, source)
    warehouse = open_warehouse(spark, target, feeds)
    inserts = events.filter_inserts(feeds.events)
    if warehouse.has(PENDING_BATCH_ROWS):
        inserts = inserts.unionByName(warehouse.read(PENDING_BATCH_ROWS))
    validated = events.judge_new_events(warehouse, inserts)

    verdicts = materialize(_compute_batch_verdicts(warehouse, validated))
    batch_status = verdicts.select("id_lote", "closed", "loads")
    with_status = lookup_join(validated, batch_status, "id_lote", spread_by=EVENTS.key)
    late_violations = array_append(coalesce(BROKEN_RULES, array()), "late:id_lote")
    violations = (
        when(col("closed"), late_violations)
        .otherwise(col(BROKEN_RULES))
        .alias(BROKEN_RULES)
    )
    with warehouse.load() as load:
        accepted = with_status.filter("loads")
        append_admissions(load, events.take_inserts(load, accepted, warehouse.outcomes))
        load.upsert(BATCH_VERDICTS, verdicts.drop("closed", "loads"), ["id_lote"])
        load.replace(
            PENDING_BATCH_ROWS, with_status.filter(~col("loads")).select(EVENTS.columns)
        )
        load.replace(
            BATCH_VIOLATIONS, rejected(with_status.select(*EVENTS.columns, violations))
        )
    return warehouse.read(BATCH_VERDICTS)


def _compute_batch_verdicts(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    """Compute the validation result of each batch with new rows, including its rows in the ledger.

    `closed` is true if any of the batch is already written, and `loads` if it should be written now.
    """
    is_invalid = col("bad")
    is_written = col("written")
    rows = validated.withColumns(
        {"bad": col(BROKEN_RULES).isNotNull(), "written": lit(False)}
    )
    if warehouse.has(events.LEDGER):
        batch_ids = materialize(validated.select("id_lote").distinct())
        ledger_inserts = events.filter_inserts(warehouse.read(events.LEDGER))
        previous_rows = (
            lookup_join(
                ledger_inserts,
                batch_ids,
                "id_lote",
                spread_by=EVENTS.key,
                how="left_semi",
            )
            .groupBy(EVENTS.key, "id_lote", "vl_total_internacao")
            .agg(bool_or(col("action") == events.INSERTED).alias("written"))
        )
        rows = union_all([rows, previous_rows.withColumn("bad", ~is_written)])

    is_closed = bool_or(is_written)
    cost = col("vl_total_internacao")
    should_load = ~is_closed & ~bool_or(is_invalid)
    cost_written = when(should_load, F.sum(cost)).otherwise(
        F.sum(when(is_written, cost))
    )
    return rows.groupBy("id_lote").agg(
        count("*").alias("rows_offered"),
        count_if(is_invalid).alias("bad_rows"),
        F.min(when(is_invalid, col(EVENTS.key))).alias("first_bad_event"),
        (is_closed | should_load).alias("committed"),
        when(should_load, count("*"))
        .otherwise(count_if(is_written))
        .alias("rows_written"),
        money_or_zero(cost_written).alias("cost_written"),
        is_closed.alias("closed"),
        should_load.alias("loads"),
    )


def retry_rejected_admissions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Register inserts, load late-arriving patient records, and retry the rejected inserts.

    A target that has no patients yet is seeded with those created before `first_cutoff`. Returns
    each insert's `status`, its invalid columns on the first and last attempts, and its assigned key.
    """
    feeds, warehouse = SourceFolder(spark, source), open_warehouse(spark, target)
    if not warehouse.holds(PATIENTS):
        created_at = col("dt_criacao")
        with warehouse.load() as load:
            initial_patients = feeds.patients.filter(
                created_at.isNull() | (created_at < timestamp_ntz_literal(first_cutoff))
            )
            load.replace(PATIENTS.name, initial_patients)
    warehouse = open_warehouse(spark, warehouse.root, feeds)
    events.register_inserts(warehouse, feeds.events)
    add_missing_rows(warehouse, PATIENTS, feeds.patients)
    events.retry_inserts(warehouse)

    def read_rejections(table: str, output_col: str) -> DataFrame:
        invalid_columns = transform(
            BROKEN_RULES, lambda rule: substring_index(rule, ":", -1)
        )
        column_list = array_join(array_sort(array_distinct(invalid_columns)), ",")
        return warehouse.read(table).withColumn(output_col, column_list)

    rejected_inserts = events.filter_inserts(
        read_rejections(events.REJECTED_EVENTS, "open_faults")
    ).drop(ADMISSION_KEY)
    status_conditions = {
        "refused": col(ADMISSION_KEY).isNull(),
        "loaded": col("first_faults").isNull(),
    }
    return (
        union_all(
            [events.read_ledger_entries(warehouse, events.INSERTED), rejected_inserts]
        )
        .join(
            broadcast_if_small(
                read_rejections(events.FIRST_REJECTIONS, "first_faults")
            ),
            EVENTS.key,
            "left",
        )
        .withColumn(
            "status",
            first_matching_label(status_conditions, otherwise="loaded_on_retry"),
        )
        .select(EVENTS.key, "status", "first_faults", "open_faults", ADMISSION_KEY)
    )


def update_admissions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the feed's updates in event order and return every admission with its update count.

    An update is rejected in full if it matches no stored admission or would itself violate a rule.
    Updated admissions have their death flag synced; all others are left unchanged.
    """
    feeds = SourceFolder(spark, source)
    warehouse = open_warehouse(spark, target, feeds)
    events.apply_updates(warehouse, feeds.events)
    merge_corrections(warehouse)

    with_counts = warehouse.admissions.join(
        broadcast_if_small(events.count_applied_updates(warehouse)),
        ADMISSION_KEY,
        "left",
    )
    return with_counts.drop("last_event").fillna({"updates_applied": 0})


def merge_admission_changes(
    spark: SparkSession, source: str, target: str | None = None, steps: int = 3
) -> DataFrame:
    """Merge inserts and updates incrementally, then aggregate the result by municipality and year.

    Each of the `steps` increments is committed together with its watermark, from which a later run
    resumes. Year partitions that contain corrected admissions are rewritten once, at the end.
    """
    feeds = SourceFolder(spark, source)
    warehouse = open_warehouse(spark, target, feeds)
    merge_feed(warehouse, feeds.events, steps)
    return (
        with_change_flags(warehouse)
        .groupBy("id_municipio", admission_year())
        .agg(
            admission_count(),
            total_cost(),
            F.sum("nu_dias_permanencia").alias("total_stay"),
            count_if(events.INSERTED).alias("inserted"),
            count_if(events.UPDATED).alias("updated"),
        )
    )


def merge_feed(warehouse: Warehouse, feed: DataFrame, steps: int) -> None:
    with discarding_scratch():
        lookups = events.build_feed_lookups(warehouse, feed)
        for increment, watermark in split_into_increments(
            feed, steps, warehouse.progress(events.MERGE_WATERMARK)
        ):
            events.merge_increment(warehouse, increment, watermark, lookups)
    merge_corrections(warehouse)


def with_change_flags(warehouse: Warehouse) -> DataFrame:
    """Return every admission with flags for whether an event `inserted` or `updated` it."""
    actions = (events.INSERTED, events.UPDATED)
    change_flags = (
        warehouse.read(events.LEDGER)
        .groupBy(ADMISSION_KEY)
        .agg(*(bool_or(col("action") == action).alias(action) for action in actions))
    )
    return warehouse.admissions.join(
        broadcast_if_small(change_flags), ADMISSION_KEY, "left"
    )


def sync_death_flag(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recompute every stored death flag from its outcome and return the values before and after.

    Loads sync only the rows that they write, so run this after an outcome is edited. Only year
    partitions that contain an incorrect flag are rewritten.
    """
    warehouse = open_warehouse(spark, target, SourceFolder(spark, source))
    merge_corrections(warehouse)
    stored_admissions = warehouse.admissions
    outcomes = warehouse.outcomes

    def sync_flags(admissions: DataFrame) -> DataFrame:
        death_flag = col("fl_obito")
        synced = with_synced_death_flag(
            admissions.withColumn("flag_before", death_flag), outcomes
        )
        return synced.withColumn("changed", ~death_flag.eqNullSafe(col("flag_before")))

    with warehouse.load() as load:
        load.rewrite(
            ADMISSIONS.name,
            affected=lambda admissions: sync_flags(admissions).filter("changed"),
            change=sync_flags,
            partition=admission_year(),
        )
    return sync_flags(stored_admissions).select(
        ADMISSION_KEY, "id_desfecho", "flag_before", "fl_obito", "changed"
    )
