"""Loads batches of admission events into a warehouse with exactly-once semantics.

A ledger of event ids is committed atomically with the rows that the events produce. Events already
in the ledger, whether resent or replayed after an interruption, are skipped.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from sanimart.loading.corrections import (
    apply_updates_in_order,
    with_defaults,
    with_synced_death_flag,
)
from sanimart.loading.facts import append_admissions, stage_corrections
from sanimart.loading.keys import last_key, with_surrogate_keys
from sanimart.loading.validation import (
    BROKEN_RULES,
    filter_valid_rows,
    validate_rows,
    quarantine_table_name,
    rejected,
)
from sanimart.model import (
    ADMISSION_COLUMNS,
    ADMISSION_FIELDS,
    ADMISSIONS,
    EVENTS,
    INSERT,
    UPDATE,
)
from sanimart.operators.concurrency import run_concurrently
from sanimart.operators.joins import lookup_join, broadcast_if_small, without
from sanimart.operators.reshaping import deduplicate_by_id, overall
from sanimart.plans import rules
from sanimart.sources.scratch import discarding_scratch, materialize
from sanimart.sources.store import Load
from sanimart.sources.warehouse import Warehouse

LEDGER = "event_ledger"
REJECTED_EVENTS = quarantine_table_name(EVENTS)
FIRST_REJECTIONS = "first_rejections"
APPLIED_UPDATES = "applied_updates"
ORIGINAL_OUTCOMES = "outcomes_before_updates"

MERGE_WATERMARK = "merged_until"
LAST_ORIGINAL_KEY = "last_original_admission"

INSERTED = "inserted"
UPDATED = "updated"
REJECTED = "rejected"
ADMISSION_KEY = ADMISSIONS.key


def filter_inserts(events: DataFrame) -> DataFrame:
    return events.filter(col("tp_operacao") == INSERT)


def filter_updates(events: DataFrame) -> DataFrame:
    return events.filter(col("tp_operacao") == UPDATE)


@discarding_scratch()
def register_inserts(warehouse: Warehouse, events: DataFrame) -> None:
    """Appends the batch's new, valid inserts and quarantines the invalid ones."""
    validated = judge_new_events(warehouse, filter_inserts(events))
    if _is_noop_batch(warehouse, validated):
        return
    with warehouse.load() as load:
        append_admissions(load, take_inserts(load, validated, warehouse.outcomes))
        _quarantine_rejected_events(load, validated)


@discarding_scratch()
def apply_updates(warehouse: Warehouse, events: DataFrame) -> None:
    """Applies the batch's new, valid updates to admissions and quarantines the invalid ones."""
    targets = _find_update_targets(warehouse, events)
    validated = judge_new_events(warehouse, filter_updates(events), targets)
    if _is_noop_batch(warehouse, validated):
        return
    with warehouse.load() as load:
        stage_corrections(
            load, *take_updates(load, validated, targets, warehouse.outcomes)
        )
        _quarantine_rejected_events(load, validated)


class FeedLookups(NamedTuple):
    """The admissions targeted by a feed's updates, and the parent keys for foreign key checks."""

    targets: DataFrame
    parents: rules.ParentKeys


def build_feed_lookups(warehouse: Warehouse, feed: DataFrame) -> FeedLookups:
    """Scans the large stored tables once to build lookups for all increments of a feed.

    The result is valid until corrections are merged into the admissions table: an increment
    modifies no table that events reference, and does not rewrite the original admission files.
    """
    targets = _find_original_targets(warehouse, feed)
    parents = rules.resolve_large_parents(
        _with_target_keys(feed), _get_parent_keys(warehouse, targets)
    )
    return FeedLookups(targets, parents)


@discarding_scratch()
def merge_increment(
    warehouse: Warehouse,
    events: DataFrame,
    until: str,
    lookups: FeedLookups | None = None,
) -> None:
    """Applies inserts and updates in a single load, and records `until` as the watermark.

    Updates may only target admissions stored before the first merge. The producer cannot know the
    surrogate keys assigned here, so an update that happens to match one refers to a different
    admission. `lookups`, if given, must be built from a feed that contains these events.
    """
    targets, parents = lookups or build_feed_lookups(warehouse, events)
    with warehouse.load() as load:
        if load.progress(LAST_ORIGINAL_KEY) is None:
            max_target_key = targets.agg(F.max(ADMISSION_KEY)).first()[0]
            load.record(
                LAST_ORIGINAL_KEY, last_key(load, ADMISSIONS, known_key=max_target_key)
            )
        validated = judge_new_events(warehouse, events, targets, parents)
        if _is_noop_batch(warehouse, validated):
            return
        inserted, corrections = run_concurrently(
            partial(take_inserts, load, validated, warehouse.outcomes),
            partial(take_updates, load, validated, targets, warehouse.outcomes),
        )
        append_admissions(load, inserted)
        stage_corrections(load, *corrections)
        _quarantine_rejected_events(load, validated)
        load.record(MERGE_WATERMARK, until)


@discarding_scratch()
def retry_inserts(warehouse: Warehouse) -> None:
    """Revalidates quarantined inserts, and moves those that now pass into the admissions table.

    The rest stay quarantined with their current violations. `first_rejections` keeps the
    violations from the first attempt.
    """
    quarantine = warehouse.read(REJECTED_EVENTS)
    pending_inserts = filter_inserts(quarantine)
    validated = materialize(
        _validate_events(warehouse, pending_inserts.drop(BROKEN_RULES))
    )
    prior_violations = pending_inserts.select(EVENTS.key, BROKEN_RULES)
    first_rejections = materialize(
        warehouse.unseen(FIRST_REJECTIONS, prior_violations, EVENTS.key)
    )
    changes = first_rejections.union(
        validated.select(prior_violations.columns).subtract(prior_violations)
    )
    if warehouse.has(FIRST_REJECTIONS) and changes.isEmpty():
        return
    with warehouse.load() as load:
        append_admissions(load, take_inserts(load, validated, warehouse.outcomes))
        non_inserts = quarantine.filter(~col("tp_operacao").eqNullSafe(INSERT))
        load.replace(REJECTED_EVENTS, non_inserts.unionByName(rejected(validated)))
        load.append(FIRST_REJECTIONS, first_rejections)


def _find_update_targets(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Returns the stored admissions targeted by a batch's updates, each with its file path.

    This is the batch's only scan of the table. Unknown targets, the rows to correct and the
    partitions to rewrite are all derived from the result.
    """
    keys = materialize(filter_updates(events).select(ADMISSION_KEY).dropna().distinct())
    in_key_range = col(ADMISSION_KEY).between(
        *keys.agg(F.min(ADMISSION_KEY), F.max(ADMISSION_KEY)).first()
    )
    candidates = warehouse.located(ADMISSIONS.name).filter(in_key_range)
    return materialize(
        candidates.join(broadcast_if_small(keys), ADMISSION_KEY, "left_semi")
    )


def _find_original_targets(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Returns the update targets stored before the first merge, or all if no merge has run yet."""
    max_key = warehouse.progress(LAST_ORIGINAL_KEY)
    return _find_update_targets(
        warehouse,
        events if max_key is None else events.filter(col(ADMISSION_KEY) <= max_key),
    )


def judge_new_events(
    warehouse: Warehouse,
    events: DataFrame,
    targets: DataFrame | None = None,
    parents: rules.ParentKeys | None = None,
) -> DataFrame:
    """Returns deduplicated events not yet in the ledger, with the rules their own values violate.

    `targets` are the admissions that updates may modify; insert-only batches can omit it. Foreign
    keys are checked against `parents` if given, and otherwise against the stored tables.
    """
    validated = deduplicate_by_id(
        _validate_events(warehouse, events, targets, parents), EVENTS.key
    )
    if warehouse.has(LEDGER):
        # Event ids increase over time, so this lower bound lets Parquet skip older ledger data.
        is_recent = col(EVENTS.key) >= overall(events, F.min(EVENTS.key))
        validated = without(
            validated, warehouse.read(LEDGER).filter(is_recent).select(EVENTS.key)
        )
    return materialize(validated)


def _get_parent_keys(
    warehouse: Warehouse, targets: DataFrame | None
) -> rules.ParentKeys:
    parents = rules.get_parent_keys(EVENTS, warehouse)
    return (
        parents
        if targets is None
        else parents | {ADMISSION_KEY: targets.select(ADMISSION_KEY)}
    )


def _with_target_keys(events: DataFrame) -> DataFrame:
    """Sets the admission key to null on all events except updates."""
    return events.withColumn(
        ADMISSION_KEY, when(col("tp_operacao") == UPDATE, col(ADMISSION_KEY))
    )


def _validate_events(
    warehouse: Warehouse,
    events: DataFrame,
    targets: DataFrame | None = None,
    parents: rules.ParentKeys | None = None,
) -> DataFrame:
    operation = col("tp_operacao")
    parents = parents or _get_parent_keys(warehouse, targets)
    null_violations = rules.event_null_violations(ADMISSION_FIELDS)
    if targets is not None:
        events = _with_target_keys(events)
        null_violations[ADMISSION_KEY] = (operation == UPDATE) & col(
            ADMISSION_KEY
        ).isNull()
    operation_violations = {"tp_operacao": ~operation.isin(INSERT, UPDATE)}
    return validate_rows(
        events, EVENTS, parents, null_violations, operation=operation_violations
    )


def _is_noop_batch(warehouse: Warehouse, judged: DataFrame) -> bool:
    return warehouse.has(LEDGER) and judged.isEmpty()


def _append_to_ledger(load: Load, events: DataFrame, action: str) -> None:
    ledger_cols = [
        EVENTS.key,
        ADMISSION_KEY,
        "tp_operacao",
        "id_lote",
        "vl_total_internacao",
    ]
    load.append(LEDGER, events.select(*ledger_cols, lit(action).alias("action")))


def _quarantine_rejected_events(load: Load, judged: DataFrame) -> None:
    _append_to_ledger(
        load, load.append_now(REJECTED_EVENTS, rejected(judged)), REJECTED
    )


def take_inserts(load: Load, judged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Records valid inserts in the ledger and returns the resulting admissions.

    Each gets defaults, a load timestamp, a synced death flag and a surrogate key in event order.
    """
    enriched = with_synced_death_flag(
        with_defaults(filter_inserts(filter_valid_rows(judged))), outcomes
    )
    loaded_at = col("dt_recebimento").alias("dt_carga_etl")
    admissions = enriched.select(
        EVENTS.key, "tp_operacao", "id_lote", *ADMISSION_COLUMNS, loaded_at
    )
    keyed = with_surrogate_keys(load, admissions, [EVENTS.key], ADMISSIONS)
    _append_to_ledger(load, keyed, INSERTED)
    return keyed


def take_updates(
    load: Load, judged: DataFrame, targets: DataFrame, outcomes: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Records valid updates in the ledger and returns the corrected rows and their partitions.

    Each admission's full update history is reapplied so that late-arriving updates take effect in
    order. This is idempotent for every column except the death flag, which can depend on the
    outcome and flag from before the first update. Those two values are saved and restored first.
    """
    valid_updates = filter_updates(filter_valid_rows(judged))
    applied_updates = load.read(APPLIED_UPDATES) if load.has(APPLIED_UPDATES) else None
    new_updates = load.append_now(
        APPLIED_UPDATES,
        valid_updates.select(EVENTS.key, ADMISSION_KEY, *ADMISSION_COLUMNS, "ls_nulas"),
    )
    affected_keys = materialize(new_updates.select(ADMISSION_KEY).distinct())

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(affected_keys), ADMISSION_KEY, "left_semi")

    history = new_updates
    existing = filter_affected(targets)
    saved_original = lit(None)
    if applied_updates is not None:
        prior_updates = lookup_join(
            applied_updates, affected_keys, ADMISSION_KEY, EVENTS.key, how="left_semi"
        )
        history = history.unionByName(prior_updates)
        existing = existing.join(
            filter_affected(load.read(ORIGINAL_OUTCOMES)), ADMISSION_KEY, "left"
        )
        saved_original = col("original")
    original = coalesce(saved_original, struct("id_desfecho", "fl_obito"))
    restored = existing.select(
        *ADMISSIONS.columns,
        "_file",
        original.alias("original"),
        saved_original.isNull().alias("first_time")
    ).withColumns({name: col("original")[name] for name in ("id_desfecho", "fl_obito")})
    corrected = materialize(apply_updates_in_order(restored, history, outcomes))

    load.append(
        ORIGINAL_OUTCOMES,
        corrected.filter("first_time").select(ADMISSION_KEY, "original"),
    )
    _append_to_ledger(load, valid_updates, UPDATED)
    partitions = load.store.folders_holding(ADMISSIONS.name, corrected)
    return corrected.select(ADMISSIONS.columns), partitions


def count_applied_updates(warehouse: Warehouse) -> DataFrame:
    """Returns the `updates_applied` count and `last_event` id for each updated admission."""
    return (
        read_ledger_entries(warehouse, UPDATED)
        .groupBy(ADMISSION_KEY)
        .agg(count("*").alias("updates_applied"), F.max(EVENTS.key).alias("last_event"))
    )


def get_inserted_admissions(warehouse: Warehouse) -> DataFrame:
    """Returns the stored admissions created by insert events, each with its `id_evento`."""
    entries = read_ledger_entries(warehouse, INSERTED)
    recent_admissions = warehouse.admissions.filter(
        col(ADMISSION_KEY) >= overall(entries, F.min(ADMISSION_KEY))
    )
    return recent_admissions.join(broadcast_if_small(entries), ADMISSION_KEY).select(
        EVENTS.key, *ADMISSIONS.columns
    )


def read_ledger_entries(warehouse: Warehouse, action: str) -> DataFrame:
    return (
        warehouse.read(LEDGER)
        .filter(col("action") == action)
        .select(EVENTS.key, ADMISSION_KEY)
    )
