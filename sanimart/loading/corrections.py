"""Transformations that apply insert and update events to admissions, without any table I/O."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from sanimart.model import ADMISSION_COLUMNS, ADMISSION_FIELDS, ADMISSIONS, Field
from sanimart.operators.joins import lookup_join, broadcast_if_small
from sanimart.plans.rules import is_explicit_null

ADMISSION_KEY = ADMISSIONS.key


def with_defaults(inserts: DataFrame) -> DataFrame:
    """Fills in defaults for columns that an insert omits. Explicit nulls are preserved."""

    def value_or_default(field: Field) -> Column:
        default = lit(field.default).cast(field.type)
        return when(~is_explicit_null(field.name), coalesce(field.name, default))

    default_fields = (field for field in ADMISSION_FIELDS if field.default is not None)
    return inserts.withColumns(
        {field.name: value_or_default(field) for field in default_fields}
    )


def with_synced_death_flag(
    admissions: DataFrame, outcomes: DataFrame, outcome_id: Column | None = None
) -> DataFrame:
    """Copies the outcome's death flag, even if null. Rows with no matching outcome keep theirs."""
    outcome_id = col("id_desfecho") if outcome_id is None else outcome_id
    outcome_flags = outcomes.selectExpr(
        "id_desfecho AS _outcome", "fl_obito AS _outcome_flag"
    )
    synced_flag = when(col("_outcome").isNull(), col("fl_obito")).otherwise(
        col("_outcome_flag")
    )
    return (
        admissions.join(
            broadcast_if_small(outcome_flags), outcome_id == col("_outcome"), "left"
        )
        .withColumn("fl_obito", synced_flag)
        .drop(*outcome_flags.columns)
    )


def apply_updates_in_order(
    admissions: DataFrame, updates: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Applies updates in `id_evento` order and returns only the admissions that have updates.

    Instead of replaying updates one by one, each column takes its value from the highest event id
    that sets it. This aggregation reduces map-side no matter how many updates an admission has,
    and is independent of arrival order.
    """
    event_id = col("id_evento")

    def latest_assignment(column: str) -> Column:
        is_assigned = col(column).isNotNull() | is_explicit_null(column)
        assignment = struct(event_id.alias("event"), col(column).alias("value"))
        return F.max(when(is_assigned, assignment)).alias(f"set_{column}")

    def final_value(column: str) -> Column:
        assignment = col(f"set_{column}")
        return when(assignment.isNull(), col(column)).otherwise(assignment.value)

    changes = updates.groupBy(ADMISSION_KEY).agg(
        F.min(event_id).alias("first_event"),
        *(latest_assignment(column) for column in ADMISSION_COLUMNS),
    )
    updated = (
        admissions.withColumn("stored_outcome", col("id_desfecho"))
        .join(changes, ADMISSION_KEY)
        .join(_find_cleared_outcomes(updates), ADMISSION_KEY, "left")
        .withColumns({column: final_value(column) for column in ADMISSION_COLUMNS})
    )
    synced = with_synced_death_flag(updated, outcomes, _effective_outcome())
    return synced.select(admissions.columns)


def _find_cleared_outcomes(updates: DataFrame) -> DataFrame:
    """Finds admissions whose outcome ends up cleared, with the clearing event and last value set."""
    event_id = col("id_evento")
    last_outcomes = (
        updates.filter(col("id_desfecho").isNotNull())
        .groupBy(ADMISSION_KEY)
        .agg(
            F.max(event_id).alias("set_at"),
            max_by("id_desfecho", event_id).alias("last_outcome"),
        )
    )
    clear_events = updates.filter(is_explicit_null("id_desfecho")).select(
        ADMISSION_KEY, event_id
    )
    return (
        lookup_join(clear_events, last_outcomes, ADMISSION_KEY, spread_by="id_evento")
        .filter(col("set_at").isNull() | (event_id > col("set_at")))
        .groupBy(ADMISSION_KEY)
        .agg(
            F.min(event_id).alias("cleared_at"),
            F.max("last_outcome").alias("last_outcome"),
        )
    )


def _effective_outcome() -> Column:
    """Returns the outcome that determines an updated admission's death flag, or null to keep it.

    Every update syncs the flag, so this is usually the final outcome. Once the outcome is cleared,
    the flag keeps its last synced value, unless the clearing update or a later one sets it.
    """
    cleared_at = col("cleared_at")
    synced_stored_outcome = when(col("first_event") < cleared_at, col("stored_outcome"))
    return (
        when(cleared_at.isNull(), col("id_desfecho"))
        .when(col("set_fl_obito.event") >= cleared_at, None)
        .otherwise(coalesce("last_outcome", synced_stored_outcome))
    )
