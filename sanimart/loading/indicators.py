"""Loads published figures as social indicator snapshots, and payments as investment totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, struct, when, year

from sanimart.functions.dates import timestamp_ntz_literal
from sanimart.functions.text import first_matching_label
from sanimart.loading.facts import to_storage_layout
from sanimart.loading.keys import with_surrogate_keys
from sanimart.loading.validation import ParsedLines
from sanimart.model import BANDS, INDICATOR_EXTRACT, INVESTMENTS, SNAPSHOTS, Table
from sanimart.plans.figures import (
    get_latest_revisions,
    parse_indicator_lines,
    parse_payment_lines,
)
from sanimart.plans.snapshots import (
    COVERAGE,
    INDICATORS,
    daily_snapshots,
    with_computed_band,
)
from sanimart.sources.readers import FileLayout
from sanimart.sources.scratch import materialize
from sanimart.sources.store import Load
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import open_warehouse

REJECTED_FIGURES = "rejected_figures"
REJECTED_PAYMENTS = "rejected_payments"
REJECTED_TOTALS = "rejected_investment_totals"

SNAPSHOT_KEY = ["id_municipio", "dt_referencia"]
SANITATION_BAND_KEY = "id_nivel_saneamento"
REFERENCE_YEAR = "ds_ano_referencia"


def _parse_figures(lines: DataFrame, municipalities: DataFrame) -> ParsedLines:
    value_columns = [*SNAPSHOT_KEY, "dt_recebimento", *INDICATORS]
    return ParsedLines(parse_indicator_lines(lines, municipalities), value_columns)


def _build_published_snapshots(figures: ParsedLines) -> DataFrame:
    revisions = get_latest_revisions(figures.sound)
    return revisions.withColumn(REFERENCE_YEAR, year("dt_referencia").cast("smallint"))


def _full_refresh(load: Load, table: Table, rows: DataFrame) -> None:
    """Overwrite the table with `rows`, assigning new surrogate keys in natural key order."""
    load.drop(table.name)
    keyed = with_surrogate_keys(load, rows, table.natural_keys[0], table)
    load.append(table.name, to_storage_layout(load, table, keyed.to(table.schema)))


def ingest_indicators(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layout: FileLayout | None = None,
) -> DataFrame:
    """Fully refresh the snapshot table from published figures and return the snapshots.

    If a figure has several valid lines, the most recently received one is used.
    """
    source_tables = SourceFolder(spark, source)
    figures = _parse_figures(
        source_tables.read(INDICATOR_EXTRACT.name, layout), source_tables.municipalities
    )
    snapshots = with_computed_band(
        materialize(_build_published_snapshots(figures)),
        source_tables.bands,
        SANITATION_BAND_KEY,
    )

    warehouse = open_warehouse(spark, target)
    with warehouse.load() as load:
        timestamped = snapshots.withColumn(
            "dt_carga_etl", timestamp_ntz_literal(load.started_at)
        )
        _full_refresh(load, SNAPSHOTS, timestamped)
        load.replace(REJECTED_FIGURES, figures.faulty.distinct())
    return warehouse.snapshots.select(
        *SNAPSHOT_KEY, *INDICATORS, REFERENCE_YEAR, SANITATION_BAND_KEY
    )


def upsert_indicators(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layout: FileLayout | None = None,
) -> DataFrame:
    """Upsert published figures into the stored snapshots and return each with its `action`.

    A figure overwrites only its own indicator. If a band table exists, the band is recomputed for
    snapshots whose sewage coverage changes. Stored snapshots are deduplicated by municipality and
    date, keeping the highest id.
    """
    source_tables = SourceFolder(spark, source)
    warehouse = open_warehouse(spark, target, source_tables)
    figures = _parse_figures(
        source_tables.read(INDICATOR_EXTRACT.name, layout), warehouse.municipalities
    )
    published = _build_published_snapshots(figures)
    if warehouse.holds(BANDS):
        published = with_computed_band(published, warehouse.bands, SANITATION_BAND_KEY)
    merged = materialize(merge_snapshots(warehouse.snapshots, published))

    is_new = col("action") == "inserted"
    newly_rejected = warehouse.unseen(
        REJECTED_FIGURES, figures.faulty.distinct(), INDICATOR_EXTRACT.key
    )
    with warehouse.load() as load:
        inserted = with_surrogate_keys(
            load, merged.filter(is_new), SNAPSHOT_KEY, SNAPSHOTS
        )
        timestamped = inserted.withColumn(
            "dt_carga_etl", timestamp_ntz_literal(load.started_at)
        )
        rows = merged.filter(~is_new).unionByName(timestamped)
        load.replace(
            SNAPSHOTS.name,
            to_storage_layout(load, SNAPSHOTS, rows.select(SNAPSHOTS.columns)),
        )
        load.append(REJECTED_FIGURES, newly_rejected)
    return rows.select(*SNAPSHOT_KEY, SNAPSHOTS.key, *INDICATORS, "action")


def merge_snapshots(stored: DataFrame, published: DataFrame) -> DataFrame:
    """Merge stored and published snapshots by municipality and date. New rows have a null key."""
    incoming = published.select(*SNAPSHOT_KEY, struct("*").alias("new"))
    new = col("new")
    is_new = col(SNAPSHOTS.key).isNull()
    values = {name: coalesce(new[name], name) for name in INDICATORS}
    changed = {name: ~value.eqNullSafe(col(name)) for name, value in values.items()}
    actions = {"inserted": is_new, "updated": greatest(*changed.values())}
    updates = {
        **values,
        REFERENCE_YEAR: when(is_new, new[REFERENCE_YEAR]).otherwise(
            col(REFERENCE_YEAR)
        ),
        "action": first_matching_label(actions, otherwise="unchanged"),
    }
    if SANITATION_BAND_KEY in published.columns:
        updates[SANITATION_BAND_KEY] = when(
            changed[COVERAGE], new[SANITATION_BAND_KEY]
        ).otherwise(col(SANITATION_BAND_KEY))
    joined = daily_snapshots(stored).join(incoming, SNAPSHOT_KEY, "full")
    return joined.withColumns(updates).drop("new")


def ingest_investments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layout: FileLayout | None = None,
) -> DataFrame:
    """Fully refresh the investment table with payment totals by municipality, date and type.

    Redelivered lines are deduplicated; lines with equal values but different ids count separately.
    A total that overflows the stored column is returned but written to `rejected_investment_totals`.
    """
    source_tables = SourceFolder(spark, source)
    group_keys = [*SNAPSHOT_KEY, "ds_tipo_investimento"]
    lines = parse_payment_lines(
        source_tables.read(INDICATOR_EXTRACT.name, layout), source_tables.municipalities
    )
    payments = ParsedLines(lines, [*group_keys, "amount"])
    totals = materialize(
        payments.sound.distinct()
        .groupBy(group_keys)
        .agg(F.sum("amount").alias("vl_investimento"), count("*").alias("payments"))
    )
    is_in_range = (
        col("vl_investimento").try_cast(INVESTMENTS["vl_investimento"].type).isNotNull()
    )
    with open_warehouse(spark, target).load() as load:
        _full_refresh(load, INVESTMENTS, totals.filter(is_in_range))
        load.replace(REJECTED_PAYMENTS, payments.faulty.distinct())
        load.replace(REJECTED_TOTALS, totals.filter(~is_in_range))
    return totals
