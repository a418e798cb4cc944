"""Select social indicator snapshots per municipality and classify their sewage coverage."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, when, year

from sanimart.model import HIGH_COVERAGE, LOW_COVERAGE
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.ranges import find_best_range
from sanimart.operators.reshaping import last_per_key

MUNICIPALITY_YEAR = ["id_municipio", "year"]

COVERAGE = "nu_perc_esgoto_tratado"
WATER = "nu_perc_agua_tratada"
INCOME = "vl_renda_media_per_capita"
DEVELOPMENT = "nu_idhm"
POPULATION = "nu_populacao"
INDICATORS = [COVERAGE, WATER, INCOME, DEVELOPMENT, POPULATION]

SNAPSHOT_ORDER = ["dt_referencia", "id_indicador"]
COVERAGE_STEP = Decimal("0.01")


def yearly_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per municipality and `year`, breaking ties by highest id.

    The year is derived from the snapshot date, since the reported year is often wrong. The latest
    snapshot is kept even if its values are null.
    """
    with_year = snapshots.withColumn("year", year("dt_referencia"))
    return last_per_key(with_year, MUNICIPALITY_YEAR, SNAPSHOT_ORDER)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per municipality, breaking ties by highest id."""
    return last_per_key(snapshots, ["id_municipio"], SNAPSHOT_ORDER)


def daily_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots by municipality and date, keeping the highest id."""
    return last_per_key(snapshots, ["id_municipio", "dt_referencia"], ["id_indicador"])


def with_year_coverage(
    df: DataFrame, snapshots: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join coverage by municipality and `year`; an inner join drops rows with unknown coverage."""
    known_coverage = (
        yearly_snapshots(snapshots).select(*MUNICIPALITY_YEAR, COVERAGE).dropna()
    )
    return df.join(broadcast_if_small(known_coverage), MUNICIPALITY_YEAR, how)


def with_band_label(snapshots: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the reported band's label `ds_nivel`, dropping snapshots with no matching band."""
    labels = bands.select("id_nivel_saneamento", "ds_nivel")
    return snapshots.join(broadcast_if_small(labels), "id_nivel_saneamento")


def yearly_band_labels(snapshots: DataFrame, bands: DataFrame) -> DataFrame:
    """Return `ds_nivel` for each municipality and `year` whose snapshot reports a known band."""
    labelled = with_band_label(yearly_snapshots(snapshots), bands)
    return labelled.select(*MUNICIPALITY_YEAR, "ds_nivel")


def coverage_cohort(
    low_threshold: float = LOW_COVERAGE, high_threshold: float = HIGH_COVERAGE
) -> Column:
    """Classify sewage coverage as 'low' or 'high'; null if between the thresholds or unknown."""
    coverage = col(COVERAGE)
    return when(coverage < low_threshold, "low").when(coverage > high_threshold, "high")


def with_cohort(
    df: DataFrame,
    snapshots: DataFrame,
    low_threshold: float = LOW_COVERAGE,
    high_threshold: float = HIGH_COVERAGE,
) -> DataFrame:
    """Add the coverage `cohort` by municipality and `year`, dropping rows in neither cohort."""
    classified = with_year_coverage(df, snapshots).withColumn(
        "cohort", coverage_cohort(low_threshold, high_threshold)
    )
    return classified.dropna(subset=["cohort"])


def with_computed_band(
    snapshots: DataFrame, bands: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the id of the band containing the sewage coverage, or null if none does.

    Bands include their minimum and exclude their maximum. A maximum of 100 is inclusive and a null
    maximum is unbounded. If bands overlap, the one with the highest minimum takes precedence.
    """
    upper_bound = col("nu_perc_max")
    max_storable = lit(Decimal("999.99"))
    ranges = bands.select(
        col("id_nivel_saneamento").alias(output_col),
        col("nu_perc_min").alias("low"),
        coalesce(
            when(upper_bound == 100, upper_bound),
            upper_bound - COVERAGE_STEP,
            max_storable,
        ).alias("high"),
    )
    band_lookup = find_best_range(
        snapshots.select(COVERAGE),
        ranges,
        output_col,
        lambda value: floor(value / 10).cast("int"),
    )
    return snapshots.join(broadcast_if_small(band_lookup), COVERAGE, "left")
