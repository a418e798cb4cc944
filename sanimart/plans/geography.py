"""Municipality code matching, geographic hierarchy lookups and patient flows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct

from sanimart.functions.parsing import normalize_integer
from sanimart.operators.joins import broadcast_if_small
from sanimart.plans.measures import admission_count, total_cost
from sanimart.sources.tables import Tables

# Variants of the official municipality code, in order of match priority.
MUNICIPALITY_CODE_COLUMNS = ("co_ibge_7", "co_ibge_6", "co_mun_res")


def with_municipality(
    df: DataFrame, municipalities: DataFrame, *columns: str | Column, how: str = "inner"
) -> DataFrame:
    """Join municipality columns onto `df`. An inner join drops rows with an unknown municipality."""
    return df.join(
        broadcast_if_small(municipalities.select("id_municipio", *columns)),
        "id_municipio",
        how,
    )


def match_municipality(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Resolve the raw `co_municipio` to `id_municipio`, recording the code variant in `matched_on`.

    The three variants are first merged into one lookup table, so the lines need a single join with
    no fan-out. Duplicate codes resolve to the lowest id. Both columns are null for unmatched lines.
    """
    code_lookup = (
        municipalities.unpivot(
            "id_municipio", list(MUNICIPALITY_CODE_COLUMNS), "matched_on", "_code"
        )
        .withColumn(
            "rank",
            array_position(lit(list(MUNICIPALITY_CODE_COLUMNS)), col("matched_on")),
        )
        .groupBy("_code")
        .agg(F.min(struct("rank", "id_municipio", "matched_on")).alias("best"))
        .select("_code", "best.id_municipio", "best.matched_on")
    )
    keyed_lines = lines.withColumn(
        "_code", normalize_integer("co_municipio").try_cast("int").cast("bigint")
    )
    return keyed_lines.join(broadcast_if_small(code_lookup), "_code", "left").drop(
        "_code"
    )


def care_flows(tables: Tables) -> DataFrame:
    """Aggregate admissions and cost by `origin_id` (residence) and `destination_id` (treatment).

    Only flows between known municipalities are included.
    """
    municipality_ids = broadcast_if_small(tables.municipalities.select("id_municipio"))
    facility_locations = tables.facilities.join(
        municipality_ids, "id_municipio", "left_semi"
    ).select("id_estabelecimento", col("id_municipio").alias("destination_id"))
    return (
        tables.admissions.join(
            broadcast_if_small(facility_locations), "id_estabelecimento"
        )
        .groupBy("id_municipio", "destination_id")
        .agg(admission_count(), total_cost())
        .join(municipality_ids, "id_municipio")
        .withColumnRenamed("id_municipio", "origin_id")
    )
