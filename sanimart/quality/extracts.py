"""Validate a raw hospital extract against reference data and the warehouse, and find duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    floor,
    lit,
    lpad,
    upper,
    when,
)

from sanimart.functions.text import (
    parse_authorisation_number,
    category_code,
    normalize_code,
    first_matching_label,
    is_valid_authorisation,
    full_match,
    trim_to_null,
)
from sanimart.model import CHAPTER, GROUP
from sanimart.operators.graphs import connected_components
from sanimart.operators.joins import lookup_join, broadcast_if_small
from sanimart.operators.reshaping import union_all
from sanimart.plans import extracts
from sanimart.plans.diseases import match_codes_to_ranges
from sanimart.plans.geography import match_municipality, with_municipality
from sanimart.sources.scratch import IterationState, materialize
from sanimart.sources.tables import SourceFolder

# Lines without an authorisation number describe the same case if they match on all of these columns.
LINKAGE_COLUMNS = (
    "co_cnes",
    "dt_internacao",
    "nu_idade_anos",
    "ds_sexo",
    "co_categoria",
)


def join_municipality_code(spark: SparkSession, source: str) -> DataFrame:
    """Return each line's municipality, the code format that matched, and whether the states agree."""
    tables = SourceFolder(spark, source)
    matched = match_municipality(tables.extract, tables.municipalities)
    municipality_state = normalize_code("sg_uf").alias("own_state")
    unmatched_reason = when(trim_to_null("co_municipio").isNull(), "missing").otherwise(
        "unmatched"
    )
    return with_municipality(
        matched, tables.municipalities, municipality_state, how="left"
    ).select(
        "id_linha",
        "id_municipio",
        coalesce("matched_on", unmatched_reason).alias("matched_on"),
        (upper(trim_to_null("sg_uf")) == col("own_state")).alias("state_agrees"),
    )


def join_icd_range(spark: SparkSession, source: str) -> DataFrame:
    """Look up each line's disease group and chapter by ICD code range, even for unlisted codes.

    There are only 2,600 well-formed codes, so all are mapped up front to avoid shuffling the extract.
    """
    tables = SourceFolder(spark, source)
    letter = char(ord("A") + floor(col("id") / 100))
    digits = lpad((col("id") % 100).cast("string"), 2, "0")
    code_indexes = spark.range(26 * 100, numPartitions=1)
    all_codes = code_indexes.select(concat(letter, digits).alias("co_categoria"))

    def build_lookup(level: str, id_col: str) -> DataFrame:
        ranges = tables.diseases.filter(col("tp_nivel") == level)
        return broadcast_if_small(
            match_codes_to_ranges(all_codes, ranges).withColumnRenamed(
                "container_id", id_col
            )
        )

    flags = tables.diseases.selectExpr(
        "id_cid AS id_grupo", "fl_veiculacao_hidrica AS waterborne"
    )
    code = category_code("co_cid")
    well_formed_code = when(full_match(code, "[A-Z][0-9]{2}"), code).alias(
        "co_categoria"
    )
    return (
        tables.extract.select("id_linha", well_formed_code)
        .join(build_lookup(GROUP, "id_grupo"), "co_categoria", "left")
        .join(build_lookup(CHAPTER, "id_capitulo"), "co_categoria", "left")
        .join(broadcast_if_small(flags), "id_grupo", "left")
        .select("id_linha", "co_categoria", "id_grupo", "id_capitulo", "waterborne")
    )


def reconcile_extract(spark: SparkSession, source: str) -> DataFrame:
    """Compare row counts and cost per authorisation number in the latest hospital files and warehouse.

    Both sides are unioned and aggregated together, which takes one shuffle and no join.
    """
    tables = SourceFolder(spark, source)
    lines = extracts.filter_hospital_lines(tables.extract)
    latest_deliveries = materialize(extracts.get_latest_deliveries(lines))
    current_lines = lookup_join(
        lines,
        latest_deliveries,
        latest_deliveries.columns,
        spread_by="id_linha",
        how="left_semi",
    )

    sides = [
        current_lines.select(
            "co_aih",
            lit(1).alias("line"),
            extracts.parse_field("vl_total").alias("cost"),
        ),
        tables.admissions.select(
            "co_aih", lit(1).alias("stored"), "vl_total_internacao"
        ),
    ]
    counts_match = col("extract_rows") == col("warehouse_rows")
    status_conditions = {
        "only_extract": col("warehouse_rows") == 0,
        "only_warehouse": col("extract_rows") == 0,
        "equal": counts_match & col("extract_cost").eqNullSafe(col("warehouse_cost")),
    }
    return (
        union_all(sides)
        .filter(is_valid_authorisation("co_aih"))
        .groupBy(col("co_aih").try_cast("bigint").alias("co_aih"))
        .agg(
            count("line").alias("extract_rows"),
            count("stored").alias("warehouse_rows"),
            F.sum("cost").alias("extract_cost"),
            F.sum("vl_total_internacao").alias("warehouse_cost"),
        )
        .withColumn("co_aih", lpad(col("co_aih").cast("string"), 13, "0"))
        .withColumn(
            "status", first_matching_label(status_conditions, otherwise="different")
        )
    )


def link_duplicate_records(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the lines that describe the same hospital case, across sources, resends and reissues.

    Lines are linked transitively by a shared authorisation number or equal `LINKAGE_COLUMNS`. To
    avoid pairwise comparison, each line is assigned to a number, and connected components runs only
    on numbers that share a linkage key. That graph is far smaller than the extract.
    """
    state = IterationState()
    lines = state.advance(_build_linkage_keys(SourceFolder(spark, source).extract))
    has_linkage_key = col("traits").isNotNull()
    anchors = (
        lines.filter(has_linkage_key)
        .groupBy("traits")
        .agg(
            F.min("number").alias("anchor_number"),
            F.min("id_linha").alias("anchor_line"),
        )
    )
    with_anchors = state.advance(
        lookup_join(lines, anchors, "traits", spread_by="id_linha").drop("traits")
    )

    edges = with_anchors.selectExpr("number AS left", "anchor_number AS right")
    components = connected_components(edges)
    with_nodes = with_anchors.withColumn("node", coalesce("number", "anchor_number"))
    clustered = state.advance(
        lookup_join(with_nodes, components, "node", spread_by="id_linha").select(
            "id_linha",
            "ds_fonte",
            col("node").isNotNull().alias("numbered"),
            coalesce("component", "node", "anchor_line", "id_linha").alias("label"),
        )
    )

    # `label` is an authorisation number, or a line id if the cluster has no number.
    cluster_key = ["numbered", "label"]
    cluster_stats = clustered.groupBy(cluster_key).agg(
        F.min("id_linha").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_distinct("ds_fonte").alias("sources"),
    )
    with_stats = lookup_join(
        clustered, cluster_stats, cluster_key, spread_by="id_linha"
    )
    return with_stats.select("id_linha", "cluster_id", "cluster_size", "sources")


def _build_linkage_keys(extract: DataFrame) -> DataFrame:
    """Return each line's authorisation `number` and linkage key `traits`, each null if unusable."""
    column_mapping = extracts.admission_column_mapping()
    lines = extract.select(
        "id_linha",
        "ds_fonte",
        parse_authorisation_number("co_aih").alias("number"),
        *(column_mapping[name].alias(name) for name in LINKAGE_COLUMNS),
    )
    key_parts = [
        part
        for name in LINKAGE_COLUMNS
        for part in (col(name).cast("string"), lit("|"))
    ]
    return lines.withColumn("traits", concat(*key_parts)).drop(*LINKAGE_COLUMNS)
