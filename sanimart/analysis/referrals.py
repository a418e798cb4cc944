"""Patient flows between municipalities, referral hub ranking and catchment areas."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, when

from sanimart.functions.text import first_matching_label
from sanimart.operators.graphs import find_tree_roots
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.pagerank import pagerank
from sanimart.operators.reshaping import last_per_key
from sanimart.plans.geography import care_flows
from sanimart.plans.panel import with_totals
from sanimart.sources.scratch import materialize
from sanimart.sources.warehouse import open_tables


def patient_flows(spark: SparkSession, source: str) -> DataFrame:
    """Return admissions and cost by municipality of residence and municipality of care.

    `reach` is the smallest area containing both: municipality, health region, state or country.
    """
    tables = open_tables(spark, source)
    flows = care_flows(tables)
    share_cols = []
    for endpoint in ("origin", "destination"):
        municipalities = tables.municipalities.selectExpr(
            f"id_municipio AS {endpoint}_id",
            f"co_uf AS {endpoint}_state",
            f"co_regiao_saude AS {endpoint}_region",
        )
        flows = flows.join(broadcast_if_small(municipalities), f"{endpoint}_id")
        endpoint_total = F.sum("admissions").over(Window.partitionBy(f"{endpoint}_id"))
        share_cols.append(
            (col("admissions") / endpoint_total).alias(f"{endpoint}_share")
        )

    is_same_state = col("origin_state") == col("destination_state")
    reach_conditions = {
        "municipality": col("origin_id") == col("destination_id"),
        "health_region": is_same_state
        & (col("origin_region") == col("destination_region")),
        "state": is_same_state,
    }
    return flows.select(
        "origin_id",
        "destination_id",
        "admissions",
        "total_cost",
        *share_cols,
        first_matching_label(reach_conditions, otherwise="country").alias("reach"),
    )


def _sum_admissions_by_node(
    flows: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    return flows.groupBy(col(node_col).alias("node")).agg(
        F.sum("admissions").alias(output_col)
    )


def referral_hub_rank(
    spark: SparkSession, source: str, damping: float = 0.85
) -> DataFrame:
    """Rank municipalities as referral hubs using PageRank over inter-municipality patient flows."""
    tables = open_tables(spark, source)
    is_external = col("origin_id") != col("destination_id")
    external_flows = materialize(
        care_flows(tables).filter(is_external).drop("total_cost")
    )
    nodes = tables.municipalities.select(col("id_municipio").alias("node"))
    edges = external_flows.selectExpr(
        "origin_id AS origin", "destination_id AS destination", "admissions AS weight"
    )

    ranked = pagerank(nodes, edges, damping)
    ranked = with_totals(
        ranked,
        _sum_admissions_by_node(external_flows, "destination_id", "inflow"),
        ["node"],
    )
    ranked = with_totals(
        ranked,
        _sum_admissions_by_node(external_flows, "origin_id", "outflow"),
        ["node"],
    )
    return ranked.withColumnRenamed("node", "id_municipio")


def care_catchments(spark: SparkSession, source: str) -> DataFrame:
    """Assign each municipality to a root hub by following its largest outbound patient flow.

    A municipality's parent is the top external destination of its residents, provided that the
    destination treats more admissions in total. Volume strictly increases from child to parent, so
    the graph is acyclic.
    """
    tables = open_tables(spark, source)
    flows = materialize(care_flows(tables).drop("total_cost"))
    treated_counts = _sum_admissions_by_node(flows, "destination_id", "treated")
    external_flows = flows.filter(col("origin_id") != col("destination_id"))
    top_destinations = (
        last_per_key(
            external_flows, ["origin_id"], ["admissions", bitwise_not("destination_id")]
        )
        .join(
            broadcast_if_small(treated_counts.toDF("destination_id", "treated_there")),
            "destination_id",
        )
        .withColumnRenamed("origin_id", "node")
    )
    nodes = tables.municipalities.select(col("id_municipio").alias("node"))
    parent = when(col("treated_there") > col("treated"), col("destination_id"))
    forest = materialize(
        with_totals(nodes, treated_counts, ["node"])
        .join(broadcast_if_small(top_destinations), "node", "left")
        .select("node", "treated", parent.alias("parent"))
    )
    roots = find_tree_roots(forest)
    catchment_sizes = roots.groupBy("root").agg(count("*").alias("catchment_size"))
    return (
        forest.join(roots, "node")
        .join(catchment_sizes, "root")
        .selectExpr(
            "node AS id_municipio",
            "treated",
            "parent AS parent_id",
            "root AS hub_id",
            "depth",
            "catchment_size",
        )
    )
