"""Connected components and tree roots in O(log n) iterations, for a longest path of length n."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from sanimart.operators.joins import lookup_join
from sanimart.sources.scratch import IterationState, materialize, materialized

# Coalesce to fewer partitions as the graph shrinks, so later iterations don't write small files.
EDGES_PER_TASK = 250_000


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`left`, `right`) with a representative `component` node.

    Uses randomized contraction: each iteration relabels every node with the lowest-hash node in
    its neighbourhood and merges nodes that share a label. This shrinks the graph by a constant
    fraction regardless of topology, and neighbourhoods are only aggregated, never collected
    (Bögeholz, Brand and Todor: In-database connected component analysis, 2020). Every second
    iteration excludes a node from its own neighbourhood, which merges all leaves of a hub at once.
    """
    left, right = col("left"), col("right")
    mappings = []
    edge_state = IterationState()
    label_state = IterationState()
    edges = edge_state.advance(
        edges.filter(left != right).select(left, right).distinct()
    )
    while edge_count := edges.count():
        num_partitions = edge_count // EDGES_PER_TASK + 1
        mapping = materialize(
            _find_min_hash_neighbours(edges, turn=len(mappings)).coalesce(
                num_partitions
            )
        )
        mappings.append(mapping)
        # Both endpoints can be skewed once one is relabelled, so salt by the original edge's hash.
        relabelled = edges.withColumn("edge", xxhash64(left, right))
        for endpoint in ("left", "right"):
            relabelled = _relabel_nodes(relabelled, endpoint, mapping, spread_by="edge")
        edges = edge_state.advance(
            relabelled.filter(left != right)
            .select(
                least(left, right).alias("left"), greatest(left, right).alias("right")
            )
            .distinct()
            .coalesce(num_partitions)
        )

    if not mappings:
        return edges.select(left.alias("node"), right.alias("component"))
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = label_state.advance(
            _relabel_nodes(mapping, "component", components, "node")
        )
    return components.select("node", "component")


def _find_min_hash_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    endpoints = explode(array("left", "right"))
    neighbours = edges.withColumn("node", endpoints).withColumn("neighbour", endpoints)
    if turn % 2:
        neighbours = neighbours.filter(col("node") != col("neighbour"))
    neighbour_hash = xxhash64(lit(turn), "neighbour")
    return neighbours.groupBy("node").agg(
        min_by("neighbour", neighbour_hash).alias("component")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, mapping: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in `node_col` with their mapped labels, keeping unmapped nodes as is."""
    lookup_df = mapping.select(
        col("node").alias(node_col), col("component").alias("_target")
    )
    joined_df = lookup_join(df, lookup_df, node_col, spread_by)
    return joined_df.withColumn(node_col, coalesce("_target", node_col)).drop("_target")


def find_tree_roots(forest: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in a forest, given its nullable `parent`.

    Uses pointer jumping: in each iteration, every unresolved node takes its ancestor's pointer,
    doubling the distance covered.
    """
    is_root = col("parent").isNull()
    state = IterationState()
    pointers = state.advance(
        forest.select(
            "node",
            coalesce("parent", "node").alias("root"),
            when(is_root, 0).otherwise(1).alias("depth"),
            is_root.alias("arrived"),
        )
    )
    while not pointers.filter(~col("arrived")).isEmpty():
        ancestors = pointers.select(
            col("node").alias("root"),
            col("root").alias("next_root"),
            col("depth").alias("further"),
            "arrived",
        )
        pointers = state.advance(
            lookup_join(
                pointers.drop("arrived"),
                ancestors,
                "root",
                spread_by="node",
                how="inner",
            ).select(
                "node",
                col("next_root").alias("root"),
                (col("depth") + col("further")).alias("depth"),
                "arrived",
            )
        )
    return pointers.drop("arrived")
