"""Tests for the generic operators against brute-force results and under data skew."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from sanimart.operators.dominance import count_dominating
from sanimart.operators.graphs import connected_components, find_tree_roots
from sanimart.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    is_broadcastable,
    lookup_join,
    salts_by_key,
    find_missing_keys,
    without,
)
from sanimart.operators.numbering import number_rows
from sanimart.operators.pagerank import pagerank
from sanimart.operators.quantiles import exact_quantiles
from sanimart.operators.sampling import stratified_sample
from tests.support import (
    NO_BROADCAST,
    create_df,
    explain_plan,
    collect_sorted_rows,
    create_isolated_session,
)


@pytest.fixture
def cluster(spark):
    """Return a session without broadcast joins or partition coalescing to mimic large tables."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    return create_isolated_session(spark, NO_BROADCAST | no_coalesce_conf)


def make_skewed_df(spark, num_rows: int):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 5 > 0, col("id"))
    return spark.range(num_rows).withColumn("key", key)


def test_lookup_join_spreads_hot_key_and_nulls_across_partitions(cluster):
    lookup_df = cluster.range(0, 90_000, 2).select(
        col("id").alias("key"), lit(1).alias("found")
    )
    joined_df = lookup_join(
        make_skewed_df(cluster, 90_000), lookup_df, "key", spread_by="id"
    )
    partition_sizes = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert sum(partition_sizes.values()) == 90_000
    assert max(partition_sizes.values()) < 0.2 * 90_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(cluster, how):
    df = make_skewed_df(cluster, 30_000)
    lookup_df = cluster.range(0, 30_000, 2).selectExpr("int(id) AS key", "1 AS found")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", "id", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_lookup_matches_nulls_in_struct_key(cluster):
    df = make_skewed_df(cluster, 90_000).withColumn("key", struct("key"))
    joined_df = lookup_join(
        df, df.groupBy("key").count(), "key", spread_by="id", how="inner"
    )
    assert collect_sorted_rows(joined_df.groupBy("count").count()) == [
        (1, 48_000),
        (12_000, 12_000),
        (30_000, 30_000),
    ]


def test_find_missing_keys_avoids_join_on_skewed_key(cluster):
    missing_keys_df = find_missing_keys(
        make_skewed_df(cluster, 3000), cluster.range(3, 3000).toDF("key")
    )
    assert collect_sorted_rows(missing_keys_df) == [(0,), (1,), (2,)]
    assert "Join" not in explain_plan(missing_keys_df)


def test_small_input_avoids_shuffling_large_table(spark):
    session = create_isolated_session(
        spark, NO_BROADCAST | {BROADCAST_LIMIT_SETTING: "1000"}
    )
    small_df = session.range(-2, 2)
    large_df = session.range(10_000)
    assert is_broadcastable(small_df)
    assert not is_broadcastable(large_df.filter("id < 3"))
    matched_df = lookup_join(small_df, large_df, "id", "id", how="inner")
    unmatched_df = without(small_df, large_df)
    assert (collect_sorted_rows(matched_df), collect_sorted_rows(unmatched_df)) == (
        [(0,), (1,)],
        [(-2,), (-1,)],
    )
    assert "SortMergeJoin" not in explain_plan(matched_df) + explain_plan(unmatched_df)
    assert collect_sorted_rows(
        find_missing_keys(small_df, large_df)
    ) == collect_sorted_rows(unmatched_df)


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(cluster, partitions):
    df = make_skewed_df(cluster, 5000).repartition(partitions)
    numbered_df, last_number = number_rows(df, ["key", "id"], "number", after=100)
    sorted_rows = collect_sorted_rows(numbered_df.select("key", "id", "number"))
    assert [number for _, _, number in sorted_rows] == list(range(101, 5101))
    assert last_number == 5100


def test_exact_quantiles_match_sort_based_reference(cluster):
    rng = random.Random(0)
    groups = {
        size: [rng.randint(-50, 300) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 999)
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    probabilities = {"low": Fraction(1, 4), "high": Fraction(3, 4), "top": Fraction(1)}
    df = create_df(cluster, "g int, v int", [*rows, (None, 1), (1, None)])
    assert collect_sorted_rows(
        exact_quantiles(df, "g", "v", probabilities, bucket_width=16)
    ) == [
        (
            size,
            size,
            *(sorted(group)[math.ceil(p * size) - 1] for p in probabilities.values()),
        )
        for size, group in groups.items()
    ]


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(cluster):
    stratum = when(col("id") < 5, 1).when(col("id") < 36, 2)
    df = cluster.range(20_000).withColumn("stratum", stratum)
    sample, repartitioned_sample = (
        collect_sorted_rows(
            stratified_sample(input_df, ["stratum"], "id", size=30, seed=0)
        )
        for input_df in (df, df.repartition(5))
    )
    assert sample == repartitioned_sample
    assert Counter(row[1:] for row in sample) == {
        (1, 5): 5,
        (2, 31): 30,
        (None, 19_964): 30,
    }


def test_dominance_counts_match_pairwise_comparison(cluster):
    rng = random.Random(0)
    points = [
        (n, min(n, 2), *(rng.randint(0, upper_bound) for upper_bound in (3, 40, 7)))
        for n in range(300)
    ]
    points.append((300, *points[-1][1:]))

    def count_dominating_brute_force(point: tuple) -> int:
        candidates = (
            other[2:]
            for other in points
            if other[1] == point[1] and other[2:] != point[2:]
        )
        return sum(
            all(a <= b for a, b in zip(candidate, point[2:], strict=True))
            for candidate in candidates
        )

    df = create_df(cluster, "id int, g int, x int, y int, z int", points)
    counts_df = count_dominating(df, "id", "g", (df.x, df.y, df.z), "n")
    assert collect_sorted_rows(counts_df) == [
        (*point, count_dominating_brute_force(point)) for point in points
    ]


def test_connected_components_of_chain_star_ring_and_pair(spark):
    chain = random.Random(0).sample(range(200), 200)
    star = range(1000, 1500)
    ring = range(2000, 2007)
    pair = (-1, -2)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        *zip(ring, [*ring[1:], ring[0]], strict=True),
        *[pair, pair, (7000, 7000), (7001, None)],
    ]
    components_df = connected_components(create_df(spark, "left int, right int", edges))
    nodes_by_component = {}
    for node, component in collect_sorted_rows(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        sorted(nodes) for nodes in (pair, chain, star, ring)
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_find_tree_roots_handles_deep_tree(spark):
    forest = [(0, None), (500, None), *((node, node - 1) for node in range(1, 70))]
    roots_df = find_tree_roots(create_df(spark, "node int, parent int", forest))
    assert collect_sorted_rows(roots_df) == [
        *((node, 0, node) for node in range(70)),
        (500, 500, 0),
    ]


def test_pagerank_converges_to_fixed_point(spark):
    rng, num_nodes = random.Random(0), 60
    weights = np.zeros((num_nodes, num_nodes))
    for _ in range(120):
        origin, destination = rng.sample(range(40), 2)
        weights[origin, destination] = rng.randint(1, 1000)
    # A path ending in a two-node cycle converges slowly; the last nodes are isolated.
    for node in range(40, 55):
        weights[node, node + 1] = 1
    weights[55, 54] = 1

    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges = [(int(a), int(b), int(weights[a, b])) for a, b in np.argwhere(weights)]
    edges_df = create_df(spark, "origin long, destination long, weight long", edges)
    scores = collect_sorted_rows(
        pagerank(spark.range(num_nodes).toDF("node"), edges_df, damping=0.85)
    )
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-7)


def test_every_key_that_would_skew_a_partition_is_salted(spark):
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2000"})
    salt_counts = salts_by_key(
        session.range(3_000_000).selectExpr("id % 300 AS key"), ["key"]
    )
    assert len(salt_counts) == 300 and min(salt_counts.values()) > 10


def test_iterative_operator_keeps_only_latest_checkpoint(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    session = create_isolated_session(
        spark, allow_core_confs | {"spark.checkpoint.dir": str(tmp_path)}
    )
    chain_df = session.range(20).selectExpr("id AS left", "id + 1 AS right")
    assert connected_components(chain_df).count() == 21
    assert len(list(tmp_path.iterdir())) == 1
