"""Weighted PageRank using joins and aggregations, with extrapolation to speed up convergence."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from sanimart.operators.joins import lookup_join, broadcast_if_small
from sanimart.operators.reshaping import overall
from sanimart.sources.scratch import IterationState, materialize

STEPS_PER_PASS = 8


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each `node`'s `score` from distinct edges with `origin`, `destination` and `weight`.

    Iterates x = 1 + damping * (sum of incoming contributions) until the relative change in every x
    is within `tolerance`. Normalizing x to sum to 1 then gives the PageRank in which dangling nodes
    distribute their score uniformly.

    Each pass runs several steps, and the next pass starts from the linear combination of their
    iterates that minimizes the residual (reduced rank extrapolation). Only the small Gram matrix
    that determines the weights is collected to the driver.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = broadcast_if_small(
        materialize(_build_transition_edges(nodes, edges, damping))
    )
    scores = nodes.select("node", lit(1.0).alias("x0"))
    residual_bound = float("inf")
    use_extrapolation, state = True, IterationState()
    while True:
        for step in range(STEPS_PER_PASS):
            scores = _step(scores, transitions, step)
        scores = state.advance(scores)
        gram_matrix, l1_residual, max_relative_residual = _compute_residual_stats(
            scores
        )
        estimate = col(f"x{STEPS_PER_PASS}")
        if max_relative_residual <= tolerance:
            return scores.select(
                "node", (estimate / overall(scores, F.sum(estimate))).alias("score")
            )

        # Power iteration always converges, so fall back to it if extrapolation is ever slower.
        use_extrapolation = use_extrapolation and l1_residual <= residual_bound
        residual_bound = min(residual_bound, l1_residual) * damping**STEPS_PER_PASS
        if use_extrapolation:
            weights = _solve_extrapolation_weights(gram_matrix)
            estimate = sum(
                float(w) * col(f"x{step + 1}") for step, w in enumerate(weights)
            )
        scores = scores.select("node", estimate.alias("x0"))


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return edges with damped transition probabilities, plus a zero-weight self-loop per node."""
    out_weights = edges.groupBy("origin").agg(F.sum("weight").alias("outflow"))
    transitions = lookup_join(
        edges, out_weights, "origin", spread_by="destination"
    ).select(
        col("origin").alias("node"),
        "destination",
        (damping * col("weight") / col("outflow")).alias("share"),
    )
    return transitions.union(
        nodes.select("node", col("node").alias("destination"), lit(0.0))
    )


def _step(scores: DataFrame, transitions: DataFrame, step: int) -> DataFrame:
    """Add the next iterate as a column, preserving earlier ones through each node's self-loop."""
    is_self_loop = col("node") == col("destination")
    prev_iterates = [
        F.max(when(is_self_loop, col(f"x{i}"))).alias(f"x{i}") for i in range(step + 1)
    ]
    next_iterate = (1 + F.sum(col("share") * col(f"x{step}"))).alias(f"x{step + 1}")
    return (
        scores.join(transitions, "node")
        .groupBy("destination")
        .agg(*prev_iterates, next_iterate)
        .withColumnRenamed("destination", "node")
    )


def _compute_residual_stats(scores: DataFrame) -> tuple[np.ndarray, float, float]:
    """Return the residuals' Gram matrix and the last step's L1 and maximum relative residuals."""
    residuals = [col(f"x{i + 1}") - col(f"x{i}") for i in range(STEPS_PER_PASS)]
    upper_indices = np.triu_indices(STEPS_PER_PASS)
    stats = scores.agg(
        F.sum(F.abs(residuals[-1])),
        F.max(F.abs(residuals[-1]) / greatest(col(f"x{STEPS_PER_PASS}"), lit(1.0))),
        *(
            F.sum(residuals[i] * residuals[j])
            for i, j in zip(*upper_indices, strict=True)
        ),
    ).first()
    l1_residual, max_relative_residual, *inner_products = (
        value or 0.0 for value in stats
    )
    gram_matrix = np.zeros((STEPS_PER_PASS, STEPS_PER_PASS))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = inner_products
    return gram_matrix, l1_residual, max_relative_residual


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimize the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
