"""Logistic and Poisson regression on weighted rows, using Newton's method over Spark aggregates.

Spark ML's solver only takes full steps, and fails on sparse data where a coefficient diverges.
This solver halves any step that lowers the likelihood, so the coefficients stay finite. It
iterates until convergence and raises an error if it stalls first.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, log1p

from sanimart.sources.scratch import materialize

INTERCEPT = "intercept"
# The fit fails after this many consecutive step-halving attempts without improvement.
MAX_FAILED_STEPS = 60
# Convergence tolerance: stop once a step's predicted log-likelihood gain falls below this value.
MIN_IMPROVEMENT = 1e-9


class Family(NamedTuple):
    """An exponential family in terms of its natural parameter, the linear predictor."""

    cumulant: Callable[[Column], Column]
    mean: Callable[[Column], Column]
    variance_at_mean: Callable[[Column], Column]


BINOMIAL = Family(
    cumulant=lambda eta: greatest(eta, lit(0.0)) + log1p(exp(-F.abs(eta))),
    mean=lambda eta: 1 / (1 + exp(-eta)),
    variance_at_mean=lambda mu: mu * (1 - mu),
)
POISSON = Family(cumulant=exp, mean=exp, variance_at_mean=lambda mu: mu)


class GlmFit(NamedTuple):
    coefficients: dict[str, float]
    observations: int


def fit_glm(
    df: DataFrame, terms: Sequence[str], family: Family, exposure: str | None = None
) -> GlmFit:
    """Fit `label` on `terms` by maximum likelihood, using `weight` as a frequency weight.

    The log of `exposure` is used as an offset. If there are no events, no coefficients are returned.
    """
    weight, label, eta, mu = (
        col(name) for name in ("weight", "label", "_score", "_mean")
    )
    offset = log(exposure) if exposure else lit(0.0)
    df = materialize(df)
    totals_df = df.agg(
        F.sum(weight), F.sum(weight * label), F.sum(weight * exp(offset))
    )
    num_observations, num_events, total_exposure = totals_df.first()
    if not num_events:
        return GlmFit({}, num_observations or 0)

    x = [lit(1.0), *(col(term) for term in terms)]
    upper_indices = np.triu_indices(len(x))
    working_weight = weight * family.variance_at_mean(mu)
    agg_exprs = [
        F.sum(weight * (label * eta - family.cumulant(eta))),
        *(F.sum(weight * (label - mu) * value) for value in x),
        *(
            F.sum(working_weight * x[i] * x[j])
            for i, j in zip(*upper_indices, strict=True)
        ),
    ]

    def evaluate(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        linear_predictor = sum(
            (float(b) * value for b, value in zip(beta, x, strict=True)), offset
        )
        scored_df = df.withColumn("_score", linear_predictor).withColumn(
            "_mean", family.mean(eta)
        )
        log_likelihood, *derivatives = scored_df.agg(*agg_exprs).first()
        information = np.zeros((len(x), len(x)))
        information[upper_indices] = information.T[upper_indices] = derivatives[
            len(x) :
        ]
        return log_likelihood, np.array(derivatives[: len(x)]), information

    initial_beta = np.array(
        [math.log(num_events / total_exposure), *(0.0 for _ in terms)]
    )
    estimates = maximize_likelihood(evaluate, initial_beta).tolist()
    return GlmFit(
        dict(zip([INTERCEPT, *terms], estimates, strict=True)), num_observations
    )


def maximize_likelihood(evaluate: Callable, beta: np.ndarray) -> np.ndarray:
    """Maximize a concave log-likelihood, given its value, gradient and information matrix."""
    best_log_likelihood = -math.inf
    step = np.zeros_like(beta)
    failed_steps = 0
    while failed_steps < MAX_FAILED_STEPS:
        log_likelihood, gradient, information = evaluate(beta + step)
        failed_steps = 0 if log_likelihood > best_log_likelihood else failed_steps + 1
        if failed_steps and not math.isclose(
            log_likelihood, best_log_likelihood, rel_tol=1e-12
        ):
            step /= 2
            continue
        best_log_likelihood = max(best_log_likelihood, log_likelihood)
        beta = beta + step
        step = np.linalg.lstsq(information, gradient, rcond=1e-13)[0]
        if gradient @ step < MIN_IMPROVEMENT:
            return beta + step
    raise ArithmeticError("The regression is stuck short of its optimum.")
