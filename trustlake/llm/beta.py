"""Quantiles of beta distributions.

A host with few pages has a skewed posterior, for which a normal approximation would give an inaccurate bound.
"""

from math import lgamma, log
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_TOLERANCE = 1e-11

# Convergence takes about five iterations. With billions of observations, rounding error may stay above the tolerance.
_MAX_ITERATIONS = 50


def beta_quantile(a: Column | str, b: Column | str, probability: float) -> Column:
    """Return the Beta(a, b) quantile at ``probability``, or null unless ``a`` and ``b`` are positive and finite."""
    if not 0 < probability < 1:
        raise ValueError("probability must lie between 0 and 1")

    @arrow_udf("double")
    def quantile_udf(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (
            shape.cast(pa.float64()).to_numpy(zero_copy_only=False) for shape in (a, b)
        )
        valid = (a > 0) & (b > 0) & np.isfinite(a + b)
        return pa.array(
            solve_beta_quantiles(
                np.where(valid, a, 1), np.where(valid, b, 1), probability
            ),
            mask=~valid,
        )

    return quantile_udf(a, b)


def solve_beta_quantiles(
    a: np.ndarray, b: np.ndarray, probability: float
) -> np.ndarray:
    """Compute quantiles by Newton's method in logit space, where the concave log CDF guarantees convergence.

    Convergence is checked per element, so a result doesn't depend on the rest of its batch.
    """
    log_gamma = np.vectorize(lgamma, otypes=[float])
    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)
    logits = np.log(a / b) + NormalDist().inv_cdf(probability) * np.sqrt(
        1 / (a + 1) + 1 / (b + 1)
    )
    active = np.arange(len(a))
    for _ in range(_MAX_ITERATIONS):
        log_cdf, log_pdf = _log_cdf_and_pdf(
            a[active], b[active], log_beta[active], logits[active]
        )
        step = (log(probability) - log_cdf) * np.exp(log_cdf - log_pdf)
        logits[active] += step
        active = active[np.abs(step) > _TOLERANCE * (1 + np.abs(logits[active]))]
        if not len(active):
            break
    return np.exp(-np.logaddexp(0, -logits))


def _log_cdf_and_pdf(
    a: np.ndarray, b: np.ndarray, log_beta: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Evaluate the log CDF and log PDF of the logit-transformed beta distribution at ``logits``."""
    log_x = -np.logaddexp(0, -logits)
    log_complement = -np.logaddexp(0, logits)
    log_pdf = a * log_x + b * log_complement - log_beta
    is_lower_tail = logits < np.log((a + 1) / (b + 1))
    tail_a, tail_b, tail_x = np.where(
        is_lower_tail, [a, b, np.exp(log_x)], [b, a, np.exp(log_complement)]
    )
    log_cdf = log_pdf + np.log(_continued_fraction(tail_a, tail_b, tail_x) / tail_a)
    log_cdf[~is_lower_tail] = np.log(
        -np.expm1(np.minimum(log_cdf[~is_lower_tail], -_TOLERANCE))
    )
    return log_cdf, log_pdf


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) by Lentz's method.

    It converges quickly for ``x`` below the mean.
    """
    d = 1 / (1 - (a + b) * x / (a + 1))
    c, result, active, depth = np.ones_like(d), d.copy(), np.arange(len(d)), 0
    while len(active):
        depth += 1
        even_term = depth * (b - depth) * x / ((a + 2 * depth - 1) * (a + 2 * depth))
        odd_term = (
            -(a + depth) * (a + b + depth) * x / ((a + 2 * depth) * (a + 2 * depth + 1))
        )
        for term in (even_term, odd_term):
            c, d = 1 + term / c, 1 / (1 + term * d)
            result[active] *= c * d
        unconverged = np.abs(c * d - 1) > _TOLERANCE / 100
        a, b, x, c, d, active = (
            values[unconverged] for values in (a, b, x, c, d, active)
        )
    return result
