from math import comb

import numpy as np
import pytest

from tests.support import tuples
from trustlake.llm.beta import beta_quantile, solve_beta_quantiles
from trustlake.operators.groups import create_literal_df

pytestmark = pytest.mark.filterwarnings("error::RuntimeWarning")


@pytest.mark.parametrize("probability", [0.001, 0.05, 0.5, 0.99])
def test_integer_shapes_match_binomial_tail(probability):
    a, b = np.random.default_rng(17).integers(1, 120, size=(2, 200))
    for min_successes, trials, x in zip(
        a.tolist(),
        (a + b - 1).tolist(),
        solve_beta_quantiles(a, b, probability).tolist(),
    ):
        tail = sum(
            comb(trials, k) * x**k * (1 - x) ** (trials - k)
            for k in range(min_successes, trials + 1)
        )
        assert tail == pytest.approx(probability, rel=1e-7)


@pytest.mark.parametrize("probability", [0.001, 0.05, 0.5, 0.99])
def test_skewed_shapes_match_closed_forms(probability):
    shapes = np.logspace(-12, 9, 43)
    half = np.array([0.5])
    ones = np.ones_like(shapes)
    assert solve_beta_quantiles(shapes, ones, probability) == pytest.approx(
        probability ** (1 / shapes), abs=1e-9
    )
    assert solve_beta_quantiles(ones, shapes, probability) == pytest.approx(
        1 - (1 - probability) ** (1 / shapes), abs=1e-9
    )
    assert solve_beta_quantiles(half, half, probability) == pytest.approx(
        np.sin(np.pi * probability / 2) ** 2
    )


def test_large_shapes_match_normal_approximation():
    lower_bound = 0.3 - 1.644854 * np.sqrt(0.3 * 0.7 / 1e10)
    assert solve_beta_quantiles(
        np.array([3e9]), np.array([7e9]), 0.05
    ) == pytest.approx(lower_bound, abs=1e-8)


def test_invalid_shapes_return_null(spark):
    shapes = [
        (1.0, 1),
        (None, 1),
        (1.0, None),
        (0.0, 1),
        (1.0, -1),
        (float("nan"), 1),
        (float("inf"), 1),
    ]
    actual = tuples(
        create_literal_df(spark, shapes, "a double, b int").select(
            beta_quantile("a", "b", 0.25)
        )
    )
    assert [value for (value,) in actual] == [pytest.approx(0.25), *[None] * 6]
