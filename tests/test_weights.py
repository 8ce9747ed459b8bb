"""Least-risk weights against the conditions of a smallest value; all returns are made up."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepaths.operators.weights import least_risk
from pricepaths.plans.risk import least_risk_weights


def _gap(products, weights):
    """How far the risk may at most lie above the smallest one, by its slope."""
    slope = products @ weights
    return 2 * (weights @ slope - slope.min())


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 12), st.integers(2, 40), st.integers(0, 10**6), st.booleans())
def test_no_other_weights_have_less_risk(symbols, days, seed, related):
    rng = np.random.default_rng(seed)
    returns = rng.normal(0, rng.uniform(1e-3, 0.1, symbols), (days, symbols))
    if related:
        returns[:, symbols // 2 :] = returns[:, :1] * rng.uniform(-2, 2, symbols - symbols // 2)
    centred = returns - returns.mean(axis=0)
    products = centred.T @ centred
    weights = least_risk(products)
    assert (weights >= 0).all() and abs(weights.sum() - 1) < 1e-12
    equal = np.full(symbols, 1 / symbols)
    assert _gap(products, weights) <= 1e-12 * products.diagonal().max() + 1e-12 * (equal @ products @ equal)


def test_two_independent_symbols_and_a_hedge():
    assert np.allclose(least_risk(np.diag([1.0, 4.0])), [0.8, 0.2])
    assert np.allclose(least_risk(np.array([[1.0, -2.0], [-2.0, 4.0]])), [2 / 3, 1 / 3])
    assert np.allclose(least_risk(np.zeros((3, 3))).sum(), 1)


def test_jobs_get_weights_with_less_risk_than_equal_ones(spark, data_dir):
    rows = least_risk_weights(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    jobs = rows.groupby("job_id")
    assert len(rows) and (abs(jobs.weight.sum() - 1) < 1e-9).all()
    assert (rows.least_stddev <= rows.equal_stddev * (1 + 1e-9)).all()
    assert (jobs.position.max() == jobs.size()).all() and (rows.n_returns > jobs.position.transform("max")).all()
