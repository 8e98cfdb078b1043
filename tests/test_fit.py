"""The fitted blend weights are the maximum of the likelihood (checked
against a brute-force grid) on estimates built by the test."""

from __future__ import annotations

import math

import numpy as np

from nextword.operators import fitting


def _loglik(p, lam):
    m = p @ lam
    if (m <= 0).any():
        return -math.inf
    return float(np.mean(np.log(m)))


def test_weights_match_grid_maximum(spark):
    rng = np.random.default_rng(3)
    n = 400
    p1 = rng.uniform(0.001, 0.02, n)
    p2 = np.where(rng.random(n) < 0.6, rng.uniform(0, 0.3, n), 0.0)
    p3 = np.where(rng.random(n) < 0.4, rng.uniform(0, 0.9, n), 0.0)
    p = np.stack([p3, p2, p1], axis=1)
    est = spark.createDataFrame([tuple(map(float, r)) for r in p], "p3 double, p2 double, p1 double")
    got = fitting.fit_interpolation_weights(est).first()
    best, best_lam = -math.inf, None
    steps = 400
    for i in range(steps + 1):
        for j in range(steps + 1 - i):
            lam = np.array([i, j, steps - i - j]) / steps
            v = _loglik(p, lam)
            if v > best:
                best, best_lam = v, lam
    assert got.events == n
    assert abs(got.l3 - best_lam[0]) < 0.005 and abs(got.l2 - best_lam[1]) < 0.005
    assert got.mean_log_lik >= best - 1e-9
    assert math.isclose(got.l3 + got.l2 + got.l1, 1.0, abs_tol=1e-12)


def test_boundary_optimum(spark):
    # Made-up estimates where the unigram estimate never helps.
    rows = [(0.5, 0.1, 0.001)] * 50 + [(0.2, 0.4, 0.001)] * 50
    est = spark.createDataFrame(rows, "p3 double, p2 double, p1 double")
    got = fitting.fit_interpolation_weights(est).first()
    assert got.l1 < 1e-6
    assert got.l3 >= 0 and got.l2 >= 0
