"""Learning fixed blend weights for the trigram, bigram and unigram
estimates from the words users actually typed next.

The mean log-likelihood of (l3, l2, l1) on the simplex is concave, so a
sequential quadratic method finds its maximum: each round aggregates the
gradient and Hessian over all events in one distributed pass, maximises the
quadratic model exactly over the simplex (3 weights, enumerated faces, on the
driver), and line-searches the true objective in a second pass. Only a handful
of numbers per round reach the driver; the events never do.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import counts as C
from .feedback import typed_next_words

P = ["p3", "p2", "p1"]


def estimate_table(counts: DataFrame, requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per event: the trigram, bigram and unigram estimates (p3, p2, p1) of the
    typed next word x: n3(w1,w2,x)/c2, n2(w2,x)/c1, n1(x)/c0, absent counts 0.
    Only events with n1(x) > 0 and c2 > 0 are kept."""
    ev = typed_next_words(requests, feedback).select("w1", "w2", F.col("next_word").alias("w3"))
    c0 = C.total_words(counts).scalar()
    zero = F.lit(0).cast("long")
    t = (
        ev.join(C.context_counts(counts).filter(F.col("c2") > 0), ["w1", "w2"])
        .join(C.last_word_counts(counts).filter(F.col("n1") > 0), ["w3"])
        .join(C.middle_word_counts(counts), ["w2"])
        .join(counts, ["w1", "w2", "w3"], "left")
        .join(C.suffix_counts(counts), ["w2", "w3"], "left")
    )
    return t.select(
        (F.coalesce("n3", zero) / F.col("c2")).alias("p3"),
        (F.coalesce("n2", zero) / F.col("c1")).alias("p2"),
        (F.col("n1") / c0).alias("p1"),
    )


def _mix(lam) -> F.Column:
    return sum((F.lit(float(w)) * F.col(p) for w, p in zip(lam, P)), F.lit(0.0))


def _derivatives(est: DataFrame, lam):
    m = _mix(lam)
    aggs = [F.avg(F.col(p) / m).alias(f"g{i}") for i, p in enumerate(P)]
    for i, j in itertools.combinations_with_replacement(range(3), 2):
        aggs.append(F.avg(F.col(P[i]) * F.col(P[j]) / (m * m)).alias(f"h{i}{j}"))
    r = est.agg(*aggs).first()
    g = np.array([r[f"g{i}"] for i in range(3)])
    h = np.zeros((3, 3))
    for i, j in itertools.combinations_with_replacement(range(3), 2):
        h[i, j] = h[j, i] = -r[f"h{i}{j}"]
    return g, h


def _objectives(est: DataFrame, points) -> list[float]:
    aggs = []
    for i, lam in enumerate(points):
        m = _mix(lam)
        aggs.append(F.avg(F.when(m > 0, F.ln(m))).alias(f"o{i}"))
        aggs.append(F.count(F.when(m <= 0, 1)).alias(f"z{i}"))
    r = est.agg(*aggs).first()
    return [(-math.inf if r[f"z{i}"] else r[f"o{i}"]) for i in range(len(points))]


def _best_on_simplex(lam, g, h):
    """Maximises g.d + d'Hd/2 over d with lam + d on the simplex, by solving
    the equality-constrained problem on every face and keeping the best
    feasible point."""
    best, best_val = lam, 0.0
    for size in (3, 2, 1):
        for face in itertools.combinations(range(3), size):
            idx = list(face)
            n = len(idx)
            # Target point x on the face: x_j = 0 off the face, sum x = 1.
            kkt = np.zeros((n + 1, n + 1))
            kkt[:n, :n] = h[np.ix_(idx, idx)]
            kkt[:n, n] = 1.0
            kkt[n, :n] = 1.0
            # Model in terms of x: g.(x-lam) + (x-lam)'H(x-lam)/2.
            rhs = np.zeros(n + 1)
            rhs[:n] = -(g[idx] - (h @ lam)[idx])
            rhs[n] = 1.0
            try:
                sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
            except np.linalg.LinAlgError:
                continue
            x = np.zeros(3)
            x[idx] = sol[:n]
            if (x < -1e-12).any():
                continue
            x = np.clip(x, 0, None)
            x /= x.sum()
            d = x - lam
            val = g @ d + 0.5 * d @ h @ d
            if val > best_val + 1e-18:
                best, best_val = x, val
    return best


def fit_interpolation_weights(est: DataFrame, rounds: int = 40, tol: float = 1e-12) -> DataFrame:
    """One row: l3, l2, l1, mean_log_lik, events. ``est`` should be a
    checkpointed table of (p3, p2, p1); each round reads it twice."""
    spark = est.sparkSession
    events = est.count()
    if events == 0:
        return spark.createDataFrame([(None, None, None, None, 0)],
                                     "l3 double, l2 double, l1 double, mean_log_lik double, events long")
    lam = np.array([1 / 3, 1 / 3, 1 / 3])
    obj = _objectives(est, [lam])[0]
    for _ in range(rounds):
        g, h = _derivatives(est, lam)
        target = _best_on_simplex(lam, g, h)
        steps = [1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 0.015625]
        cands = [lam + t * (target - lam) for t in steps]
        vals = _objectives(est, cands)
        k = int(np.argmax(vals))
        if vals[k] <= obj:
            break
        moved = np.abs(cands[k] - lam).max()
        lam, gain, obj = cands[k], vals[k] - obj, vals[k]
        if gain <= tol * max(1.0, abs(obj)) and moved < 1e-7:
            break
    lam = np.clip(lam, 0, None)
    lam /= lam.sum()
    return spark.createDataFrame(
        [(float(lam[0]), float(lam[1]), float(lam[2]), float(obj), int(events))],
        "l3 double, l2 double, l1 double, mean_log_lik double, events long",
    )
