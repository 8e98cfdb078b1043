"""Scoring trigrams from their statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import blended_score, confidence_weight


def interpolation_weights(stats: DataFrame) -> DataFrame:
    """Adds k3 (from n3) and k2 (from n2), both in [0.5, 1)."""
    return stats.withColumn("k3", confidence_weight(F.col("n3"))).withColumn("k2", confidence_weight(F.col("n2")))


def score_trigrams(stats: DataFrame, by: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """The knowledge base: every trigram with its blended score ``prob``.

    ``prob`` is NULL when c2, c1 or c0 is 0. Scores are not normalised; a
    context's scores need not sum to 1.
    """
    prob = blended_score("n1", "n2", "n3", "c0", "c1", "c2")
    return stats.select(*by, "w1", "w2", "w3", *keep, prob.alias("prob"))


def distinct_predictions(kb: DataFrame) -> DataFrame:
    """One row per distinct (w1, w2, w3, prob), for statistics loaded with
    repeated rows."""
    return kb.dropDuplicates(["w1", "w2", "w3", "prob"])
