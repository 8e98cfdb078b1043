"""The interpolated trigram score and its confidence weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def confidence_weight(n: Column) -> Column:
    """(ln(n+1) + 1) / (ln(n+1) + 2): 0.5 at n = 0, rising towards 1."""
    lg = F.log(n + F.lit(1))
    return (lg + 1) / (lg + 2)


def blended_score(n1, n2, n3, c0, c1, c2, k2=None, k3=None) -> Column:
    """k3*n3/c2 + (1-k3)*k2*n2/c1 + (1-k3)*(1-k2)*n1/c0, NULL if a divisor is 0.

    The three terms are the trigram, bigram and unigram estimates; the weights
    give more trust to the more specific estimate the more often it was seen.
    The operand order is fixed so results are reproducible bit for bit.
    """
    n1, n2, n3, c0, c1, c2 = (F.col(x) if isinstance(x, str) else x for x in (n1, n2, n3, c0, c1, c2))
    k3 = confidence_weight(n3) if k3 is None else k3
    k2 = confidence_weight(n2) if k2 is None else k2
    return (
        k3 * F.try_divide(n3, c2)
        + (F.lit(1) - k3) * k2 * F.try_divide(n2, c1)
        + (F.lit(1) - k3) * (F.lit(1) - k2) * F.try_divide(n1, c0)
    )
