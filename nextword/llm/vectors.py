"""Vectors that take part in comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(vector: str) -> Column:
    return F.col(vector).cast("array<double>")


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    inf = float("inf")
    return F.coalesce(
        F.forall(as_doubles(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(inf))), F.lit(False)
    )
