"""Weighted counts of trigrams and of their word pairs and words.

All counts are sums of occurrences (not numbers of rows) and are positional:
a word's middle-position total (c1) differs from its last-position total (n1).
``by`` adds leading grouping columns (for instance a corpus name) so the same
operators build several independent models in one pass.

Every aggregate here is a sum, so Spark combines map-side before the shuffle;
a word that appears in a third of all records reaches its reducer as one
partial sum per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trigram_counts(ngrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n3: total occurrences of each (w1, w2, w3) over all years."""
    return ngrams.groupBy(*by, "w1", "w2", "w3").agg(F.sum("occurrences").alias("n3"))


def context_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """c2: weighted count of each leading pair (w1, w2)."""
    return counts.groupBy(*by, "w1", "w2").agg(F.sum("n3").alias("c2"))


def middle_word_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """c1: weighted count of each word in the middle position."""
    return counts.groupBy(*by, "w2").agg(F.sum("n3").alias("c1"))


def suffix_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n2: weighted count of each trailing pair (w2, w3)."""
    return counts.groupBy(*by, "w2", "w3").agg(F.sum("n3").alias("n2"))


def last_word_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n1: weighted count of each word in the last position."""
    return counts.groupBy(*by, "w3").agg(F.sum("n3").alias("n1"))


def total_words(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """c0: corpus size in words, three per trigram occurrence (0 when empty)."""
    total = F.coalesce(F.sum("n3"), F.lit(0).cast("long")) * F.lit(3).cast("long")
    if by:
        return counts.groupBy(*by).agg(total.alias("c0"))
    return counts.agg(total.alias("c0"))


def _level(frame: DataFrame, level: int, total: str) -> DataFrame:
    cols = [F.col(w) if w in frame.columns else F.lit(None).cast("string").alias(w) for w in ("w1", "w2", "w3")]
    return frame.select(*cols, F.lit(level).cast("long").alias("level"), F.col(total).alias("total"))


def context_rollup(ngrams: DataFrame) -> DataFrame:
    """Trigram, context and middle-word subtotals of the yearly records in one
    table, tagged like grouping sets (w2, w1, w3), (w2, w1), (w2): levels 0,
    1 and 3 (the grouping id), unused words NULL.

    The coarser levels are summed from the trigram totals rather than by
    expanding every raw record three times; the trigram shuffle is shared.
    """
    counts = trigram_counts(ngrams)
    return (
        _level(counts, 0, "n3")
        .unionByName(_level(context_counts(counts), 1, "c2"))
        .unionByName(_level(middle_word_counts(counts), 3, "c1"))
    )


def suffix_rollup(counts: DataFrame) -> DataFrame:
    """Trigram, suffix, last-word and grand totals of the trigram counts,
    tagged like rollup (w3, w2, w1): levels 0, 1, 3 and 7; level 7 holds the
    grand total, c0 / 3."""
    grand = counts.agg(F.coalesce(F.sum("n3"), F.lit(0).cast("long")).alias("t"))
    return (
        _level(counts, 0, "n3")
        .unionByName(_level(suffix_counts(counts), 1, "n2"))
        .unionByName(_level(last_word_counts(counts), 3, "n1"))
        .unionByName(_level(grand, 7, "t"))
    )
