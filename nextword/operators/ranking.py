"""Ordering, top-k and lookup over the knowledge base.

Ranking is per context (w1, w2): best score first, NULL scores last, ties
broken by w3 in UTF-8 byte order. A rank filter with a constant k is planned
by Spark as a group limit that keeps only k rows per context in each map task
before the shuffle, so a context with a huge candidate list costs no more
than k rows of shuffle per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT = ["w1", "w2"]


def candidate_order() -> list[Column]:
    return [F.col("prob").desc_nulls_last(), F.col("w3").asc()]


def prediction_order() -> list[Column]:
    return [F.col("w1").asc(), F.col("w2").asc(), *candidate_order()]


def sort_predictions(kb: DataFrame, total_order: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """The knowledge base ordered by w1, w2, prob descending (NULL last), w3.

    ``total_order=True`` is a global range-partitioned sort. ``False`` only
    sorts within partitions clustered by context, which is all a per-context
    export needs and avoids the sampling pass of a global sort.
    """
    if total_order:
        return kb.orderBy(*[F.col(c) for c in by], *prediction_order())
    return kb.repartition(*by, *CONTEXT).sortWithinPartitions(*by, *prediction_order())


def rank_candidates(kb: DataFrame, by: Sequence[str] = ()) -> Column:
    return F.row_number().over(Window.partitionBy(*by, *CONTEXT).orderBy(*candidate_order()))


def top_k_next_words(kb: DataFrame, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """The k best next words of every context, with a 1-based ``rank``."""
    return (
        kb.withColumn("rank", rank_candidates(kb, by).cast("long"))
        .filter(F.col("rank") <= k)
        .select(*by, "w1", "w2", "w3", "prob", "rank")
    )


def predict_next_words(kb: DataFrame, contexts: DataFrame, k: int = 5) -> DataFrame:
    """Top-k lookup for a table of (w1, w2). Unseen contexts give no rows.

    Scores come from the whole knowledge base; the lookup only narrows which
    contexts are ranked (a semi join, broadcast when the asked set is small).
    """
    asked = kb.join(contexts.select(*CONTEXT).distinct(), CONTEXT, "left_semi")
    return top_k_next_words(asked, k)


def context_concentration(kb: DataFrame, trigrams: DataFrame | None = None) -> DataFrame:
    """Per context: candidates, the best word and score, and the margin of the
    best score over the second (NULL with one candidate or a NULL score).

    Candidates are counted by an aggregate; the two best come from a group
    limit of 2, so no context is ever held whole in one task's memory.
    ``trigrams``, such as the totals that ``kb`` was scored from, spare the count
    the work of scoring.
    """
    sizes = (kb if trigrams is None else trigrams).groupBy(*CONTEXT).agg(F.count(F.lit(1)).alias("n_candidates"))
    best = (
        top_k_next_words(kb, 2)
        .groupBy(*CONTEXT)
        .agg(
            F.max(F.when(F.col("rank") == 1, F.col("w3"))).alias("top_word"),
            F.max(F.when(F.col("rank") == 1, F.col("prob"))).alias("top_prob"),
            F.max(F.when(F.col("rank") == 2, F.col("prob"))).alias("second_prob"),
        )
    )
    return sizes.join(best, CONTEXT).select(
        *CONTEXT,
        "n_candidates",
        "top_word",
        "top_prob",
        (F.col("top_prob") - F.col("second_prob")).alias("margin"),
    )


def ranked_lists(top: DataFrame) -> DataFrame:
    """Per context, the array of top words in rank order (at most k long)."""
    return top.groupBy(*CONTEXT).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "w3"))), lambda x: x["w3"]).alias("top")
    )
