"""Kneser-Ney scores: shorter contexts count in how many places a word occurs, not how often.

Each trigram gives up a discount, and a context's discounts are shared out by the
pair estimate, which is made from the word estimate in the same way. The scores of
a context over all words of the corpus sum to 1. Trigrams that never occurred
(``n3`` of 0) take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .feedback import typed_next_words


def discount(frame: DataFrame, count: str) -> Column:
    """What is taken off each ``count``, from how many are 1 and how many 2; 0 if none is 1. A scalar subquery."""
    ones, twos = F.count_if(F.col(count) == 1), F.count_if(F.col(count) == 2)
    return frame.agg(F.coalesce(F.try_divide(ones, ones + 2 * twos), F.lit(0.0)).alias("discount")).scalar()


def pair_estimates(counts: DataFrame) -> DataFrame:
    """For each pair (w2, w3), ``p2``: how likely w3 follows w2, whatever comes before."""
    pairs = counts.groupBy("w2", "w3").agg(F.count(F.lit(1)).alias("before"))
    middle = pairs.groupBy("w2").agg(F.sum("before").alias("places"), F.count(F.lit(1)).alias("followers"))
    last = pairs.groupBy("w3").agg(F.count(F.lit(1)).alias("preceders"))
    off = discount(pairs, "before")
    word = F.col("preceders") / pairs.agg(F.count(F.lit(1)).alias("pairs")).scalar()
    return pairs.join(last, "w3").join(middle, "w2").select(
        "w2", "w3", ((F.col("before") - off) / F.col("places") + off * F.col("followers") / F.col("places") * word).alias("p2")
    )


def kneser_ney_scores(counts: DataFrame) -> DataFrame:
    """Every trigram of ``counts`` (w1, w2, w3, n3) that occurred, with its score ``prob``."""
    counts = counts.filter("n3 > 0")
    contexts = counts.groupBy("w1", "w2").agg(F.sum("n3").alias("c2"), F.count(F.lit(1)).alias("followers"))
    off = discount(counts, "n3")
    return counts.join(pair_estimates(counts), ["w2", "w3"]).join(contexts, ["w1", "w2"]).select(
        "w1", "w2", "w3", ((F.col("n3") - off) / F.col("c2") + off * F.col("followers") / F.col("c2") * F.col("p2")).alias("prob")
    )


def compare_perplexity(scores: DataFrame, other: DataFrame, requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """How well two knowledge bases predict the words users typed next: one row with the number of events
    that both can score, and the perplexity of each on these."""
    events = typed_next_words(requests, feedback).select("w1", "w2", F.col("next_word").alias("w3"))
    both = events.join(scores, ["w1", "w2", "w3"]).join(other.withColumnRenamed("prob", "other"), ["w1", "w2", "w3"])
    return both.filter("prob > 0 and other > 0").agg(
        F.count(F.lit(1)).alias("events"), F.exp(F.avg(-F.log("prob"))).alias("perplexity"),
        F.exp(F.avg(-F.log("other"))).alias("other_perplexity"),
    )
