"""Cheap estimates and samples for monitoring and review.

Distinct counts use HyperLogLog++ sketches, merged map-side, so each task
holds a fixed-size sketch per group however many rows it sees. Quantiles use
Spark's mergeable quantile summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import counts as C
from . import profiles


def approx_distinct_trigrams_per_shard(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (w1, w2, w3) per shard; 1% standard error."""
    key = F.xxhash64("w1", "w2", "w3")
    return records.groupBy("shard_id").agg(F.approx_count_distinct(key, rsd).alias("est_trigrams"))


def approx_distinct_words(ngrams: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated vocabulary overall and per position; 0.4% standard error.

    The overall sketch is the union of per-position sketches, so it is built
    from one pass with the three words unpivoted.
    """
    tokens = ngrams.select(F.explode(F.array(
        F.struct(F.lit(1).alias("pos"), F.col("w1").alias("t")),
        F.struct(F.lit(2).alias("pos"), F.col("w2").alias("t")),
        F.struct(F.lit(3).alias("pos"), F.col("w3").alias("t")),
    )).alias("x")).select("x.pos", "x.t")
    return tokens.agg(
        F.approx_count_distinct("t", rsd).alias("est_tokens"),
        F.approx_count_distinct(F.when(F.col("pos") == 1, F.col("t")), rsd).alias("est_w1"),
        F.approx_count_distinct(F.when(F.col("pos") == 2, F.col("t")), rsd).alias("est_w2"),
        F.approx_count_distinct(F.when(F.col("pos") == 3, F.col("t")), rsd).alias("est_w3"),
    )


def approx_candidate_count_quantiles(counts: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                                     accuracy: int = 10000) -> DataFrame:
    """Quantiles of the number of next words per context (rank error at most
    1/accuracy of the number of contexts)."""
    per_ctx = profiles.candidates_per_context(counts)
    qs = list(quantiles)
    row = per_ctx.agg(F.percentile_approx("candidates", qs, accuracy).alias("v"))
    spark = counts.sparkSession
    grid = spark.createDataFrame([(i, float(q)) for i, q in enumerate(qs)], "i int, q double")
    values = row.scalar()
    return grid.select("q", F.element_at(values, F.col("i") + 1).cast("long").alias("value"))


def approx_top_contexts(counts: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` heaviest contexts by c2 with their totals.

    The context totals are exact sums combined map-side; the top-``top``
    selection keeps ``top`` rows per task (Spark's take-ordered plan), so the
    memory of the selection is bounded by ``top`` rather than by the data.
    """
    order = [F.col("c2").desc(), F.col("w1").asc(), F.col("w2").asc()]
    return C.context_counts(counts).orderBy(*order).limit(top).select("w1", "w2", F.col("c2").alias("est_c2"))


def draw_contexts(counts: DataFrame, n: int = 10, seed: int = 7, min_candidates: int = 5) -> DataFrame:
    """``n`` contexts drawn uniformly without replacement among those with at
    least ``min_candidates`` candidates. ``counts``: one row per trigram.

    The draw orders contexts by a seeded hash, which is a random permutation
    that does not depend on how the data is partitioned, so a seed always
    draws the same contexts.
    """
    eligible = counts.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_candidates)
    return eligible.orderBy(F.xxhash64("w1", "w2", F.lit(seed)), "w1", "w2").limit(n).select("w1", "w2")
