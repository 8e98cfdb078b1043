"""What users did after seeing suggestions: acceptance, hit rates and how
well the scores predict the words actually typed next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_day, utc_hour_start
from . import ranking
from .requests import request_contexts


def typed_next_words(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Events: feedback rows with a typed next word whose request is logged
    and has a context. Columns: event_ts, w1, w2, next_word, plus feedback
    columns. Orphan feedback (request not logged) is left out."""
    ctx = request_contexts(requests).filter(F.col("w1").isNotNull()).select("request_id", "w1", "w2")
    return feedback.filter(F.col("next_word").isNotNull()).join(ctx, "request_id")


def score_hits(kb: DataFrame, events: DataFrame, k: int = 5) -> DataFrame:
    """Each event with the rank of its next word among the context's top k
    (NULL when absent or the context is unseen)."""
    asked = events.select("w1", "w2").distinct()
    top = ranking.predict_next_words(kb, asked, k).select("w1", "w2", F.col("w3").alias("next_word"), "rank")
    return events.join(top, ["w1", "w2", "next_word"], "left")


def suggestion_hit_rate(kb: DataFrame, requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per UTC day of the event: events, hits at rank 1 and within the top
    five, and their rates."""
    hits = score_hits(kb, typed_next_words(requests, feedback))
    return (
        hits.groupBy(utc_day(F.col("event_ts")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("rank") == 1, 1)).alias("hits_at_1"),
            F.count(F.when(F.col("rank") <= 5, 1)).alias("hits_at_5"),
        )
        .withColumn("rate_at_1", F.col("hits_at_1") / F.col("events"))
        .withColumn("rate_at_5", F.col("hits_at_5") / F.col("events"))
    )


def hourly_hit_counts(hits: DataFrame) -> DataFrame:
    """Per UTC hour of the event: events, hits at 1 and at 5."""
    return hits.groupBy(utc_hour_start(F.col("event_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("rank") == 1, 1)).alias("hits_at_1"),
        F.count(F.when(F.col("rank") <= 5, 1)).alias("hits_at_5"),
    )


def feedback_acceptance_by_rank(feedback: DataFrame) -> DataFrame:
    """Per model release and accepted position (NULL: nothing accepted): rows
    and their share of the release's rows. One aggregation; the share is a
    window over the few aggregated rows of each release."""
    per_rank = feedback.groupBy("model_version", "chosen_rank").agg(F.count(F.lit(1)).alias("feedback"))
    total = F.sum("feedback").over(Window.partitionBy("model_version"))
    return per_rank.select("model_version", "chosen_rank", "feedback", (F.col("feedback") / total).alias("share"))


def heldout_perplexity(kb: DataFrame, requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Events, events whose (context, next word) has a score, the mean
    negative log score over those, and its exponential (perplexity), in one
    pass over the events."""
    events = typed_next_words(requests, feedback).select("w1", "w2", F.col("next_word").alias("w3"))
    scores = kb.filter(F.col("prob").isNotNull()).select("w1", "w2", "w3", "prob")
    out = events.join(scores, ["w1", "w2", "w3"], "left").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("prob").alias("scored"),
        F.avg(-F.log(F.col("prob"))).alias("mean_neg_log"),
    )
    return out.select("events", "scored", "mean_neg_log", F.exp("mean_neg_log").alias("perplexity"))
