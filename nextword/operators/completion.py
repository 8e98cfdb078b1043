"""Longer and fallback answers to lookup requests: typed texts continued word by
word, and next words from the last word alone where its context is unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import tokens
from ..functions.scoring import confidence_weight
from . import counts as C
from .requests import DEFAULT_K, distinct_requests, request_contexts


def complete_typed_text(best: DataFrame, requests: DataFrame, most: int = 5) -> DataFrame:
    """Each request with a known context continued by up to ``most`` words.

    ``best`` holds the best next word of every context (w1, w2, w3, prob). Each
    distinct context is continued once; a text that has reached an unknown pair
    keeps that pair, so it finds nothing more and stays spread over the tasks.
    """
    asked = request_contexts(requests).filter(F.col("w1").isNotNull()).select("request_id", "w1", "w2")
    texts = asked.select("w1", "w2").distinct().select(
        "w1", "w2", F.col("w1").alias("a"), F.col("w2").alias("b"),
        F.array().cast("array<string>").alias("completion"), F.lit(1.0).alias("score"),
    )
    following = best.select(F.col("w1").alias("a"), F.col("w2").alias("b"), F.col("w3").alias("next"), "prob")
    found = F.col("next").isNotNull()
    for turn in range(most):
        texts = texts.join(following, ["a", "b"], "left" if turn else "inner").select(
            "w1", "w2",
            F.when(found, F.col("b")).otherwise(F.col("a")).alias("a"), F.coalesce("next", "b").alias("b"),
            F.when(found, F.array_append("completion", F.col("next"))).otherwise(F.col("completion")).alias("completion"),
            F.when(found, F.col("score") * F.col("prob")).otherwise(F.col("score")).alias("score"),
        )
    return asked.join(texts, ["w1", "w2"]).select(
        "request_id", "completion", F.size("completion").cast("long").alias("words"), "score"
    )


def answer_unseen_contexts(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """Up to k next words for every request with a word but no known context.

    Level 2 ranks the words that follow the last word anywhere, by the blend of
    pair and word estimates; level 1, for a last word that nothing follows,
    ranks all words by their frequency. ``counts``: w1, w2, w3, n3.
    """
    typed = tokens(F.col("typed"))
    k = F.coalesce(F.col("k"), F.lit(DEFAULT_K))
    asked = distinct_requests(requests).filter(F.size(typed) >= 1).select(
        "request_id", k.alias("k"), F.get(typed, F.size(typed) - 2).alias("w1"), F.element_at(typed, -1).alias("w2")
    ).filter("k > 0")
    known = counts.select("w1", "w2").distinct()
    # Single words have no context to look up.
    unseen = asked.filter("w1 is not null").join(known, ["w1", "w2"], "left_anti").select("request_id", "k", "w2")
    unseen = unseen.union(asked.filter("w1 is null").select("request_id", "k", "w2"))
    largest = max(1, requests.agg(F.max(k)).first()[0] or 0)

    total = C.total_words(counts).scalar()
    frequent = C.last_word_counts(counts).withColumn("unigram", F.try_divide("n1", total))
    order = [F.col("score").desc_nulls_last(), F.col("w3").asc()]

    middle = C.middle_word_counts(counts)
    weight = confidence_weight(F.col("n2"))
    pairs = (
        C.suffix_counts(counts).join(unseen.select("w2").distinct(), "w2", "left_semi")
        .join(middle, "w2").join(frequent, "w3")
        .select("w2", "w3", (weight * F.try_divide("n2", "c1") + (1 - weight) * F.col("unigram")).alias("score"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("w2").orderBy(*order)).cast("long"))
        .filter(F.col("rank") <= largest)
    )
    by_pair = unseen.join(pairs, "w2").filter("rank <= k").select(
        "request_id", F.col("w2").alias("last_word"), F.lit(2).alias("level"), "rank", "w3", "score"
    )

    # At most ``largest`` words, so one row holds them all.
    top = frequent.select("w3", F.col("unigram").alias("score")).orderBy(*order).limit(largest)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    top = top.agg(F.array_sort(F.collect_list(F.struct("rank", "w3", "score")))).scalar()
    by_word = unseen.join(middle, "w2", "left_anti").select(
        "request_id", F.col("w2").alias("last_word"), F.lit(1).alias("level"), F.inline(F.slice(top, F.lit(1), F.col("k")))
    )
    return by_pair.union(by_word)
