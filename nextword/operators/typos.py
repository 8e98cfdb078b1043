"""Answers for contexts that are unknown because of a typing error.

Two words are near if one becomes the other by inserting, deleting or replacing a
character. Then they have a form in common when each may lose one character. So
all words are joined on hashes of these forms, and pairs that meet are compared
in full. This happens once per distinct word; contexts are joined on whole words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import ranking

MEANT = ["typed_w1", "typed_w2", "w1", "w2"]


def shortened(word: str) -> Column:
    """Hashes of a word and of all that is left of it without one of its characters."""
    places = F.sequence(F.lit(0), F.length(word))  # place 0 leaves the word whole
    return F.array_distinct(F.transform(places, lambda n: F.xxhash64(
        F.when(n == 0, F.col(word)).otherwise(F.concat(F.substring(F.col(word), F.lit(1), n - 1), F.substring(F.col(word), n + 1, F.length(word)))),
    )))


def near_words(typed: DataFrame, words: DataFrame) -> DataFrame:
    """All pairs of a ``typed`` and another ``word`` one edit apart."""
    forms = typed.distinct().withColumn("form", F.explode(shortened("typed")))
    known = words.distinct().withColumn("form", F.explode(shortened("word")))
    return (
        forms.join(known, "form").filter(F.levenshtein("typed", "word", 1) == 1)
        .select("typed", "word").distinct()
    )


def meant_contexts(asked: DataFrame, contexts: DataFrame) -> DataFrame:
    """For each of the ``asked`` contexts (w1, w2) that is not among ``contexts`` (w1, w2, c2), the one it was
    probably meant to be: one word is equal and the other near, and of several the most frequent counts,
    then the smallest. Columns ``typed_w1``, ``typed_w2``, ``w1``, ``w2``."""
    unknown = asked.select("w1", "w2").distinct().join(contexts, ["w1", "w2"], "left_anti")
    found = []
    for wrong, right in (("w1", "w2"), ("w2", "w1")):
        # Only words beside a right word that somebody typed can be meant.
        beside = contexts.join(unknown.select(right).distinct(), right, "left_semi")
        near = near_words(unknown.select(F.col(wrong).alias("typed")), beside.select(F.col(wrong).alias("word")))
        found.append(
            unknown.join(near, unknown[wrong] == near["typed"])
            .select(F.col("w1").alias("typed_w1"), F.col("w2").alias("typed_w2"), F.col("word").alias(wrong), F.col(right))
            .join(beside, ["w1", "w2"]).select(*MEANT, "c2")
        )
    best = F.min(F.struct((-F.col("c2")).alias("rarity"), "w1", "w2")).alias("best")
    return found[0].unionByName(found[1]).groupBy("typed_w1", "typed_w2").agg(best).select("typed_w1", "typed_w2", "best.w1", "best.w2")


def answer_misspelled_contexts(kb: DataFrame, meant: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best next words of the contexts that misspelled ones were meant to be."""
    best = ranking.predict_next_words(kb, meant, k)
    return meant.join(best, ["w1", "w2"]).select(*MEANT, "rank", "w3", "prob")
