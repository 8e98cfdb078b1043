"""Suggestions while a word is being typed: the best next words of every context for
every beginning of a word, and the typing they spare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_day
from . import ranking
from .feedback import typed_next_words

BEGINNING = ["w1", "w2", "initial", "typed"]


def complete_half_typed_words(kb: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best next words of every context and beginning ``typed``, from one character to the
    whole word, with a 1-based ``rank``. Characters are code points; empty words have no beginning.

    All beginnings of a word share its initial, so words are shuffled once, by context
    and initial, before they are multiplied, and a context with very many next words
    is spread over several tasks.
    """
    words = kb.filter(F.length("w3") > 0).withColumn("initial", F.substring("w3", 1, 1)).repartition("w1", "w2", "initial")
    lengths = F.sequence(F.lit(1), F.length("w3"))
    begun = words.withColumn("typed", F.explode(F.transform(lengths, lambda n: F.substring(F.col("w3"), F.lit(1), n))))
    best = F.row_number().over(Window.partitionBy(*BEGINNING).orderBy(*ranking.candidate_order()))
    return begun.withColumn("rank", best.cast("long")).filter(F.col("rank") <= k).select("w1", "w2", "typed", "rank", "w3", "prob")


def needed_characters(kb: DataFrame, k: int = 5) -> DataFrame:
    """How many characters of each next word have to be typed before it is among the ``k`` best:
    ``w1``, ``w2``, ``w3``, ``needed``. Words that never get there are left out."""
    untyped = ranking.top_k_next_words(kb, k).select("w1", "w2", "w3", F.lit(0).alias("needed"))
    typed = complete_half_typed_words(kb, k).select("w1", "w2", "w3", F.length("typed").alias("needed"))
    return untyped.unionByName(typed).groupBy("w1", "w2", "w3").agg(F.min("needed").alias("needed"))


def keystroke_savings(kb: DataFrame, requests: DataFrame, feedback: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day of the event: the characters of the words users typed next, those they would have
    ``needed`` to type with ``k`` suggestions always in view, and the share saved."""
    events = typed_next_words(requests, feedback).withColumn("w3", F.col("next_word"))
    wanted = kb.join(events.select("w1", "w2").distinct(), ["w1", "w2"], "left_semi")
    length = F.length("next_word")
    return (
        events.join(needed_characters(wanted, k), ["w1", "w2", "w3"], "left")
        .groupBy(utc_day(F.col("event_ts")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"), F.sum(length).alias("characters"),
            F.sum(F.coalesce("needed", length)).alias("needed"),
        )
        .withColumn("saved", 1 - F.try_divide("needed", "characters"))
    )
