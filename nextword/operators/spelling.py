"""Merging the spellings of a word: with or without points and marks, and in
either ASCII case."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@F.pandas_udf(T.StringType())
def _decomposed(tokens: pd.Series) -> pd.Series:
    return tokens.map(lambda t: unicodedata.normalize("NFD", t))


def bare_word(token: Column) -> Column:
    """What all spellings of a word share: its letters without marks and format characters, A-Z
    lower-cased. A token that has nothing else stays as it is."""
    bare = F.translate(F.regexp_replace(_decomposed(token), r"[\p{Mn}\p{Cf}]", ""), UPPER, LOWER)
    return F.when(bare == "", token).otherwise(bare)


def replaced_spellings(counts: DataFrame) -> DataFrame:
    """Each token that gives way to another spelling of its word: ``token``, ``preferred``.

    The spelling with the largest count over all positions is preferred, then
    the smallest. ``counts``: w1, w2, w3, n3.
    """
    tokens = counts.select("n3", F.explode(F.array("w1", "w2", "w3")).alias("token"))
    tokens = tokens.groupBy("token").agg(F.sum("n3").alias("total")).withColumn("word", bare_word(F.col("token")))
    best = tokens.groupBy("word").agg(F.min(F.struct((-F.col("total")).alias("rank"), "token")).alias("best"))
    return tokens.join(best, "word").select("token", F.col("best.token").alias("preferred")).filter("token != preferred")


def merge_spellings(counts: DataFrame, replaced: DataFrame) -> DataFrame:
    """Trigram totals in preferred spellings, with the number of trigrams merged into each."""
    merged = counts
    for word in ("w1", "w2", "w3"):
        merged = merged.join(replaced.select(F.col("token").alias(word), "preferred"), word, "left")
        merged = merged.withColumn(word, F.coalesce("preferred", word)).drop("preferred")
    return merged.groupBy("w1", "w2", "w3").agg(F.sum("n3").alias("n3"), F.count("*").alias("variants"))
