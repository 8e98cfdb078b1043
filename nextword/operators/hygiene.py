"""Odd tokens: which kinds occur, in how many distinct tokens and records."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATEGORIES = [
    "comma", "tilde", "empty", "format_or_control", "combining_mark",
    "not_nfc", "above_bmp", "long", "latin_upper",
]


@F.pandas_udf(T.BooleanType())
def _not_nfc(tokens: pd.Series) -> pd.Series:
    """True where a token differs from its NFC form (Arrow-batched)."""
    return tokens.map(lambda t: t is not None and not unicodedata.is_normalized("NFC", t))


def token_checks(token: Column) -> dict[str, Column]:
    """One boolean per category. Character classes are Unicode general
    categories (Cc/Cf, Mn); lengths count code points."""
    return {
        "comma": token.contains(","),
        "tilde": token == "~",
        "empty": token == "",
        "format_or_control": token.rlike(r"[\p{Cc}\p{Cf}]"),
        "combining_mark": token.rlike(r"\p{Mn}"),
        "not_nfc": _not_nfc(token),
        "above_bmp": token.rlike(r"[\x{10000}-\x{10FFFF}]"),
        "long": F.char_length(token) > 64,
        "latin_upper": token.rlike(r"[A-Z]"),
    }


def token_hygiene_report(ngrams: DataFrame) -> DataFrame:
    """Per category: distinct tokens in it and valid records with at least one
    such token (zeros included).

    Checks run once per distinct token (the Unicode normalisation check is
    the only Python step); records are first collapsed to distinct trigrams
    with their record counts, then each trigram takes the union of its
    words' category masks.
    """
    per_trigram = ngrams.groupBy("w1", "w2", "w3").agg(F.count(F.lit(1)).alias("records"))
    tokens = per_trigram.select(F.explode(F.array("w1", "w2", "w3")).alias("token")).distinct()
    checks = token_checks(F.col("token"))
    mask = sum((F.when(checks[c], 1 << i).otherwise(0) for i, c in enumerate(CATEGORIES)), F.lit(0))
    flagged = tokens.select("token", mask.alias("mask")).filter(F.col("mask") != 0)
    # Each trigram looks its three words up in the flagged tokens (usually a
    # small table, broadcast at run time) and ORs their masks.
    looked_up = per_trigram
    for i, w in enumerate(("w1", "w2", "w3")):
        side = flagged.select(F.col("token").alias(w), F.col("mask").alias(f"m{i}"))
        looked_up = looked_up.join(side, w, "left")
    record_masks = looked_up.select(
        "records",
        (F.coalesce("m0", F.lit(0)).bitwiseOR(F.coalesce("m1", F.lit(0))).bitwiseOR(F.coalesce("m2", F.lit(0))))
        .alias("mask"),
    ).filter(F.col("mask") != 0)

    def has(i):
        return (F.col("mask").bitwiseAND(F.lit(1 << i))) != 0

    zero = F.lit(0).cast("long")
    token_row = flagged.agg(*[F.coalesce(F.sum(F.when(has(i), 1)).cast("long"), zero).alias(c)
                              for i, c in enumerate(CATEGORIES)])
    record_row = record_masks.agg(*[F.coalesce(F.sum(F.when(has(i), F.col("records"))), zero).alias(c)
                                    for i, c in enumerate(CATEGORIES)])

    def unpivot(row: DataFrame, name: str) -> DataFrame:
        pairs = ", ".join(f"'{c}', {c}" for c in CATEGORIES)
        return row.select(F.expr(f"stack({len(CATEGORIES)}, {pairs})").alias("category", name))

    # Two nine-row tables joined on the category name.
    return unpivot(token_row, "distinct_tokens").join(unpivot(record_row, "records"), "category").select(
        "category", "distinct_tokens", "records"
    )
