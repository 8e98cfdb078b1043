"""From raw lines to typed yearly records, with malformed lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import WRONG_ARITY, record_fields, split_fields, word_arity_ok


def parse_ngram_records(raw: DataFrame, mode: str = "permissive", check_arity: bool = False) -> DataFrame:
    """Typed records with a ``reason`` column (NULL when usable).

    Keeps shard_id, key and value. ``mode="strict"`` makes the first malformed
    record fail the job; ``"permissive"`` leaves
    the decision to the caller through ``reason``. Fields are read by
    position, so two or four words or a leading space shift them;
    ``check_arity=True`` instead marks such lines ``wrong_word_count``.
    """
    # The line is split once. The typed columns come out of a one-row
    # ``inline`` so that a later filter on ``reason`` stays above it and
    # reuses the split instead of Catalyst re-deriving it inside the filter.
    f = record_fields(F.col("value"), F.col("_fields"))
    typed = F.struct(*[f[c].alias(c) for c in ("w1", "w2", "w3", "year", "occurrences", "reason")])
    parsed = raw.select("shard_id", "key", "value", split_fields(F.col("value")).alias("_fields")).select(
        "shard_id", "key", "value", F.inline(F.array(typed))
    )
    if check_arity:
        parsed = parsed.withColumn(
            "reason",
            F.when(F.col("reason").isNull() & ~word_arity_ok(F.col("value")), F.lit(WRONG_ARITY)).otherwise(
                F.col("reason")
            ),
        )
    if mode == "strict":
        check = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("malformed record ("), F.col("reason"), F.lit(")"))),
        )
        parsed = parsed.withColumn("reason", F.coalesce(check.cast("string"), F.col("reason")))
    elif mode != "permissive":
        raise ValueError(f"unknown mode {mode!r}")
    return parsed


def valid_records(raw: DataFrame) -> DataFrame:
    """Usable records, repeats kept: shard_id, key, w1, w2, w3, year, occurrences."""
    return (
        parse_ngram_records(raw)
        .filter(F.col("reason").isNull())
        .select("shard_id", "key", "w1", "w2", "w3", "year", "occurrences")
    )


def ngrams(raw: DataFrame) -> DataFrame:
    """Usable records as (w1, w2, w3, year, occurrences)."""
    return valid_records(raw).select("w1", "w2", "w3", "year", "occurrences")


def malformed_records(raw: DataFrame) -> DataFrame:
    """The quarantine: shard_id, key, value and reason of every malformed row."""
    return (
        parse_ngram_records(raw)
        .filter(F.col("reason").isNotNull())
        .select("shard_id", "key", "value", "reason")
    )


def malformed_summary(raw: DataFrame) -> DataFrame:
    """Malformed rows per (shard_id, reason): records and distinct keys.

    Counted in two aggregation levels, (shard, reason, key) then (shard,
    reason), so that one huge shard is spread over many tasks by key.
    """
    return (
        malformed_records(raw)
        .groupBy("shard_id", "reason", "key")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("shard_id", "reason")
        .agg(F.sum("rows").alias("records"), F.count(F.lit(1)).alias("distinct_records"))
    )
