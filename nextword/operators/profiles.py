"""Corpus profiles and audits: how the data collapses, where the skew is,
how scores are spread, and whether the statistics keep their laws."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import counts as C

LONG = "long"


def _one(frame: DataFrame, column: str):
    """A one-row aggregate as a scalar subquery column."""
    return frame.select(column).scalar()


def corpus_volume_report(ngrams: DataFrame) -> DataFrame:
    """Rows in, expanded rows, distinct keys and rows out of each of the three
    steps of the build: (step, input_rows, expanded_rows, distinct_keys,
    output_rows).

    Distinct keys of steps one and two are the row counts of the two rollups,
    counted per level in one pass each.
    """
    counts = C.trigram_counts(ngrams)
    ctx_keys = C.context_rollup(ngrams).agg(F.count(F.lit(1)).alias("k"))
    suf_keys = C.suffix_rollup(counts).filter(F.col("level") != 7).agg(F.count(F.lit(1)).alias("k"))
    records = ngrams.agg(F.count(F.lit(1)).alias("r"))
    trigrams = counts.agg(F.count(F.lit(1)).alias("t"))
    r, t = _one(records, "r"), _one(trigrams, "t")
    k1, k2 = _one(ctx_keys, "k"), _one(suf_keys, "k")
    spark = ngrams.sparkSession
    steps = spark.range(1, 4).select(F.col("id").cast("int").alias("step"))
    three = F.lit(3).cast(LONG)
    return steps.select(
        "step",
        F.when(F.col("step") == 1, r).otherwise(t).alias("input_rows"),
        F.when(F.col("step") == 1, r * three).when(F.col("step") == 2, t * three).otherwise(t).alias("expanded_rows"),
        F.when(F.col("step") == 1, k1).when(F.col("step") == 2, k2).otherwise(t).alias("distinct_keys"),
        t.alias("output_rows"),
    )


def yearly_volume_profile(ngrams: DataFrame) -> DataFrame:
    """Per year (NULL included): records, occurrences, distinct trigrams.

    Two aggregation levels, (year, trigram) then year, so distinct counting
    needs no single-task set.
    """
    return (
        ngrams.groupBy("year", "w1", "w2", "w3")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("occurrences").alias("occurrences"))
        .groupBy("year")
        .agg(
            F.sum("records").alias("records"),
            F.sum("occurrences").alias("occurrences"),
            F.count(F.lit(1)).alias("distinct_trigrams"),
        )
    )


def trigram_year_span(ngrams: DataFrame) -> DataFrame:
    """Per trigram: first and last non-NULL year, number of distinct years, n3.

    Counted in two aggregation levels, (trigram, year) then trigram, so even a
    trigram holding a large share of the records never gathers its years in
    one task's memory.
    """
    return (
        ngrams.groupBy("w1", "w2", "w3", "year")
        .agg(F.sum("occurrences").alias("n"))
        .groupBy("w1", "w2", "w3")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("year").alias("years"),
            F.sum("n").alias("n3"),
        )
    )


def token_position_profile(ngrams: DataFrame) -> DataFrame:
    """Per token: weighted counts as first, middle and last word (0 if never)."""
    positions = F.explode(
        F.array(
            F.struct(F.col("w1").alias("token"), F.lit(1).alias("pos")),
            F.struct(F.col("w2").alias("token"), F.lit(2).alias("pos")),
            F.struct(F.col("w3").alias("token"), F.lit(3).alias("pos")),
        )
    )
    zero = F.lit(0).cast(LONG)
    per_pos = (
        ngrams.select(positions.alias("p"), "occurrences")
        .groupBy(F.col("p.token").alias("token"))
        .agg(*[
            F.sum(F.when(F.col("p.pos") == i, F.col("occurrences")).otherwise(zero)).alias(name)
            for i, name in ((1, "first_count"), (2, "middle_count"), (3, "last_count"))
        ])
    )
    return per_pos


def middle_word_skew_report(counts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` middle words owning the most distinct trigrams: w2,
    trigrams, share of all distinct trigrams, c1, rank."""
    per_word = counts.groupBy("w2").agg(F.count(F.lit(1)).alias("trigrams"), F.sum("n3").alias("c1"))
    total = counts.agg(F.count(F.lit(1)).alias("t"))
    best = per_word.orderBy(F.col("trigrams").desc(), F.col("w2").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("trigrams").desc(), F.col("w2").asc()))
    return best.select(
        "w2",
        "trigrams",
        (F.col("trigrams") / _one(total, "t")).alias("share"),
        "c1",
        rank.cast(LONG).alias("rank"),
    )


def candidates_per_context(counts: DataFrame) -> DataFrame:
    """(w1, w2, candidates): distinct next words of each context."""
    return counts.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("candidates"))


def context_candidate_histogram(counts: DataFrame) -> DataFrame:
    """How many contexts have 1, 2, 3, ... distinct next words."""
    return candidates_per_context(counts).groupBy("candidates").agg(F.count(F.lit(1)).alias("contexts"))


def context_score_mass(kb: DataFrame) -> DataFrame:
    """Per context: candidates and the sum of their non-NULL scores."""
    return kb.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("candidates"), F.sum("prob").alias("score_sum"))


def top_contexts_by_volume(counts: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` contexts with the largest c2, ties by w1 then w2."""
    order = [F.col("c2").desc(), F.col("w1").asc(), F.col("w2").asc()]
    best = C.context_counts(counts).orderBy(*order).limit(top)
    return best.select("w1", "w2", "c2", F.row_number().over(Window.orderBy(*order)).cast(LONG).alias("rank"))


LAWS = [
    "n3_le_c2", "c2_le_c1", "n3_le_n2", "n2_le_n1", "n2_le_c1",
    "c0_same_everywhere", "n3_sums_to_c0_third", "prob_in_open_unit_interval",
]


def stats_invariant_audit(stats: DataFrame, kb: DataFrame) -> DataFrame:
    """Violations of each law the statistics must keep (all 0 when correct):
    n3 <= c2 <= c1, n3 <= n2 <= n1, n2 <= c1, c0 equal on every row, the n3
    sum equal to c0 / 3 (1 or 0), and 0 < prob < 1 where n3 > 0.

    One aggregation pass over each table, then the single row is unpivoted.
    """
    def bad(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast(LONG)

    zero = F.lit(0).cast(LONG)
    c0_ref = stats.agg(F.max("c0").alias("c0")).scalar()
    prob_bad = (
        kb.filter(F.col("n3") > 0)
        .agg(bad(F.col("prob").isNull() | (F.col("prob") <= 0) | (F.col("prob") >= 1)).alias("v"))
        .scalar()
    )
    row = stats.agg(
        F.coalesce(bad(F.col("n3") > F.col("c2")), zero).alias("n3_le_c2"),
        F.coalesce(bad(F.col("c2") > F.col("c1")), zero).alias("c2_le_c1"),
        F.coalesce(bad(F.col("n3") > F.col("n2")), zero).alias("n3_le_n2"),
        F.coalesce(bad(F.col("n2") > F.col("n1")), zero).alias("n2_le_n1"),
        F.coalesce(bad(F.col("n2") > F.col("c1")), zero).alias("n2_le_c1"),
        F.coalesce(bad(F.col("c0") != c0_ref), zero).alias("c0_same_everywhere"),
        F.when(F.coalesce(F.sum("n3"), zero) * 3 != F.coalesce(F.max("c0"), zero), 1)
        .otherwise(0)
        .cast(LONG)
        .alias("n3_sums_to_c0_third"),
        F.coalesce(prob_bad, zero).alias("prob_in_open_unit_interval"),
    )
    pairs = ", ".join(f"'{law}', {law}" for law in LAWS)
    return row.select(F.expr(f"stack({len(LAWS)}, {pairs})").alias("law", "violations"))


class InvariantViolation(RuntimeError):
    """Raised when statistics break a law and must not be published."""


def assert_invariants(stats: DataFrame, kb: DataFrame) -> DataFrame:
    """Runs the audit and raises :class:`InvariantViolation` if any law is
    broken; returns the audit table otherwise. Only eight rows reach the
    driver."""
    audit = stats_invariant_audit(stats, kb)
    broken = [(r["law"], r["violations"]) for r in audit.collect() if r["violations"]]
    if broken:
        raise InvariantViolation(f"statistics break their laws: {broken}")
    return audit


def shard_completeness_check(raw: DataFrame, shards: DataFrame) -> DataFrame:
    """Per shard in the manifest or the data: declared records, distinct keys
    seen, re-delivered rows and a status (missing, unknown, undeclared,
    mismatch, ok). Keys are counted per (shard, key) first, so one huge shard
    spreads over many tasks."""
    seen = (
        raw.groupBy("shard_id", "key")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("shard_id")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("rows").alias("rows"))
    )
    manifest = shards.select("shard_id", "declared_records", F.lit(True).alias("listed"))
    joined = manifest.join(seen, "shard_id", "full_outer")
    status = (
        F.when(F.col("listed").isNotNull() & F.col("records").isNull(), "missing")
        .when(F.col("listed").isNull(), "unknown")
        .when(F.col("declared_records").isNull(), "undeclared")
        .when(F.col("declared_records") != F.col("records"), "mismatch")
        .otherwise("ok")
    )
    return joined.select(
        "shard_id",
        "declared_records",
        F.coalesce(F.col("records"), F.lit(0).cast(LONG)).alias("records"),
        F.coalesce(F.col("rows") - F.col("records"), F.lit(0).cast(LONG)).alias("redelivered"),
        status.alias("status"),
    )
