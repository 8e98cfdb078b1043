"""Knowledge bases over chosen slices of the records: a year range, records
counted once, one model per corpus, and old versus new shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.time import utc_instant
from ..operators import counts as C
from ..operators import ranking, scoring, statistics


def knowledge_base(records: DataFrame, by=(), strategy: str = "join") -> DataFrame:
    """Counts, statistics and scores of ``records`` (one model per ``by`` group)."""
    counts = C.trigram_counts(records, by)
    return scoring.score_trigrams(statistics.trigram_statistics(counts, by, strategy), by)


def knowledge_base_for_year_range(records: DataFrame, first: int = 1900, last: int = 2008) -> DataFrame:
    """The model of the records whose year lies in [first, last]; every total,
    c0 included, comes from those records only. The year filter is applied
    before any shuffle."""
    return knowledge_base(records.filter(F.col("year").between(first, last)))


def counted_once(records: DataFrame) -> DataFrame:
    """Records with re-delivered copies of a (shard_id, key) dropped.

    De-duplication is keyed on (shard_id, key) alone, which spreads evenly
    however popular a trigram is (a trigram key could hold a third of all
    records); copies inside one task are dropped before the shuffle.
    The smallest copy is kept, as ``dropDuplicates`` may keep another each time,
    so that Spark would count the trigrams anew for every total.
    """
    source = ["shard_id", "key"]
    rest = [c for c in records.columns if c not in source]
    kept = records.groupBy(*source).agg(F.min(F.struct(*rest)).alias("record")).select(*source, "record.*")
    return schemas.words_not_null(kept.select(records.columns))


def deduplicated_knowledge_base(records: DataFrame) -> DataFrame:
    # The model has no use for years, which would be shuffled with every record.
    return knowledge_base(counted_once(records.drop("year")))


def records_with_corpus(records: DataFrame, shards: DataFrame) -> DataFrame:
    """Records tagged with the corpus of their shard; unlisted shards drop out.
    The manifest has one row per shard file (tens of thousands of records
    each), so it is the small side of the join."""
    return records.join(shards.select("shard_id", "corpus"), "shard_id")


def knowledge_base_by_corpus(records: DataFrame, shards: DataFrame) -> DataFrame:
    """One independent model per corpus: (corpus, w1, w2, w3, prob)."""
    return knowledge_base(records_with_corpus(records, shards), by=["corpus"])


def landed_before(records: DataFrame, shards: DataFrame, cutoff: str) -> DataFrame:
    """Records of shards that landed before ``cutoff`` (a UTC timestamp)."""
    early = shards.filter(F.col("landed_at") < utc_instant(cutoff)).select("shard_id")
    return records.join(early, "shard_id", "left_semi")


def knowledge_base_version_diff(records: DataFrame, shards: DataFrame, cutoff: str = "2026-05-01 00:00:00",
                                k: int = 5) -> DataFrame:
    """Contexts whose ordered top-k list differs between the model of shards
    landed before ``cutoff`` and the model of all records. A context missing
    on one side has an empty list there."""
    old = ranking.ranked_lists(ranking.top_k_next_words(knowledge_base(landed_before(records, shards, cutoff)), k))
    new = ranking.ranked_lists(ranking.top_k_next_words(knowledge_base(records), k))
    empty = F.array().cast("array<string>")
    both = old.withColumnRenamed("top", "old_top").join(new.withColumnRenamed("top", "new_top"), ["w1", "w2"], "full")
    return both.select(
        "w1", "w2", F.coalesce("old_top", empty).alias("old_top"), F.coalesce("new_top", empty).alias("new_top")
    ).filter(~(F.col("old_top") == F.col("new_top")))
