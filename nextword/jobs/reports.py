"""Profiles, audits, estimates and samples of the corpus and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, hygiene, ingest, phrases, profiles, ranking, scoring, spelling, statistics, trends
from ..operators import counts as C
from ..session import new_work_folder
from ..sources import tables
from ..sources.documents import trigrams_from_text
from . import inputs


def corpus_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and keys in and out of each of the three build steps."""
    return profiles.corpus_volume_report(inputs.ngrams(spark, data_dir))


def yearly_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, occurrences and distinct trigrams per year."""
    return profiles.yearly_volume_profile(inputs.ngrams(spark, data_dir))


def trigram_year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year of each trigram and in how many years it appears."""
    return profiles.trigram_year_span(inputs.ngrams(spark, data_dir))


def token_position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's weighted counts in the first, middle and last position."""
    return profiles.token_position_profile(inputs.ngrams(spark, data_dir))


def middle_word_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 middle words owning the most distinct trigrams."""
    return profiles.middle_word_skew_report(inputs.counts(spark, data_dir))


def context_candidate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contexts by their number of distinct next words."""
    return profiles.context_candidate_histogram(inputs.counts(spark, data_dir))


def context_score_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per context, the sum of its candidates' scores."""
    return profiles.context_score_mass(inputs.knowledge_base(spark, data_dir))


def top_contexts_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 contexts with the largest totals."""
    return profiles.top_contexts_by_volume(inputs.counts(spark, data_dir))


def stats_invariant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the laws the statistics must keep."""
    stats = inputs.stats(spark, data_dir)
    return profiles.stats_invariant_audit(stats, scoring.score_trigrams(stats, keep=["n3"]))


def shard_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared versus arrived records per shard, with a status."""
    return profiles.shard_completeness_check(inputs.raw(spark, data_dir), inputs.shards(spark, data_dir))


def token_hygiene_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens and records touched by each kind of odd token."""
    return hygiene.token_hygiene_report(inputs.ngrams(spark, data_dir))


def merge_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram totals of the edition records with one spelling for each word; the replaced spellings
    are kept in a table of their own."""
    lines = spark.read.schema("line_id long, value string").parquet(inputs.path(data_dir, "edition_lines"))
    raw = lines.select(F.col("line_id").alias("key"), "value", F.lit(None).cast("long").alias("shard_id"))
    counts = C.trigram_counts(ingest.ngrams(raw))
    path = new_work_folder(spark, "spellings") + "/replaced"
    replaced = spelling.replaced_spellings(counts)
    replaced.write.parquet(path)
    return spelling.merge_spellings(counts, spark.read.schema(replaced.schema).parquet(path))


def approx_distinct_trigrams_per_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trigrams of each shard."""
    return approx.approx_distinct_trigrams_per_shard(inputs.ngrams_with_origin(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary overall and in each position."""
    return approx.approx_distinct_words(inputs.ngrams(spark, data_dir))


def approx_candidate_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of next words per context."""
    return approx.approx_candidate_count_quantiles(inputs.counts(spark, data_dir))


def approx_top_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 heaviest contexts."""
    return approx.approx_top_contexts(inputs.counts(spark, data_dir))


def review_sample_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten random contexts with at least five candidates, with their top five."""
    drawn = approx.draw_contexts(inputs.counts(spark, data_dir))
    top = ranking.top_k_next_words(inputs.knowledge_base(spark, data_dir, drawn), 5)
    return top.select("w1", "w2", "rank", "w3", "prob")


def trigrams_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly trigram records cut from documents (year = 2000 + doc_id % 10)."""
    docs = inputs.documents(spark, data_dir)
    # The table may arrive as one large file: spread documents over tasks
    # before tokenising.
    docs = tables.spread_narrow_scan(spark, docs, "doc_id")
    return trigrams_from_text(docs, "text", F.lit(2000) + F.col("doc_id") % 10)


def knowledge_base_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The knowledge base built from documents."""
    counts = C.trigram_counts(trigrams_from_documents(spark, data_dir))
    return scoring.score_trigrams(statistics.trigram_statistics(counts))


def trigram_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trigram, the year in which its share of the corpus changed most."""
    return trends.trigram_change_points(inputs.ngrams(spark, data_dir))


def merge_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed phrases of the documents, whose texts are written with each phrase as one word."""
    units = phrases.merge_phrases(inputs.documents(spark, data_dir))
    phrases.merged_texts(units).write.parquet(new_work_folder(spark, "merged-texts") + "/texts")
    return phrases.phrase_counts(units)
