"""Jobs over the 3-gram records: counts, statistics, scores and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import counts as C
from ..operators import classes, likeness, prefixes, ranking, scoring, statistics
from . import inputs


def trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each trigram over all years."""
    return inputs.counts(spark, data_dir)


def context_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted count of each leading word pair."""
    return C.context_counts(inputs.yearly_counts(spark, data_dir))


def middle_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted count of each word in the middle position."""
    return C.middle_word_counts(inputs.yearly_counts(spark, data_dir))


def suffix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted count of each trailing word pair."""
    return C.suffix_counts(inputs.yearly_counts(spark, data_dir))


def last_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted count of each word in the last position."""
    return C.last_word_counts(inputs.yearly_counts(spark, data_dir))


def total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus size in words, three per trigram occurrence."""
    return C.total_words(inputs.yearly_counts(spark, data_dir))


def context_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram, context and middle-word subtotals from the yearly records."""
    return C.context_rollup(inputs.ngrams(spark, data_dir))


def suffix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram, suffix, last-word and grand totals from the trigram counts."""
    return C.suffix_rollup(inputs.counts(spark, data_dir))


def trigram_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct trigram with the six counts the score needs."""
    return inputs.stats(spark, data_dir)


def attach_context_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram totals with their middle-word and context totals."""
    return statistics.attach_context_counts(inputs.counts(spark, data_dir)).select(
        "w1", "w2", "w3", "n3", "c1", "c2"
    )


def attach_suffix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram totals with their suffix and last-word totals."""
    return statistics.attach_suffix_counts(inputs.counts(spark, data_dir)).select(
        "w1", "w2", "w3", "n3", "n2", "n1"
    )


def attach_total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram totals with the corpus word total on every row."""
    return statistics.attach_total_words(inputs.counts(spark, data_dir)).select("w1", "w2", "w3", "n3", "c0")


def interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence weights k3 and k2 of every trigram."""
    counts = inputs.counts(spark, data_dir)
    paired = counts.join(C.suffix_counts(counts), ["w2", "w3"])
    return scoring.interpolation_weights(paired).select("w1", "w2", "w3", "n3", "n2", "k3", "k2")


def score_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trigram's blended score next to n3 and c2."""
    return scoring.score_trigrams(inputs.stats(spark, data_dir), keep=["n3", "c2"])


def distinct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The knowledge base after dropping repeated rows (here: a self-union)."""
    kb = inputs.knowledge_base(spark, data_dir)
    return scoring.distinct_predictions(kb.unionByName(kb))


def sort_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The knowledge base in total order: w1, w2, prob descending, w3."""
    return ranking.sort_predictions(inputs.knowledge_base(spark, data_dir), total_order=True)


def top_k_next_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best next words of every observed word pair."""
    return ranking.top_k_next_words(inputs.knowledge_base(spark, data_dir), 5)


def context_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word pair: candidates, best word, best score and its margin."""
    return ranking.context_concentration(inputs.knowledge_base(spark, data_dir), inputs.counts(spark, data_dir))


def compat_layout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigrams that the comma-joined text layout cannot carry."""
    counts = inputs.counts(spark, data_dir)
    has_comma = F.col("w1").contains(",") | F.col("w2").contains(",") | F.col("w3").contains(",")
    return counts.filter(has_comma)


def complete_half_typed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best next words of every word pair for every beginning of a word."""
    return prefixes.complete_half_typed_words(inputs.knowledge_base(spark, data_dir), 5)


def word_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All words sorted into 50 classes by the words beside them."""
    return classes.word_classes(inputs.counts(spark, data_dir), 50)


def alike_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word pair, up to five others that are followed by much the same words."""
    return likeness.alike_contexts(inputs.counts(spark, data_dir), 5)
