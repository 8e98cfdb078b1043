"""The input tables of a data folder and the model built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import counts as C
from ..operators import ingest, scoring, statistics
from ..sources import tables


def path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_raw_records(spark, path(data_dir, "ngram_lines"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_shards(spark, path(data_dir, "corpus_shards"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_requests(spark, path(data_dir, "prediction_requests"))


def feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_feedback(spark, path(data_dir, "suggestion_feedback"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_documents(spark, path(data_dir, "documents"))


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ngrams(raw(spark, data_dir))


def ngrams_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable records with shard_id and key."""
    return ingest.valid_records(raw(spark, data_dir))


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly records as counts: enough for totals, which need no trigram totals first."""
    return ngrams(spark, data_dir).withColumnRenamed("occurrences", "n3")


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.trigram_counts(ngrams(spark, data_dir))


def stats(spark: SparkSession, data_dir: str, contexts: DataFrame | None = None) -> DataFrame:
    return statistics.trigram_statistics(counts(spark, data_dir), contexts=contexts)


def knowledge_base(spark: SparkSession, data_dir: str, contexts: DataFrame | None = None) -> DataFrame:
    """The scored trigrams, of ``contexts`` alone if given."""
    return scoring.score_trigrams(stats(spark, data_dir, contexts))
