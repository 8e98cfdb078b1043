"""Reading the input tables with their declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table read with a declared schema; columns are pruned and
    filters pushed to the scan by Catalyst."""
    return spark.read.schema(schema).parquet(path)


def spread_narrow_scan(spark: SparkSession, df: DataFrame, by: str) -> DataFrame:
    """Spreads a scan that yields fewer tasks than the cluster has cores (one
    small unsplittable file), so parsing runs on every core. A large input
    already splits into many tasks and is left untouched. Rows go by the
    hash of ``by``: dealing them in turn would first sort each task's whole input in memory."""
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, by)
    return df


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw yearly 3-gram records: key, value, shard_id."""
    return spread_narrow_scan(spark, read_table(spark, path, schemas.RAW), "value")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.CORPUS_SHARDS)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PREDICTION_REQUESTS)


def read_feedback(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.SUGGESTION_FEEDBACK)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.DOCUMENTS)
