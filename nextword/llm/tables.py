"""Input tables of the data-preparation jobs, and intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextword.session import new_work_folder


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under ``spark.checkpoint.dir`` and read back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    path = f"{new_work_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
