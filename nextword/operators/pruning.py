"""A smaller knowledge base: trigrams go whose score the pair and word estimates replace almost as well.

What a trigram gains over them is weighted by how often users ask for its context.
The trigrams that gain most stay, until they hold a given share of all gains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import blended_score, confidence_weight
from ..session import new_work_folder
from .requests import request_contexts


def backed_off_score() -> Column:
    """The score a next word has left when its trigram is unknown."""
    weight = confidence_weight(F.col("n2"))
    return weight * F.try_divide("n2", "c1") + (1 - weight) * F.try_divide("n1", "c0")


def trigram_gains(stats: DataFrame, requests: DataFrame) -> DataFrame:
    """Trigrams with a positive ``gain``: their score times the logarithm of how much it exceeds what would
    replace it, once and for each request with their context."""
    asked = request_contexts(requests).filter("w1 is not null").groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("asked"))
    prob = blended_score("n1", "n2", "n3", "c0", "c1", "c2")
    scored = stats.filter("n3 > 0").select("w1", "w2", "w3", prob.alias("prob"), backed_off_score().alias("back"))
    gain = (1 + F.coalesce("asked", F.lit(0))) * F.col("prob") * F.log(F.col("prob") / F.col("back"))
    return scored.join(asked, ["w1", "w2"], "left").select("w1", "w2", "w3", "prob", gain.alias("gain")).filter("gain > 0")


def prune_knowledge_base(stats: DataFrame, requests: DataFrame, share: float = 0.95) -> DataFrame:
    """The fewest trigrams whose gains add up to ``share`` of all gains, with their unchanged ``prob``.

    The gains are sorted over all tasks and added up slice by slice, so no task
    sees more than its slice and equal gains may be of any number.
    """
    spark = stats.sparkSession
    path = f"{new_work_folder(spark, 'trigram-gains')}/gains"
    order = [F.desc("gain"), F.asc("w1"), F.asc("w2"), F.asc("w3")]
    trigram_gains(stats, requests).repartitionByRange(*order).withColumn("slice", F.spark_partition_id()).write.parquet(path)
    gains = spark.read.parquet(path)
    slices = gains.groupBy("slice").agg(F.sum("gain").alias("sum"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: the single window and the broadcast are bounded by the number of shuffle partitions.
    starts = slices.select(
        "slice", F.coalesce(F.sum("sum").over(earlier), F.lit(0.0)).alias("start"), F.sum("sum").over(Window.partitionBy()).alias("total")
    )
    before = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Slices that start beyond the share are not sorted again.
    return (
        gains.join(F.broadcast(starts.filter(F.col("start") < share * F.col("total"))), "slice")
        .withColumn("reached", F.col("start") + F.coalesce(F.sum("gain").over(before), F.lit(0.0)))
        .filter(F.col("reached") < share * F.col("total")).select("w1", "w2", "w3", "prob")
    )
