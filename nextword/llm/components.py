"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.llm.tables import stored


def smallest_members(links: DataFrame) -> DataFrame:
    """For the links ``(a, b)``, one row ``(id, component_id)`` for each id that is linked to a smaller
    one, directly or through others; ``component_id`` is the smallest of them.

    Each turn links the larger neighbours of every id, then its smaller ones,
    to the smallest of them, until every component is a star around its
    smallest id. The turns grow with the logarithm of the longest chain. Links
    are joined by sorting, so that none pass through the driver.
    """
    stars = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).filter("id != to").distinct()
    before, stars = None, stored(stars, "links")
    while (now := fingerprint(stars)) != before:
        before = now
        both = stars.union(stars.select("to", "id"))
        least = both.groupBy("id").agg(F.min("to").alias("least")).withColumn("least", F.least("id", "least"))
        upward = both.join(least.hint("merge"), "id").filter("to > id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        least = upward.groupBy("id").agg(F.min("to").alias("least"))
        downward = upward.join(least.hint("merge"), "id").filter("to != least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        stars = stored(downward.union(least).distinct(), "links")
    return stars.select("id", F.col("to").alias("component_id"))


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first())
