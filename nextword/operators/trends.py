"""Words on the rise and in decline: when a trigram's share of the corpus changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIGRAM = ["w1", "w2", "w3"]


def yearly_shares(ngrams: DataFrame) -> DataFrame:
    """For each trigram and year with occurrences, its ``share`` of that year, the number of years ``earlier``
    and of all ``years``, and the ``next_year``. Years without any record don't count."""
    yearly = ngrams.filter("year is not null and occurrences > 0").groupBy(*TRIGRAM, "year").agg(F.sum("occurrences").alias("n"))
    # One row per year: its windows need no partitions.
    by_year = Window.orderBy("year")
    years = yearly.groupBy("year").agg(F.sum("n").alias("total")).select(
        "year", "total", (F.row_number().over(by_year) - 1).alias("earlier"), F.lead("year").over(by_year).alias("next_year"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("years"),
    )
    return yearly.join(years, "year").select(*TRIGRAM, "year", "next_year", "earlier", "years", (F.col("n") / F.col("total")).alias("share"))


def trigram_change_points(ngrams: DataFrame) -> DataFrame:
    """Per trigram the year from which on its mean share differs most from before, weighing both sides by their
    years, and these means. Of years within a billionth of the best, the first counts.

    While a trigram is absent, moving the border only helps towards one end of the gap. So borders are tried
    before and after each year with occurrences, and absent years are never filled in.
    """
    shares = yearly_shares(ngrams)
    history = Window.partitionBy(*TRIGRAM)
    so_far = F.sum("share").over(history.orderBy("year").rowsBetween(Window.unboundedPreceding, -1))
    borders = shares.withColumn("sum", F.coalesce(so_far, F.lit(0.0))).withColumn("all", F.sum("share").over(history)).withColumn(
        "border", F.explode(F.array(
            F.struct(F.col("year"), F.col("earlier"), F.col("sum")),
            F.struct(F.col("next_year").alias("year"), (F.col("earlier") + 1).alias("earlier"), (F.col("sum") + F.col("share")).alias("sum")),
        )),
    ).select(*TRIGRAM, "all", "years", "border.*").filter("earlier between 1 and years - 1")

    later = F.col("years") - F.col("earlier")
    before, after = F.col("sum") / F.col("earlier"), (F.col("all") - F.col("sum")) / later
    weighed = borders.select(*TRIGRAM, "year", before.alias("before"), after.alias("after"), (F.col("earlier") * later / F.col("years")).alias("weight"))
    weighed = weighed.withColumn("change", F.col("weight") * F.pow(F.col("after") - F.col("before"), 2))
    best = weighed.withColumn("largest", F.max("change").over(history)).filter(F.col("change") >= F.col("largest") * (1 - 1e-9))
    first = F.min(F.struct("year", "before", "after")).alias("first")
    return best.groupBy(*TRIGRAM).agg(first).select(
        *TRIGRAM, F.col("first.year").alias("change_year"), "first.before", "first.after"
    )
