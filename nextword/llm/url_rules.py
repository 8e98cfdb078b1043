"""Judges URLs by rules on hosts and paths, with a sort-merge range join.

A rule fits its host and all subdomains, if the path starts with the rule's. As
a key, a host is written from its last label to its first and followed by ``?``
and the path, so that all URLs under a rule lie in one interval of keys. A URL is
looked up under each of its parent domains. The intervals of rules either nest or
lie apart: sorted by key, the number of rules open at a border tells which level
of the stack it changes, and the last rule started on that level is the innermost
one. Borders and URLs are then merged in key order, and each URL takes the rule
of the last border before it.

The keys are dealt to slices of equal size and the rule open at the end of each
slice is handed to the next, so no host, however frequent, has to fit one task.

Null URLs and those without ``://`` have an empty host and path. Rules with a null
are left out; of equal rules with different verdicts the greater verdict counts
(``block`` over ``allow``). Repeated pages are judged each.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.llm.tables import stored

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def lowered(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to the path, query, fragment or end, with A-Z in lower case."""
    return lowered(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")))


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def key(labels: Column, path: Column) -> Column:
    """The sort key of a host, given by its labels from the last to the first, and a path."""
    return F.concat(F.array_join(labels, "."), F.lit("?"), path).cast("binary")


def reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_borders(rules: DataFrame) -> DataFrame:
    """Where intervals of rules start and end: ``key``, and in ``open`` the innermost rule from there on."""
    whole = rules.dropna(subset=["host", "path", "verdict"]).groupBy(lowered(F.col("host")).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"), "verdict",
    )
    start = key(reversed_labels(F.col("host")), F.col("path"))
    # No text holds the byte FF, so the interval's end is behind all that starts with the rule's key.
    end = F.concat(start, F.unhex(F.lit("FF")))
    borders = whole.select("host", F.explode(F.array(
        F.struct(start.alias("key"), F.lit(1).alias("step"), rule.alias("started")),
        F.struct(end.alias("key"), F.lit(-1).alias("step"), F.lit(None).alias("started")),
    )).alias("border")).select("host", "border.*")
    depth = F.sum("step").over(Window.partitionBy("host").orderBy("key"))
    level = Window.partitionBy("host", "depth").orderBy("key")
    innermost = F.last("started", ignorenulls=True).over(level)
    return borders.withColumn("depth", depth).select("key", F.struct(innermost.alias("rule")).alias("open"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): ``page_id``, ``host``, ``path``, ``rule``, the longest
    of ``rules`` (``host``, ``path``, ``verdict``) that fits, or null, and ``verdict``: the rule's, else ``otherwise``.
    Of rules equally long, the one with the longer host counts."""
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    labels = reversed_labels(host_of("url"))
    domains = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest)))
    looked_up = pages.select("page_id", "url", F.explode(domains).alias("domain")).withColumn(
        "key", key(F.slice(labels, F.lit(1), F.col("domain")), path_of("url"))
    )
    # ``place`` spreads equal keys over slices; borders have none, so they come before the URLs of the same key.
    merged = looked_up.withColumn("place", F.xxhash64("page_id", "url")).unionByName(rule_borders(rules), allowMissingColumns=True)
    sliced = stored(merged.repartitionByRange("key", "place").withColumn("slice", F.spark_partition_id()), "url-slices")

    last = sliced.groupBy("slice").agg(F.max_by("open", F.when(F.col("open").isNotNull(), F.col("key"))).alias("open"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice, so both the single window and the broadcast are bounded by the number of shuffle partitions.
    handed = last.select("slice", F.last("open", ignorenulls=True).over(earlier).alias("handed"))
    so_far = Window.partitionBy("slice").orderBy("key", "place").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        sliced.withColumn("open", F.last("open", ignorenulls=True).over(so_far)).filter("domain is not null")
        .join(F.broadcast(handed), "slice").withColumn("fits", F.coalesce("open", "handed")["rule"])
    )
    judged = found.groupBy("page_id", "url").agg(F.max("fits").alias("fits"), F.count_if(F.col("domain") == 1).cast("int").alias("rows"))
    return judged.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "page_id", host_of("url").alias("host"), path_of("url").alias("path"), F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", F.lit(otherwise)).alias("verdict"),
    )
