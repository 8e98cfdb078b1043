"""Mixes sources to target weights, in shards that each hold their fair random share of every source.

The mix has as many words as the corpus. Sources get shares of it by weight,
but none more than ``most`` times its own words; what a source cannot fill
goes to the others by weight. A source's documents, in a seeded random order,
form a line of words that is repeated until its target is reached. The line is
cut into blocks, and a splitting tree halves the shards level by level, dealing
the blocks of each node to its two halves without replacement, so that the
blocks per source in a half follow the multivariate hypergeometric law. Each
shard thus owns whole, disjoint blocks and is shuffled on its own.

Null texts and texts without words have size 0 and take no words. A null
source is a source of its own. Repeated rows are documents of their own.
Results depend on ids, sources, texts and the seed only, not on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
# Slices of a source's random order whose sizes are summed apart, so that no task orders a whole source.
SLICES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source: its number in code point order (null last), its words and its target.

    With the sources sorted by how soon they are full, the common level of
    words per weight is the highest that any of them would get of what the
    fuller ones leave over.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    numbered = total.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ).withColumn("weight", weight)
    everything = Window.partitionBy()
    fuller = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left_words = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(fuller), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    return (
        numbered.withColumn("level", left_words / left_weight)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source", "source_no", "source_size",
            F.least(most * F.col("source_size"), F.col("level") * F.col("weight")).cast("double").alias("target"),
        )
    )


def place_on_lines(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Adds to each document where it starts (in words) on its source's randomly ordered line."""
    rows = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "source")).withColumn(
        "slice", F.pmod("draw", F.lit(SLICES))
    )
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("source").alias("of"), F.col("slice").alias("of_slice"),
        F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"),
    )
    targets = targets.withColumnRenamed("source", "of")
    slices = slices.join(targets, slices["of"].eqNullSafe(targets["of"])).drop(targets["of"])
    inside = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size")
    return (
        rows.withColumn("start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("of_slice")))
        .withColumn("start", F.col("start") + F.col("slice_start"))
        .drop("of", "of_slice", "slice", "slice_start")
    )


def times_taken(placed: DataFrame) -> DataFrame:
    """Adds ``times``, how often each document is taken: once per whole run of its line, and once
    more if it ends before the point where the target is reached.

    What then still lacks is filled from each source's other documents, one of
    each size class (powers of two), the largest that fit first.
    """
    runs = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - runs * F.col("source_size")
    once_more = (F.col("start") + F.col("size") <= rest).cast("int")
    taken = placed.withColumn("once_more", once_more).withColumn(
        "times", F.when(F.col("size") > 0, runs.cast("int") + once_more).otherwise(F.lit(0))
    )
    spare = F.when((F.col("once_more") == 0) & (F.col("size") > 0), F.struct("draw", "doc_id", "size"))
    classes = taken.groupBy("source_no", F.floor(F.log2(F.col("size") + 1)).alias("class")).agg(
        F.max("target").alias("target"), F.sum(F.col("times") * F.col("size")).alias("words"), F.min(spare).alias("spare")
    )
    fitting = F.aggregate(
        F.reverse(F.sort_array(F.collect_list(F.struct("spare.size", "spare.doc_id", "spare.draw")))),
        F.struct((F.max("target") - F.sum("words")).alias("lacking"), F.array().cast("array<bigint>").alias("draws")),
        lambda done, doc: F.when(
            doc["size"] <= done["lacking"],
            F.struct((done["lacking"] - doc["size"]).alias("lacking"), F.concat(done["draws"], F.array(doc["draw"])).alias("draws")),
        ).otherwise(done),
        lambda done: done["draws"],
    )
    extra = classes.groupBy("source_no").agg(fitting.alias("draws")).select(
        F.explode("draws").alias("draw"), "source_no", F.lit(1).alias("extra")
    )
    return taken.join(extra, ["source_no", "draw"], "left").withColumn(
        "times", F.col("times") + F.when(F.col("once_more") == 0, F.coalesce("extra", F.lit(0))).otherwise(0)
    ).drop("extra", "once_more")


def deal_blocks(targets: DataFrame, block_words: Column, levels: int, seed: int) -> DataFrame:
    """Which shard gets each block of each source's line: ``source_no``, ``block``, ``shard``.

    The rows are blocks, about ``2**levels`` times the blocks per shard,
    however large the corpus is.
    """
    quota = F.ceil(F.col("target") / block_words).cast("int")
    tickets = targets.filter("target > 0").select(
        "source_no", F.explode(F.sequence(F.lit(1), quota)).alias("ticket"), F.lit(0).alias("shard")
    )
    for level in range(levels):
        node = Window.partitionBy("shard")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source_no", "ticket"), "source_no", "ticket"))
        right = (drawn * 2 > F.count("*").over(node)).cast("int")
        tickets = tickets.withColumn("side", right).select(
            "source_no", "ticket", (F.col("shard") * 2 + F.col("side")).alias("shard")
        )
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "ticket"), "ticket")
    block = F.row_number().over(permuted) - 1
    return tickets.select("source_no", block.cast("long").alias("block"), "shard")


def plan_mix(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, levels: int = 5,
    blocks_per_shard: int = 64, seed: int = 17,
) -> DataFrame:
    """One row per document and time it is taken, at least one: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``turn`` (0, 1, ...), ``shard`` (of ``2**levels``) and ``place``,
    its random place in the shard. A document that is not taken has one row with null ``shard``.
    """
    sizes = stored(
        documents.select(
            "doc_id", F.col("source").cast("string").alias("source"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    targets = stored(source_targets(sizes, weights, most), "mix-targets")
    share = targets.agg((F.sum("target") / (2**levels * blocks_per_shard)).alias("block_words")).select(
        F.greatest("block_words", F.lit(1.0)).alias("block_words")
    )
    targets = targets.join(F.broadcast(share))  # one row
    blocks = deal_blocks(targets, F.col("block_words"), levels, seed)
    position = F.col("turn") * F.col("source_size") + F.col("start")  # that of a document filled in may lie beyond
    taken = (
        times_taken(place_on_lines(sizes, targets, seed))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.greatest(F.col("times") - 1, F.lit(0)))))
        .withColumn("block", F.when(
            F.col("times") > 0,
            F.floor(F.least(position, F.col("target") * (1 - 1e-12)) / F.col("block_words")),
        ))
    )
    return taken.join(blocks, ["source_no", "block"], "left").select(
        "doc_id", "source", "size", "source_size", "target", "turn", "shard",
        F.xxhash64(F.lit(seed), "doc_id", "turn", "draw").alias("place"),
    )


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``documents``, repeated as often as they are taken, each shard of
    the mix in one partition or more and in random order there. Documents without words stay once,
    as they weigh nothing. Options are those of ``plan_mix``."""
    plan = plan_mix(documents, **options).filter("shard is not null or size = 0").select("doc_id", "shard", "place")
    mixed = documents.join(plan, documents["doc_id"].eqNullSafe(plan["doc_id"]))
    # Shards are cut as finely as the session cuts its shuffles, which should grow with the corpus.
    cuts = 1 + int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 16
    mixed = mixed.repartition(plan["shard"], F.pmod(plan["place"], F.lit(cuts)))
    return mixed.sortWithinPartitions(plan["shard"], plan["place"]).select(documents["*"])


def words_taken(documents: DataFrame, **options) -> DataFrame:
    """Per document, how many words the mix takes from it, with its source's size and target."""
    return (
        plan_mix(documents, **options)
        .groupBy("doc_id", "size", "source", "source_size", "target")
        .agg(
            F.sum(F.when(F.col("shard").isNotNull(), F.col("size")).otherwise(0)).alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        .drop("source")
    )
