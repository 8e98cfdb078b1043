"""Incremental refresh: merge newly landed shards or files into stored trigram
counts and rescore, without recounting what was merged before.

Each refresh writes one committed version holding the cumulative counts, the
lists of merged shards (with their landing time) and of merged files, and the
rescored knowledge base. A shard is new while its records are there but its id is
not among the merged ones, whenever it landed or was listed; only the raw records
of new shards are parsed. So a shard has to be complete when it is merged: records
that join it later are not read. Records without a shard id count as one shard.
With ``until``, shards listed as landed before it are merged, and those without a
manifest row wait for a refresh without it. A refresh with nothing new writes
nothing. Every score is rewritten because c0, c1 and n1 move with any new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.time import utc_instant
from ..operators import counts as C
from ..operators import ingest, scoring, statistics
from ..sources import folders
from ..sources.sequencefile import scan_sequencefile
from . import versions

MERGED = "shard_id long, landed_at timestamp"
FILES = "file_id string"


def _read(spark: SparkSession, version: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{version}/{name}")


def _merged(spark: SparkSession, version: str | None, name: str, schema: str) -> DataFrame:
    if version and folders.exists(spark, f"{version}/{name}"):
        return _read(spark, version, name, schema)
    return spark.createDataFrame([], schema)


def _merge(spark: SparkSession, root: str, current: str | None, raw: DataFrame, shards: DataFrame, files: DataFrame) -> str:
    """A new version: the counts of ``current`` and of the records ``raw``, with all merged ``shards`` and ``files``."""
    total = C.trigram_counts(ingest.valid_records(raw))
    if current:
        both = _read(spark, current, "counts", schemas.COUNTS).unionByName(total)
        total = both.groupBy("w1", "w2", "w3").agg(F.sum("n3").alias("n3"))
    version = versions.begin(spark, root)
    total.write.parquet(f"{version}/counts")
    stored = _read(spark, version, "counts", schemas.COUNTS)
    shards.write.parquet(f"{version}/merged_shards")
    files.write.parquet(f"{version}/merged_files")
    kb = scoring.score_trigrams(statistics.trigram_statistics(stored))
    kb.write.parquet(f"{version}/knowledge_base")
    versions.commit(spark, version)
    return version


def refresh(spark: SparkSession, raw: DataFrame, shards: DataFrame, root: str,
            until: str | None = None) -> str:
    """Merges the new shards of ``raw`` and returns the newest committed version folder."""
    current = versions.latest(spark, root)
    merged = _merged(spark, current, "merged_shards", MERGED)
    known = merged.select(F.col("shard_id").alias("merged_id"))
    arrived = raw.select("shard_id").distinct().join(known, F.col("shard_id").eqNullSafe(F.col("merged_id")), "left_anti")
    new = arrived.join(shards.select("shard_id", "landed_at"), "shard_id", "left")
    if until is not None:
        new = new.filter(F.col("landed_at") < utc_instant(until))
    if new.isEmpty():
        return current
    wanted = new.select(F.col("shard_id").alias("new_id"))
    unread = raw.join(wanted, F.col("shard_id").eqNullSafe(F.col("new_id")), "left_semi")
    return _merge(spark, root, current, unread, merged.unionByName(new), _merged(spark, current, "merged_files", FILES))


def extend(spark: SparkSession, files: DataFrame, root: str) -> str:
    """Merges the records of SequenceFiles (``file_id``, ``path``) that were not merged before, each of which
    counts, and returns the newest committed version folder. A file is known by its id."""
    current = versions.latest(spark, root)
    merged = _merged(spark, current, "merged_files", FILES)
    listed = files.select(F.col("file_id").cast("string").alias("file_id"), "path")
    new = listed.join(merged, "file_id", "left_anti").dropDuplicates(["file_id"]).collect()  # a listing of files
    if not new:
        return current
    raw = scan_sequencefile(spark, ",".join(row["path"] for row in new)).withColumn("shard_id", F.lit(None).cast("long"))
    files = merged.unionByName(spark.createDataFrame([(row["file_id"],) for row in new], FILES))
    return _merge(spark, root, current, raw, _merged(spark, current, "merged_shards", MERGED), files)


def knowledge_base(spark: SparkSession, version: str) -> DataFrame:
    return _read(spark, version, "knowledge_base", schemas.KB)
