"""Reading corpus shards stored as Hadoop SequenceFiles of (record number,
text line), plain or compressed.

Spark has no DataFrame reader for SequenceFiles, so the scan goes through
``SparkContext.sequenceFile``: Hadoop splits the files, decompresses them by
the codec named in each file header, and every task converts its records to
rows. The key and value classes are taken from the file headers, so
LongWritable or IntWritable keys and Text values all read as (BIGINT, STRING),
and a NullWritable value reads as NULL.

Rows pass through Python workers here, so a large corpus is best scanned once
and kept as Parquet (see ``plans.build.ingest_records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import folders

SEQ_SCHEMA = "key long, value string"
SHARD_SCHEMA = "shard_id long, key long, value string"


def scan_sequencefile(spark: SparkSession, path: str, min_splits: int | None = None) -> DataFrame:
    """All records under ``path`` (a file, folder or glob on any Hadoop file
    system such as s3a:// or hdfs://) as (key, value)."""
    rdd = spark.sparkContext.sequenceFile(path, minSplits=min_splits)
    return spark.createDataFrame(rdd, SEQ_SCHEMA)


def matching_files(spark: SparkSession, path: str) -> list[str]:
    """The files that ``path``, a file, folder or glob, stands for."""
    fs, hadoop_path = folders._fs(spark, path)
    found = []
    for status in fs.globStatus(hadoop_path) or []:
        inside = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
        found += [f.getPath().toString() for f in inside if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
    return found


def scan_shards(spark: SparkSession, manifest: DataFrame, min_splits: int | None = None) -> DataFrame:
    """Records of every shard listed in ``manifest`` (shard_id, path) as
    (shard_id, key, value), repeats kept and values untouched.

    The manifest is a file listing, which is all the driver reads. All files
    are one Hadoop input; each record is tagged by the file it came from.
    """
    listing = manifest.select("shard_id", "path").collect()
    files = [(file, int(r["shard_id"])) for r in listing for file in matching_files(spark, r["path"])]
    if not files:
        return spark.createDataFrame([], SHARD_SCHEMA)
    records = scan_sequencefile(spark, ",".join(sorted({file for file, _ in files})), min_splits)
    return (
        records.withColumn("file", F.input_file_name())
        .join(spark.createDataFrame(files, "file string, shard_id long"), "file").select("shard_id", "key", "value")
    )
