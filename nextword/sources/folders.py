"""Step folders that are never overwritten.

Each write goes to a fresh attempt folder ``<table>/attempt=<time>-<id>``;
Spark's committer leaves ``_SUCCESS`` only when the whole write succeeded. A
reader takes the newest complete attempt, so a half-written attempt (a job
that died mid-write) is simply ignored and redone, and nothing is deleted.
Paths may be on any Hadoop file system (local, HDFS, S3).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def new_attempt(table: str) -> str:
    """A fresh attempt folder for one write of ``table``."""
    return f"{table.rstrip('/')}/attempt={time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


def latest_complete(spark: SparkSession, table: str) -> str | None:
    """The newest attempt of ``table`` that finished, or None."""
    for name in reversed(list_children(spark, table)):
        if name.startswith("attempt=") and is_complete(spark, f"{table.rstrip('/')}/{name}"):
            return f"{table.rstrip('/')}/{name}"
    return None


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """A small marker file (for example a merge watermark)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines, line = [], reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, for tables that several steps use."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
