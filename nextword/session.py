"""Session helpers: building a session for scripts and tests, and locating
the shared folder where jobs keep their written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Keeps streaming state on disk instead of the heap.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "nextword",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings every job in this library assumes.

    ANSI mode makes 64-bit overflow in sums fail the job instead of wrapping;
    adaptive execution re-plans joins at run time (broadcasting only sides that
    turned out small, splitting skewed partitions); timestamps are UTC.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...): jobs write their step
    tables and checkpoints there so that a lost executor or a restarted job
    finds them. Only a local session without the setting gets a fresh
    temporary folder of its own.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="nextword-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/nextword/{name}/{uuid.uuid4().hex}"
