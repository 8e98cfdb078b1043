"""The knowledge-base build as resumable steps with written outputs.

Layout under ``output_root``::

    records/status=valid        typed yearly records (Parquet)
    records/status=quarantine   malformed raw rows with shard_id, key, value, reason
    step1_counts/attempt=...    n3, c1, c2 per trigram (text, tsv layout)
    step2_statistics/attempt=.. all six counts per trigram (text, tsv layout)
    step3_knowledge_base/attempt=..  scores, each context in one file, best first
    knowledge_base_text/attempt=..   the same as text lines, if asked for
    malformed_lines/attempt=...      lines of an adopted step folder that could not be read

Every table is written to a fresh attempt folder and counts as done only once
Spark's committer has left ``_SUCCESS`` in it. A rerun with the same root
skips finished steps, reads the newest finished table of the previous step,
and redoes a step whose attempt was left half written. Once step one has
finished, the raw records are never read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import counts as C
from ..operators import ingest, profiles, scoring, statistics
from ..sources import folders, kb_text, stats_text, tables
from ..sources.sequencefile import scan_sequencefile

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class BuildLayout:
    root: str

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def step1(self) -> str:
        return f"{self.root}/step1_counts"

    @property
    def step2(self) -> str:
        return f"{self.root}/step2_statistics"

    @property
    def step3(self) -> str:
        return f"{self.root}/step3_knowledge_base"

    @property
    def text(self) -> str:
        return f"{self.root}/knowledge_base_text"

    @property
    def malformed(self) -> str:
        return f"{self.root}/malformed_lines"


def read_input(spark: SparkSession, input_path: str, source: str) -> DataFrame:
    """Raw records of Parquet files, or of a folder of SequenceFiles, which name no shard."""
    if source == "parquet":
        return tables.read_raw_records(spark, input_path)
    if source == "sequencefile":
        return scan_sequencefile(spark, input_path).withColumn("shard_id", F.lit(None).cast("long"))
    raise ValueError(f"unknown source {source!r}")


def ingest_records(spark: SparkSession, input_path: str, records_table: str, source: str = "parquet") -> str:
    """Parses raw records once and writes typed rows and the quarantine in one
    pass, as the two partitions ``status=valid`` and ``status=quarantine`` of
    one Parquet table. Returns the finished attempt folder."""
    done = folders.latest_complete(spark, records_table)
    if done:
        return done
    parsed = ingest.parse_ngram_records(read_input(spark, input_path, source))
    out = parsed.select(
        "shard_id", "key",
        *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in ("w1", "w2", "w3", "year", "occurrences")],
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
    )
    attempt = folders.new_attempt(records_table)
    # Each task keeps a file open for both partitions. With one at a time it would sort its whole input first.
    writers = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, 2)
    try:
        out.write.partitionBy("status").parquet(attempt)
    finally:
        spark.conf.set(OPEN_FILES, writers)
    return attempt


def read_valid_records(spark: SparkSession, attempt: str) -> DataFrame:
    path = f"{attempt}/status=valid"
    if not folders.exists(spark, path):
        return schemas.words_not_null(spark.createDataFrame([], schemas.RECORDS))
    return schemas.words_not_null(spark.read.schema(schemas.RECORDS).parquet(path))


def read_quarantine(spark: SparkSession, attempt: str) -> DataFrame:
    path = f"{attempt}/status=quarantine"
    if not folders.exists(spark, path):
        return spark.createDataFrame([], schemas.QUARANTINE)
    return spark.read.schema(schemas.QUARANTINE).parquet(path)


def _read_stats(spark: SparkSession, attempt: str) -> DataFrame:
    """A damaged line fails the step: leaving it out would change every score."""
    rows, _ = stats_text.read_stats_text(spark, attempt, "tsv", mode="strict")
    return rows


def publish_knowledge_base(stats: DataFrame, path: str, num_files: int | None = None, audit: bool = True) -> None:
    """Scores ``stats`` and writes the knowledge base, after checking the laws
    of the statistics: any violation raises and nothing is published."""
    if audit:
        profiles.assert_invariants(stats, scoring.score_trigrams(stats, keep=["n3"]))
    kb_text.write_knowledge_base(scoring.score_trigrams(stats), path, num_files=num_files, fmt="parquet")


def run_build(spark: SparkSession, input_path: str, output_root: str, stop_after: int | None = None,
              strategy: str = "join", num_files: int | None = None, audit: bool = True,
              source: str = "parquet") -> BuildLayout:
    """Runs (or resumes) the build; ``stop_after`` 1 or 2 ends after that step.
    ``source`` is the input's format, ``parquet`` or ``sequencefile``.
    ``audit`` checks the statistics' laws before the knowledge base is
    published."""
    lay = BuildLayout(output_root.rstrip("/"))
    s1 = folders.latest_complete(spark, lay.step1)
    s2 = folders.latest_complete(spark, lay.step2)
    s3 = folders.latest_complete(spark, lay.step3)
    if s3 is None and s2 is None and s1 is None:
        records = ingest_records(spark, input_path, lay.records, source)
        counts = C.trigram_counts(read_valid_records(spark, records))
        s1 = folders.new_attempt(lay.step1)
        stats_text.write_stats_text(statistics.count_step_table(counts, strategy=strategy), s1, "tsv")
    if stop_after == 1:
        return lay
    if s3 is None and s2 is None:
        s2 = folders.new_attempt(lay.step2)
        # Parsed once and kept on local disk while the three totals are
        # derived from it; a lost block is re-read from the written table.
        step_one = _read_stats(spark, s1).persist(StorageLevel.DISK_ONLY)
        try:
            stats = statistics.complete_statistics(step_one, strategy=strategy)
            stats_text.write_stats_text(stats, s2, "tsv")
        finally:
            step_one.unpersist()
    if stop_after == 2:
        return lay
    if s3 is None:
        # Identical repeated statistics rows give one scored row.
        stats = _read_stats(spark, s2).dropDuplicates()
        if audit:
            stats = stats.persist(StorageLevel.DISK_ONLY)
        s3 = folders.new_attempt(lay.step3)
        try:
            publish_knowledge_base(stats, s3, num_files=num_files, audit=audit)
        finally:
            stats.unpersist()
    return lay


def adopt_step_text(spark: SparkSession, folder: str, output_root: str, step: int) -> None:
    """Takes a comma-joined statistics folder, written elsewhere, as the finished step 1 or 2 of the
    build in ``output_root``, which ``run_build`` then resumes.

    Malformed lines are kept aside with their text. Totals that include their
    trigrams stay as they are, so resume with ``audit=False`` after step 2.
    """
    lay = BuildLayout(output_root.rstrip("/"))
    rows, malformed = stats_text.read_stats_text(spark, folder, "compat")
    malformed.write.parquet(folders.new_attempt(lay.malformed))
    stats_text.write_stats_text(rows, folders.new_attempt({1: lay.step1, 2: lay.step2}[step]), "tsv")


def export_text(spark: SparkSession, lay: BuildLayout, layout: str = "compat", num_files: int | None = None) -> str:
    """The finished knowledge base as text lines (``w1,w2,w3<TAB>prob`` in the ``compat`` layout);
    returns their folder."""
    path = folders.new_attempt(lay.text)
    kb_text.write_knowledge_base(knowledge_base(spark, lay), path, layout=layout, num_files=num_files)
    return path


def step_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished step-one or step-two table, read back."""
    return _read_stats(spark, folders.latest_complete(spark, table))


def knowledge_base(spark: SparkSession, lay: BuildLayout) -> DataFrame:
    """The newest finished knowledge base of a build, read back."""
    return spark.read.schema(schemas.KB).parquet(folders.latest_complete(spark, lay.step3))


def build_knowledge_base(spark: SparkSession, input_path: str, output_root: str, **kw) -> DataFrame:
    """The whole job: raw records in, the written knowledge base out."""
    return knowledge_base(spark, run_build(spark, input_path, output_root, **kw))
