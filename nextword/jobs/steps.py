"""Jobs that write: ingest, the three-step build and its resumption, text
exports, incremental refresh and per-corpus models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ingest
from ..plans import build, incremental, variants
from ..session import new_work_folder
from ..sources import kb_text, stats_text
from . import inputs


def _input(data_dir: str) -> str:
    return inputs.path(data_dir, "ngram_lines")


def ingest_ngram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed yearly records (repeats kept); malformed rows go to a quarantine."""
    attempt = build.ingest_records(spark, _input(data_dir), new_work_folder(spark, "ingest") + "/records")
    return build.read_valid_records(spark, attempt)


def validate_ngram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed raw rows per shard and reason, with distinct keys."""
    return ingest.malformed_summary(inputs.raw(spark, data_dir))


def build_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole build, written step by step; the knowledge base read back."""
    return build.build_knowledge_base(spark, _input(data_dir), new_work_folder(spark, "build"))


def count_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step one written as text; the step-one table read back."""
    lay = build.run_build(spark, _input(data_dir), new_work_folder(spark, "count-step"), stop_after=1)
    return build.step_table(spark, lay.step1)


def suffix_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step two from the written step-one table; the statistics read back."""
    lay = build.run_build(spark, _input(data_dir), new_work_folder(spark, "suffix-step"), stop_after=2)
    return build.step_table(spark, lay.step2)


def score_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step three from the written statistics; the knowledge base read back."""
    lay = build.run_build(spark, _input(data_dir), new_work_folder(spark, "score-step"))
    return build.knowledge_base(spark, lay)


def resume_from_count_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after step one, resumed from its written table."""
    root = new_work_folder(spark, "resume-count")
    build.run_build(spark, _input(data_dir), root, stop_after=1)
    return build.build_knowledge_base(spark, _input(data_dir), root)


def resume_from_suffix_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after step two, resumed at scoring."""
    root = new_work_folder(spark, "resume-suffix")
    build.run_build(spark, _input(data_dir), root, stop_after=2)
    return build.build_knowledge_base(spark, _input(data_dir), root)


def write_stats_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics written as tab-separated text, read back."""
    path = new_work_folder(spark, "stats-text") + "/stats"
    stats_text.write_stats_text(inputs.stats(spark, data_dir), path, "tsv")
    rows, _ = stats_text.read_stats_text(spark, path, "tsv")
    return rows


def read_stats_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics written in the comma-joined layout (gzip), loaded back;
    lines that layout cannot carry are reported in a side table."""
    root = new_work_folder(spark, "stats-compat")
    stats_text.write_stats_text(inputs.stats(spark, data_dir), f"{root}/stats", "compat", compression="gzip")
    rows, bad = stats_text.read_stats_text(spark, f"{root}/stats", "compat")
    bad.write.parquet(f"{root}/malformed_lines")
    return rows


def export_knowledge_base(spark: SparkSession, data_dir: str, num_files: int | None = None) -> DataFrame:
    """The knowledge base exported as text (tab layout), read back; ``num_files`` sets the number of files."""
    path = new_work_folder(spark, "export") + "/kb"
    kb_text.write_knowledge_base(inputs.knowledge_base(spark, data_dir), path, layout="tsv", num_files=num_files)
    return kb_text.read_knowledge_base_text(spark, path, "tsv")


def incremental_knowledge_base_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards landed before May 2026 merged first, the rest second, then a
    refresh with nothing new; the final knowledge base."""
    root = new_work_folder(spark, "refresh")
    raw = inputs.raw(spark, data_dir)
    shards = inputs.shards(spark, data_dir)
    incremental.refresh(spark, raw, shards, root, until="2026-05-01 00:00:00")
    incremental.refresh(spark, raw, shards, root)
    version = incremental.refresh(spark, raw, shards, root)
    return incremental.knowledge_base(spark, version)


def knowledge_base_by_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per corpus of the manifest, each written to its own folder."""
    path = new_work_folder(spark, "by-corpus") + "/kb"
    kb = variants.knowledge_base_by_corpus(inputs.ngrams_with_origin(spark, data_dir), inputs.shards(spark, data_dir))
    kb.write.partitionBy("corpus").parquet(path)
    schema = "corpus string, w1 string, w2 string, w3 string, prob double"
    return spark.read.schema(schema).parquet(path).select("corpus", "w1", "w2", "w3", "prob")


def knowledge_base_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contexts whose top five change once shards landed since May 2026 count."""
    return variants.knowledge_base_version_diff(
        inputs.ngrams_with_origin(spark, data_dir), inputs.shards(spark, data_dir)
    )


def knowledge_base_for_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model of records from 1900 to 2008 only."""
    return variants.knowledge_base_for_year_range(inputs.ngrams(spark, data_dir))


def deduplicated_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with re-delivered copies of records counted once."""
    return variants.deduplicated_knowledge_base(inputs.ngrams_with_origin(spark, data_dir))
