"""Knowledge-base export: files where every context sits wholly in one file,
best candidate first.

Layouts: ``tsv`` writes ``w1 w2 w3 prob`` separated by tabs and is lossless;
``compat`` writes ``w1,w2,w3<TAB>prob`` for consumers of the comma-joined
layout. Scores
are written in Java's shortest round-tripping notation (for example
``1.2E-4``) and an unscored row writes an empty score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.ranking import prediction_order


def _lines(kb: DataFrame, layout: str) -> DataFrame:
    prob = F.coalesce(F.col("prob").cast("string"), F.lit(""))
    if layout == "tsv":
        line = F.concat_ws("\t", "w1", "w2", "w3", prob)
    elif layout == "compat":
        line = F.concat(F.concat_ws(",", "w1", "w2", "w3"), F.lit("\t"), prob)
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return kb.select(line.alias("value"))


def write_knowledge_base(kb: DataFrame, path: str, layout: str = "tsv", num_files: int | None = None,
                         compression: str | None = None, fmt: str = "text") -> None:
    """Writes ``kb`` so that all rows of one (w1, w2) land in one file, ordered
    w1, w2, prob descending (NULL last), w3 within each file.

    Hash partitioning on the context puts each context in exactly one
    partition (one file); the sort runs within partitions only, so no global
    range sort is needed. ``fmt="parquet"`` writes typed columns instead.
    """
    parts = kb.repartition(num_files, "w1", "w2") if num_files else kb.repartition("w1", "w2")
    ordered = parts.sortWithinPartitions(*prediction_order())
    if fmt == "parquet":
        w = ordered.write
    else:
        w = _lines(ordered, layout).write
    if compression:
        w = w.option("compression", compression)
    if fmt == "parquet":
        w.mode("errorifexists").parquet(path)
    else:
        w.mode("errorifexists").text(path)


def read_knowledge_base_text(spark: SparkSession, path: str, layout: str = "tsv") -> DataFrame:
    """Reads an export back into ``KB`` rows (w1, w2, w3, prob)."""
    v = F.col("value")
    if layout == "tsv":
        f = F.split(v, "\t", -1)
        words, prob = [F.get(f, i) for i in range(3)], F.get(f, 3)
    else:
        halves = F.split(v, "\t", -1)
        wf = F.split(F.get(halves, 0), ",", -1)
        words, prob = [F.get(wf, i) for i in range(3)], F.get(halves, 1)
    return spark.read.text(path).select(
        *[w.alias(n) for w, n in zip(words, schemas.WORDS)],
        F.when(prob != "", prob.try_cast("double")).alias("prob"),
    )
