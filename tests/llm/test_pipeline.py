"""The whole way from documents to packed sequences, on made-up tables."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

# The last columns have names that the stages use themselves.
DOCUMENTS = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "toxicity string, dropped string, shard string, place string, group_id string, size string"
)
CLASHING = ("own",) * 6
SHARED = "This line stands in several of the documents"


def write_tables(spark, folder: str, rows: list[tuple], labels: list[tuple]) -> None:
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_empty_tables_give_no_sequences(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
