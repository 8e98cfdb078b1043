"""Ready-made data-preparation jobs over a folder of input tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet
tables ``documents``, ``labels``, ``pages`` and ``embeddings``. Tokenizer files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm import (
    embedding_links,
    filter_audit,
    line_dedup,
    mixing,
    order_minhash,
    packing,
    page_diff,
    secret_scan,
    token_counts,
    toxicity,
    url_rules,
    vector_codes,
    vector_search,
)
from nextword.llm.tables import read


# Path prefixes on hosts and their subdomains that pages are taken from or not.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, access keys and other secrets."""
    return secret_scan.secret_report(read(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a network trained on the labels that are not held out."""
    documents = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, read(spark, data_dir, "labels"))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC).cast("int").alias("predicted"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 5, 2, 1 takes."""
    return mixing.words_taken(read(spark, data_dir, "documents"))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that every document loses because another document has them too."""
    return line_dedup.line_report(read(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it stays."""
    return order_minhash.near_duplicates(read(spark, data_dir, "documents"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_diff.extract_main_text(read(spark, data_dir, "pages"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links and group at a cosine of 0.93 or more within its label."""
    return embedding_links.link_embeddings(read(spark, data_dir, "embeddings"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    return vector_search.nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with what the code loses."""
    return vector_codes.code_report(read(spark, data_dir, "embeddings"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether ``URL_RULES`` allow every page's address, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, data_dir, "pages"), rules)


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in every order, for each language."""
    documents, failing = filter_audit.failing_ids(read(spark, data_dir, "documents"))
    return filter_audit.audit_filters(documents, failing, read(spark, data_dir, "labels"))
