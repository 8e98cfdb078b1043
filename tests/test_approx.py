"""Estimates stay within their promised error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from nextword.jobs import inputs, model, reports


@pytest.fixture(scope="module")
def d(data_root):
    path = os.path.join(data_root, "sf0.01")
    if not os.path.exists(os.path.join(path, "ngram_lines.parquet")):
        pytest.skip("no sf0.01 tables")
    return path


def test_distinct_estimates(spark, d):
    ng = inputs.ngrams(spark, d)
    est = reports.approx_distinct_words(spark, d).first()
    exact_w = {c: ng.select(c).distinct().count() for c in ("w1", "w2", "w3")}
    tokens = ng.select(F.explode(F.array("w1", "w2", "w3"))).distinct().count()
    assert abs(est.est_tokens - tokens) <= 0.02 * tokens
    for c in ("w1", "w2", "w3"):
        assert abs(est[f"est_{c}"] - exact_w[c]) <= 0.02 * exact_w[c]
    per_shard = {r.shard_id: r.est_trigrams for r in reports.approx_distinct_trigrams_per_shard(spark, d).collect()}
    exact = (inputs.ngrams_with_origin(spark, d).groupBy("shard_id", "w1", "w2", "w3").count()
             .groupBy("shard_id").agg(F.count("*").alias("n")).collect())
    for r in exact:
        assert abs(per_shard[r.shard_id] - r.n) <= 0.05 * r.n


def test_quantiles_and_top_contexts(spark, d):
    counts = inputs.counts(spark, d)
    cands = sorted(r.n for r in counts.groupBy("w1", "w2").agg(F.count("*").alias("n")).collect())
    n = len(cands)
    for r in reports.approx_candidate_count_quantiles(spark, d).collect():
        ranks = [i for i, v in enumerate(cands, 1) if v == r.value]
        assert ranks and ranks[0] - 0.001 * n <= r.q * n <= ranks[-1] + 0.001 * n
    top = reports.approx_top_contexts(spark, d).collect()
    exact = reports.top_contexts_by_volume(spark, d).collect()
    assert {(r.w1, r.w2, r.est_c2) for r in top} == {(r.w1, r.w2, r.c2) for r in exact}


def test_review_sample_is_repeatable(spark, d):
    a = sorted(tuple(r) for r in reports.review_sample_contexts(spark, d).collect())
    b = sorted(tuple(r) for r in reports.review_sample_contexts(spark, d).collect())
    assert a == b and len({(r[0], r[1]) for r in a}) == 10
    assert all(len([r for r in a if (r[0], r[1]) == c]) == 5 for c in {(r[0], r[1]) for r in a})


def test_review_sample_shows_the_true_top_five(spark, d):
    sample = {tuple(r) for r in reports.review_sample_contexts(spark, d).select("w1", "w2", "w3", "rank").collect()}
    best = {tuple(r) for r in model.top_k_next_words(spark, d).select("w1", "w2", "w3", "rank").collect()}
    drawn = {row[:2] for row in sample}
    assert sample == {row for row in best if row[:2] in drawn}
