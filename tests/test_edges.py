"""Tokens the comma-joined layout cannot carry, numeric limits, byte order
and empty input."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from nextword import schemas
from nextword.operators import ranking, scoring, statistics
from nextword.sources import kb_text, stats_text

ODD = [(",", "a", "b"), ("a,", "b", "c"), ("1,000", "a", "b"), ("a", "b", "c,"), ("a", "b", ","),
       ("a", "b", "~"), ("~", "b", "c"), ("a", "~", "c"), ("a", "b", "c")]


def _counts(spark, rows):
    return spark.createDataFrame(rows, schemas.COUNTS)


def test_odd_tokens_survive_tsv_and_break_compat(spark, tmp_path):
    counts = _counts(spark, [(*t, 1) for t in ODD])
    stats = statistics.trigram_statistics(counts)
    stats_text.write_stats_text(stats, str(tmp_path / "tsv"), "tsv")
    back, bad = stats_text.read_stats_text(spark, str(tmp_path / "tsv"), "tsv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stats.collect()))
    assert bad.count() == 0
    stats_text.write_stats_text(stats, str(tmp_path / "compat"), "compat", compression="gzip")
    back, bad = stats_text.read_stats_text(spark, str(tmp_path / "compat"), "compat")
    kept = {(r.w1, r.w2, r.w3) for r in back.collect()}
    assert kept == {t for t in ODD if not any("," in w for w in t)}
    assert bad.count() == 5
    strict, _ = stats_text.read_stats_text(spark, str(tmp_path / "compat"), "compat", mode="strict")
    with pytest.raises(Exception):
        strict.collect()
    # '~' is an ordinary token: counted once, never dropped.
    tilde = {(r.w1, r.w2, r.w3): r for r in stats.collect()}[("a", "b", "~")]
    assert tilde.n3 == 1 and tilde.c2 == 4


def test_export_layouts_keep_every_row(spark, tmp_path):
    counts = _counts(spark, [(*t, i + 1) for i, t in enumerate(ODD)])
    kb = scoring.score_trigrams(statistics.trigram_statistics(counts))
    kb_text.write_knowledge_base(kb, str(tmp_path / "kb"), "tsv", num_files=3)
    back = kb_text.read_knowledge_base_text(spark, str(tmp_path / "kb"), "tsv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, kb.collect()))
    files = [p for p in (tmp_path / "kb").iterdir() if p.name.startswith("part-")]
    seen = {}
    for f in files:
        rows = [line.split("\t") for line in f.read_text(encoding="utf-8").splitlines()]
        for r in rows:
            assert seen.setdefault((r[0], r[1]), f.name) == f.name
        keys = [(r[0].encode(), r[1].encode(), -float(r[3]), r[2].encode()) for r in rows]
        assert keys == sorted(keys)
    kb_text.write_knowledge_base(kb.filter(~F.col("w1").contains(",")), str(tmp_path / "c"), "compat")
    first = sorted(p for p in (tmp_path / "c").iterdir() if p.name.startswith("part-"))
    assert any(p.read_text(encoding="utf-8") for p in first)


def test_scores_do_not_sum_to_one(spark):
    counts = _counts(spark, [("a", "b", "c", 1000), ("a", "b", "d", 1), ("x", "b", "d", 1000000)])
    kb = scoring.score_trigrams(statistics.trigram_statistics(counts))
    total = kb.filter((F.col("w1") == "a") & (F.col("w2") == "b")).agg(F.sum("prob")).first()[0]
    assert math.isclose(total, 1.242901455, abs_tol=1e-9)


def test_zero_counts_score_null_and_sort_last(spark):
    counts = _counts(spark, [("a", "b", "c", 0), ("q", "r", "s", 2)])
    kb = scoring.score_trigrams(statistics.trigram_statistics(counts))
    probs = {r.w3: r.prob for r in kb.collect()}
    assert probs["c"] is None and probs["s"] is not None
    mixed = _counts(spark, [("a", "b", "c", 0), ("a", "b", "d", 1)])
    kb = scoring.score_trigrams(statistics.trigram_statistics(mixed))
    assert [r.w3 for r in ranking.sort_predictions(kb, total_order=True).collect()] == ["d", "c"]
    assert [r.w3 for r in ranking.sort_predictions(kb).collect()] == ["d", "c"]


def test_large_totals(spark):
    counts = _counts(spark, [("a", "b", "c", 3_000_000_000)])
    assert statistics.trigram_statistics(counts).first().c0 == 9_000_000_000
    huge = _counts(spark, [("a", "b", "c", 9223372036854775807)])
    with pytest.raises(Exception):
        statistics.trigram_statistics(huge).collect()


def test_utf8_byte_order(spark):
    # U+FB2A sorts before U+1F600 by UTF-8 bytes (not by UTF-16 code units).
    counts = _counts(spark, [("a", "b", "\ufb2a", 1), ("a", "b", "\U0001f600", 1)])
    kb = scoring.score_trigrams(statistics.trigram_statistics(counts))
    top = ranking.top_k_next_words(kb, 2).orderBy("rank").collect()
    assert [r.w3 for r in top] == ["\ufb2a", "\U0001f600"]


def test_empty_input(spark):
    counts = _counts(spark, [])
    kb = scoring.score_trigrams(statistics.trigram_statistics(counts))
    assert kb.count() == 0 and kb.columns == ["w1", "w2", "w3", "prob"]
