"""Hand-checked results on a seven-line corpus."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from nextword.operators import counts as C
from nextword.operators import ingest, profiles, ranking, scoring, statistics
from nextword.sources import stats_text

LINES = [
    "a b c\t2000\t3\t2\t1",
    "a b c\t2001\t2\t2\t2",
    "a b d\t2000\t1\t1\t1",
    "a b e\t2000\t1\t1\t1",
    "x b c\t2000\t4\t3\t2",
    "b c a\t2001\t2\t1\t1",
    "x y c\t2001\t7\t5\t3",
]

EXPECTED = [
    ("a", "b", "c", 16, 9, 5, 60, 11, 7, 0.7078807266604356, 1),
    ("a", "b", "d", 1, 1, 1, 60, 11, 7, 0.1133321267781181, 2),
    ("a", "b", "e", 1, 1, 1, 60, 11, 7, 0.1133321267781181, 3),
    ("b", "c", "a", 2, 2, 2, 60, 2, 2, 0.8993202182599179, 1),
    ("x", "b", "c", 16, 9, 4, 60, 11, 4, 0.914113924186143, 1),
    ("x", "y", "c", 16, 7, 7, 60, 7, 7, 0.9559343685391749, 1),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(LINES)], "key long, value string, shard_id long")


@pytest.fixture(scope="module")
def counts(raw):
    return C.trigram_counts(ingest.ngrams(raw))


@pytest.mark.parametrize("strategy", ["join", "window", "pairs"])
def test_statistics_and_scores(counts, strategy):
    stats = statistics.trigram_statistics(counts, strategy=strategy)
    kb = scoring.score_trigrams(stats, keep=["n1", "n2", "n3", "c0", "c1", "c2"])
    top = ranking.top_k_next_words(kb, 10).select("w1", "w2", "w3", "rank")
    got = kb.join(top, ["w1", "w2", "w3"]).orderBy("w1", "w2", "rank").collect()
    assert len(got) == len(EXPECTED)
    for row, exp in zip(got, EXPECTED):
        assert (row.w1, row.w2, row.w3) == exp[:3]
        assert [row.n1, row.n2, row.n3, row.c0, row.c1, row.c2] == list(exp[3:9])
        assert math.isclose(row.prob, exp[9], rel_tol=0, abs_tol=1e-12)
        assert row["rank"] == exp[10]


def test_rollups(raw, counts):
    ctx = C.context_rollup(ingest.ngrams(raw)).groupBy("level").agg(F.count("*").alias("n"), F.sum("total").alias("t"))
    assert sorted(tuple(r) for r in ctx.collect()) == [(0, 6, 20), (1, 4, 20), (3, 3, 20)]
    suf = C.suffix_rollup(counts).groupBy("level").agg(F.count("*").alias("n"), F.sum("total").alias("t"))
    assert sorted(tuple(r) for r in suf.collect()) == [(0, 6, 20), (1, 5, 20), (3, 4, 20), (7, 1, 20)]


def test_text_layouts(spark, counts):
    step_one = statistics.count_step_table(counts).orderBy("w1", "w2", "w3")
    assert stats_text.stats_lines(step_one, "compat").first()[0] == "a,b,c\t0,0,5,0,11,7"
    full = statistics.trigram_statistics(counts).orderBy("w1", "w2", "w3")
    assert stats_text.stats_lines(full, "compat").first()[0] == "a,b,c\t16,9,5,60,11,7"


def test_compat_export_first_line(spark, counts, tmp_path):
    from nextword.sources import kb_text

    kb = scoring.score_trigrams(statistics.trigram_statistics(counts))
    kb_text.write_knowledge_base(kb, str(tmp_path / "kb"), "compat", num_files=1)
    part = next(p for p in (tmp_path / "kb").iterdir() if p.name.startswith("part-"))
    assert part.read_text(encoding="utf-8").splitlines()[0] == "a,b,c\t0.7078807266604356"


def test_lookup_and_concentration(spark, counts):
    kb = scoring.score_trigrams(statistics.trigram_statistics(counts))
    asked = spark.createDataFrame([("a", "b"), ("q", "q")], "w1 string, w2 string")
    got = ranking.predict_next_words(kb, asked, 2).orderBy("rank").collect()
    assert [(r.w1, r.w2, r.w3, r["rank"]) for r in got] == [("a", "b", "c", 1), ("a", "b", "d", 2)]
    conc = {(r.w1, r.w2): r for r in ranking.context_concentration(kb).collect()}
    assert conc[("a", "b")].n_candidates == 3 and conc[("a", "b")].top_word == "c"
    assert math.isclose(conc[("a", "b")].margin, 0.594548600, abs_tol=1e-9)
    assert all(r.margin is None for k, r in conc.items() if k != ("a", "b"))


def test_volume_report(raw):
    got = sorted(tuple(r) for r in profiles.corpus_volume_report(ingest.ngrams(raw)).collect())
    assert got == [(1, 7, 21, 13, 6), (2, 6, 18, 15, 6), (3, 6, 6, 6, 6)]


def test_right_to_left_tokens(spark):
    # Two trigrams of single Hebrew letters with no word in common.
    a, b = "א ב ג", "ד ה ו"
    raw = spark.createDataFrame([(0, f"{a}\t2000\t1", 1), (1, f"{b}\t2000\t1", 1)],
                                "key long, value string, shard_id long")
    ng = ingest.ngrams(raw)
    assert C.context_rollup(ng).count() == 6
    kb = scoring.score_trigrams(statistics.trigram_statistics(C.trigram_counts(ng)), keep=["c0"]).collect()
    assert {r.w1 for r in kb} == {"א", "ד"}
    assert all(r.c0 == 6 and math.isclose(r.prob, 0.885105675, abs_tol=1e-9) for r in kb)
