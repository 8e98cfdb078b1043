"""The lookup store, half-typed words, misspelled contexts, smoothing and pruning, on small made-up models."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextword.operators import kneser_ney, prefixes, pruning, scoring, statistics, typos

LETTERS = ["a", "b", "ש", "😀"]


@pytest.fixture(scope="module")
def counts(spark):
    """Trigrams of short words, so that many are near each other; some counts are 0."""
    random = np.random.default_rng(3)

    def word() -> str:
        return "".join(LETTERS[n] for n in random.integers(0, 4, random.integers(1, 5)))

    rows = {(word(), word(), word()): int(random.integers(0, 6)) for _ in range(900)}
    rows[("", "b", "")] = 2
    return spark.createDataFrame([(*words, n) for words, n in rows.items()], "w1 string, w2 string, w3 string, n3 long").persist()


@pytest.fixture(scope="module")
def kb(counts):
    return scoring.score_trigrams(statistics.trigram_statistics(counts)).persist()


def requests_for(spark, contexts):
    rows = [(n, n, None, None, " ".join(c), None, None) for n, c in enumerate(contexts)]
    return spark.createDataFrame(
        rows, "request_id long, session_id long, client_ts timestamp, received_at timestamp, typed string, locale string, k int"
    )


def test_every_beginning_gets_its_best_words(kb):
    following = defaultdict(list)
    for w1, w2, w3, prob in kb.collect():
        following[w1, w2].append((-math.inf if prob is None else prob, w3))
    want = []
    for (w1, w2), words in following.items():
        words.sort(key=lambda c: (-c[0], c[1].encode()))
        for typed in {w[:n] for _, w in words for n in range(1, len(w) + 1)}:
            fits = [w for _, w in words if w.startswith(typed)][:2]
            want += [(w1, w2, typed, rank, w) for rank, w in enumerate(fits, 1)]
    got = prefixes.complete_half_typed_words(kb, 2).drop("prob")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1:] == a for n in range(len(b)))


def test_meant_contexts_equal_a_full_comparison(spark, counts):
    contexts = counts.groupBy("w1", "w2").agg(F.sum("n3").alias("c2"))
    known = {(w1, w2): c2 for w1, w2, c2 in contexts.collect()}
    random = np.random.default_rng(4)
    asked = {("".join(LETTERS[n] for n in random.integers(0, 4, 2)), "".join(LETTERS[n] for n in random.integers(0, 4, 3))) for _ in range(60)}
    asked |= {("", "bb"), ("xyz", "xyz"), *list(known)[:5]}
    want = {}
    for pair in asked - known.keys():
        near = [k for k in known if (k[0] == pair[0] and one_edit(k[1], pair[1])) or (k[1] == pair[1] and one_edit(k[0], pair[0]))]
        if near:
            want[pair] = min(near, key=lambda k: (-known[k], k[0].encode(), k[1].encode()))
    got = typos.meant_contexts(spark.createDataFrame(list(asked), "w1 string, w2 string"), contexts).collect()
    assert len(want) > 20 and {(r.typed_w1, r.typed_w2): (r.w1, r.w2) for r in got} == want


def test_kneser_ney_scores_sum_to_one(counts):
    """Over all words of the corpus, those that never followed a context with what its discounts leave them."""
    seen = {(r.w1, r.w2, r.w3): r.n3 for r in counts.collect() if r.n3 > 0}
    scores = {(r.w1, r.w2, r.w3): r.prob for r in kneser_ney.kneser_ney_scores(counts).collect()}
    assert scores.keys() == seen.keys()
    pairs = {(w2, w3) for _, w2, w3 in seen}
    before = {pair: sum(t[1:] == pair for t in seen) for pair in pairs}

    def discount(values):
        ones, twos = (list(values).count(n) for n in (1, 2))
        return ones / (ones + 2 * twos)

    d2, d3 = discount(before.values()), discount(seen.values())
    words = {w3 for _, _, w3 in seen}
    for w1, w2 in list({t[:2] for t in seen})[:40]:
        c2 = sum(n for t, n in seen.items() if t[:2] == (w1, w2))
        f = sum(t[:2] == (w1, w2) for t in seen)
        places, followers = sum(n for p, n in before.items() if p[0] == w2), sum(p[0] == w2 for p in pairs)
        total = 0.0
        for w3 in words:
            p1 = sum(p[1] == w3 for p in pairs) / len(pairs)
            p2 = max(before.get((w2, w3), 0) - d2, 0) / places + d2 * followers / places * p1
            total += scores.get((w1, w2, w3), d3 * f / c2 * p2)
        assert total == pytest.approx(1)


def test_pruning_keeps_the_fewest_trigrams(spark, counts):
    stats = statistics.trigram_statistics(counts)
    requests = requests_for(spark, [("a", "b")] * 50 + [("b", "a")] * 3 + [("only",)])
    gains = {(r.w1, r.w2, r.w3): r.gain for r in pruning.trigram_gains(stats, requests).collect()}
    for share in (0.5, 0.95):
        kept = {(r.w1, r.w2, r.w3) for r in pruning.prune_knowledge_base(stats, requests, share).collect()}
        held, total = sum(gains[t] for t in kept), sum(gains.values())
        assert held >= share * total * (1 - 1e-9) and held - min(gains[t] for t in kept) < share * total
        assert max(g for t, g in gains.items() if t not in kept) <= min(gains[t] for t in kept)
    assert pruning.prune_knowledge_base(stats.limit(0), requests).count() == 0
