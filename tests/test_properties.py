"""Properties on random corpora: the laws of the counts, and results that do
not depend on partitioning, plan strategy or how counts split over years."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nextword import schemas
from nextword.operators import counts as C
from nextword.operators import profiles, scoring, statistics

WORDS = ["a", "b", "c", "~", ",", "", "שלום", "A"]

corpora = st.lists(
    st.tuples(st.sampled_from(WORDS), st.sampled_from(WORDS), st.sampled_from(WORDS),
              st.integers(1900, 1905), st.integers(1, 50)),
    min_size=1, max_size=40,
)


def _kb(ngrams, strategy="join"):
    stats = statistics.trigram_statistics(C.trigram_counts(ngrams), strategy=strategy)
    return stats, scoring.score_trigrams(stats)


def _rows(df):
    return sorted(tuple(round(x, 12) if isinstance(x, float) else x for x in r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(corpora, st.integers(1, 5))
def test_laws_and_invariance(spark, rows, parts):
    ngrams = spark.createDataFrame(rows, schemas.NGRAMS)
    stats, kb = _kb(ngrams)
    audit = {r.law: r.violations for r in profiles.stats_invariant_audit(
        stats, scoring.score_trigrams(stats, keep=["n3"])).collect()}
    assert audit and all(v == 0 for v in audit.values()), audit
    # Same result whatever the partitioning or plan strategy.
    _, kb_parts = _kb(ngrams.repartition(parts))
    _, kb_window = _kb(ngrams, "window")
    _, kb_pairs = _kb(ngrams, "pairs")
    assert _rows(kb) == _rows(kb_parts) == _rows(kb_window) == _rows(kb_pairs)
    # Splitting a record's count over two years changes nothing.
    split = []
    for w1, w2, w3, y, n in rows:
        k = random.Random(n).randint(0, n)
        split += [(w1, w2, w3, y, k), (w1, w2, w3, y + 1, n - k)]
    _, kb_split = _kb(spark.createDataFrame(split, schemas.NGRAMS))
    assert _rows(kb) == _rows(kb_split)
    # Every score lies strictly between 0 and 1.
    assert kb.filter((F.col("prob") <= 0) | (F.col("prob") >= 1)).count() == 0
