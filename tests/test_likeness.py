"""Alike contexts are found, with their exact likeness, however buckets are cut."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from nextword.jobs import model


def all_likenesses(counts: pd.DataFrame) -> dict:
    """The likeness of every two contexts with five next words, by comparing all."""
    shares = {}
    for context, rows in counts.groupby(["w1", "w2"]):
        if len(rows) >= 5 and rows.n3.sum() > 0:
            shares[context] = dict(zip(rows.w3, rows.n3 / rows.n3.sum(), strict=True))
    return {
        one: {other: sum(min(share, theirs.get(word, 0)) for word, share in own.items()) for other, theirs in shares.items() if other != one}
        for one, own in shares.items()
    }


def recall(found: pd.DataFrame, counts: pd.DataFrame) -> float:
    """The share of the five best per context that ``found`` holds, or others as good; checks every row of it."""
    exact = all_likenesses(counts)
    own = {context: {} for context in exact}
    for row in found.itertuples(index=False):
        own[row.w1, row.w2][row.like_w1, row.like_w2] = row.likeness
        assert row.likeness == pytest.approx(exact[row.w1, row.w2][row.like_w1, row.like_w2], abs=1e-12) and row.likeness >= 0.5
    assert sum(map(len, own.values())) == len(found) and max(map(len, own.values())) <= 5
    hits = wanted = 0
    for context, others in exact.items():
        best = sorted((s for s in others.values() if s >= 0.5), reverse=True)[:5]
        wanted += len(best)
        hits += sum(s >= best[-1] - 1e-9 for s in own[context].values()) if best else 0
    return hits / wanted


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_recall_on_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.exists(data_dir):
        pytest.skip(f"no tables in {data_dir}")
    found = model.alike_contexts(spark, data_dir).toPandas()
    assert recall(found, model.trigram_counts(spark, data_dir).toPandas()) >= 0.9
