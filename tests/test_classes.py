"""Word classes settle, and the gain of a move is the real change of information."""

from __future__ import annotations

import numpy as np
import pytest

from nextword.operators import classes


def class_table(pairs: dict, placed: dict, count: int) -> np.ndarray:
    table = np.zeros((count, count))
    for (first, second), n in pairs.items():
        table[placed[first], placed[second]] += n
    return table


def test_classes_settle(spark):
    """Words of three made-up kinds, each kind followed by the next one, with some noise."""
    random = np.random.default_rng(6)
    rows = set()
    while len(rows) < 500:
        kind = random.integers(0, 3)
        kinds = [(kind + n + (random.random() < 0.05)) % 3 for n in range(3)]
        rows.add(tuple(f"{'abc'[k]}{random.integers(0, 9)}" for k in kinds))
    rows |= {("a1", "a1", "a1"), ("never", "b1", "c1")}
    counts = spark.createDataFrame([(*row, int(row[0] != "never")) for row in sorted(rows)], "w1 string, w2 string, w3 string, n3 long")
    placed = {r.word: r["class"] for r in classes.word_classes(counts, 3).collect()}
    pairs: dict = {}
    for w1, w2, w3 in rows:
        if w1 != "never":
            for pair in ((w1, w2), (w2, w3)):
                pairs[pair] = pairs.get(pair, 0) + 1
    assert placed.keys() == {word for pair in pairs for word in pair}
    now = classes.information(class_table(pairs, placed, 3))
    rises = {}
    for word, own in placed.items():
        rises[word] = max(classes.information(class_table(pairs, placed | {word: other}, 3)) for other in range(3)) - now
        after, before = np.zeros(3), np.zeros(3)
        for (first, second), n in pairs.items():
            if first == word != second:
                after[placed[second]] += n
            if second == word != first:
                before[placed[first]] += n
        _, rise = classes.best_move(class_table(pairs, placed, 3), own, after, before, pairs.get((word, word), 0))
        assert rise == pytest.approx(rises[word], abs=1e-12)
    assert now > 0.5 and sum(rises.values()) <= 0.01 * now
