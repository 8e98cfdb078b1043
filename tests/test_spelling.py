"""Spellings of a word merge into the one used most."""

from __future__ import annotations

from nextword.operators.spelling import merge_spellings, replaced_spellings


def test_spellings_merge(spark):
    """Made-up trigrams: bet with a point (as two characters and as one), a trailing mark, ASCII case, bare marks."""
    bet, pointed, presented, marked = "\u05d1", "\u05d1\u05bc", "\ufb31", "\u05d1\u200f"
    point, mark, upper, lower = "\u05bc", "\u200f", "\u00c9", "\u00e9"
    rows = [
        (bet, "x", "Abc", 5), (pointed, "x", "abc", 3), (presented, "x", "ABC", 1), ("q", marked, "abc", 2),
        (point, mark, "", 4), ("tie", "TIE", "z", 1), (upper, lower, "~", 1),
    ]
    counts = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, n3 long")
    replaced = replaced_spellings(counts)
    # "abc" and "Abc" are both used five times.
    assert {tuple(r) for r in replaced.collect()} == {
        (pointed, bet), (presented, bet), (marked, bet), ("abc", "Abc"), ("ABC", "Abc"), ("tie", "TIE"), (lower, upper),
    }
    merged = merge_spellings(counts, replaced)
    assert {tuple(r) for r in merged.collect()} == {
        (bet, "x", "Abc", 9, 3), ("q", bet, "Abc", 2, 1), (point, mark, "", 4, 1), ("TIE", "TIE", "z", 1, 1),
        (upper, upper, "~", 1, 1),
    }
    assert replaced_spellings(merged).count() == 0
    assert merge_spellings(counts.limit(0), replaced_spellings(counts.limit(0))).count() == 0
