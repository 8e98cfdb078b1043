"""Malformed and odd raw lines, typed-text contexts and document trigrams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nextword.functions.parsing import last_two_tokens, split_fields
from nextword.operators import ingest

CASES = [
    ("a b c\t1990", "too_few_fields", None),
    ("a b c\t1990\t5.0", "count_not_integer", None),
    ("a b c\t1990\t9223372036854775808", "count_overflow", None),
    ("", "empty", None),
    ("  \t ", "empty", None),
    (None, "null_value", None),
    ("a b c\t1990\t-5", "negative_count", None),
    ("a b c\t1990\t+5", None, ("a", "b", "c", 1990, 5)),
    ("a b c\tn/a\t5", None, ("a", "b", "c", None, 5)),
    ("a b\t1990\t5\t4\t3", None, ("a", "b", "1990", 5, 4)),
    ("a b c d\t1990\t5\t4\t3", None, ("a", "b", "c", None, 1990)),
    (" a b c\t1990\t5\t4\t3", None, ("", "a", "b", None, 1990)),
    ("a b c\t1990\t5\t1\t1\r", None, ("a", "b", "c", 1990, 5)),
    ("a\u00a0b c d\t1990\t5", None, ("a\u00a0b", "c", "d", 1990, 5)),
    ("a  b c\t99999999999\t0", None, ("a", "b", "c", None, 0)),
]


def test_ordinary_lines_are_split_without_a_regular_expression(spark):
    spaces = [" ", "\t", "\n", "\x0b", "\f", "\r", "  ", " \t", "\t\t", "\r\n", "\u00a0"]
    lines = [(f"{start}a{s}b{t}c{end}",) for s in spaces for t in spaces for start in ("", " ") for end in ("", "\t", "\r")]
    lines = spark.createDataFrame([*lines, ("",), (" ",), (None,)], "value string")
    runs = F.split(F.regexp_replace("value", r"[ \t\n\x0B\f\r]+\z", ""), r"[ \t\n\x0B\f\r]+")
    assert lines.filter(~split_fields(F.col("value")).eqNullSafe(runs)).isEmpty()
    plan = lines.select(split_fields(F.col("value")))._jdf.queryExecution().optimizedPlan().toString()
    assert "ELSE split(" in plan and ",  , -1)" in plan.split("ELSE split(")[1]


def test_reasons_and_positional_fields(spark):
    raw = spark.createDataFrame([(i, v, 1) for i, (v, _, _) in enumerate(CASES)],
                                "key long, value string, shard_id long")
    got = {r.key: r for r in ingest.parse_ngram_records(raw).collect()}
    for i, (value, reason, fields) in enumerate(CASES):
        row = got[i]
        assert row.reason == reason, value
        if fields:
            assert (row.w1, row.w2, row.w3, row.year, row.occurrences) == fields, value


def test_arity_check(spark):
    rows = [(0, "a b\t1990\t5\t4\t3"), (1, "a b c d\t1990\t5\t4\t3"), (2, " a b c\t1990\t5\t4\t3"),
            (3, "a b c\t1990\t5"), (4, "a b c\t1990\t5.0"), (5, "a b c \t1990\t5")]
    raw = spark.createDataFrame([(k, v, 1) for k, v in rows], "key long, value string, shard_id long")
    got = {r.key: r.reason for r in ingest.parse_ngram_records(raw, check_arity=True).collect()}
    assert got == {0: "wrong_word_count", 1: "wrong_word_count", 2: "wrong_word_count", 3: None,
                   4: "count_not_integer", 5: None}


def test_strict_mode_raises(spark):
    raw = spark.createDataFrame([(0, "a b c\t1990\t-5", 1)], "key long, value string, shard_id long")
    with pytest.raises(Exception):
        ingest.parse_ngram_records(raw, mode="strict").collect()


def test_malformed_summary_counts_keys(spark):
    rows = [(0, "x", 1), (0, "x", 1), (1, None, 1), (2, "a b c\t1\t1", 2)]
    raw = spark.createDataFrame(rows, "key long, value string, shard_id long")
    got = sorted(tuple(r) for r in ingest.malformed_summary(raw).collect())
    assert got == [(1, "null_value", 1, 1), (1, "too_few_fields", 2, 1)]


@pytest.mark.parametrize("typed, ctx", [
    ("one two three", ("two", "three")),
    ("  one\ttwo  ", ("one", "two")),
    ("one", (None, None)),
    ("", (None, None)),
    (None, (None, None)),
    ("A\u00a0B c", ("A\u00a0B", "c")),
    ("x y\r\n", ("x", "y")),
])
def test_request_context(spark, typed, ctx):
    df = spark.createDataFrame([(typed,)], "typed string")
    w1, w2 = last_two_tokens(F.col("typed"))
    assert tuple(df.select(w1, w2).first()) == ctx


def test_small_files_are_spread_without_sorting_them(spark, tmp_path):
    from nextword.sources import tables

    rows = spark.range(40).selectExpr("id % 30 AS key", "'a b c\t2000\t1' AS value", "1L AS shard_id")
    rows.coalesce(1).write.parquet(str(tmp_path / "records"))
    spread = tables.read_raw_records(spark, str(tmp_path / "records"))
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in plan and "RoundRobin" not in plan
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, rows.collect()))
