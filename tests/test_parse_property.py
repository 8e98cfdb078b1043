"""Spark's parsing of raw lines agrees with a plain-Python reading of the
same rules on random lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nextword.operators import ingest

WS = re.compile(r"[ \t\n\x0b\f\r]+")
INT = re.compile(r"[+-]?[0-9]+")


def python_parse(value):
    if value is None:
        return ("null_value", None)
    if not re.search(r"[^ \t\n\x0b\f\r]", value):
        return ("empty", None)
    fields = WS.split(re.sub(r"[ \t\n\x0b\f\r]+\Z", "", value))
    if len(fields) < 5:
        return ("too_few_fields", None)
    if not INT.fullmatch(fields[4]):
        return ("count_not_integer", None)
    count = int(fields[4])
    if not -(2**63) <= count < 2**63:
        return ("count_overflow", None)
    if count < 0:
        return ("negative_count", None)
    year = int(fields[3]) if INT.fullmatch(fields[3]) and -(2**31) <= int(fields[3]) < 2**31 else None
    return (None, (fields[0], fields[1], fields[2], year, count))


pieces = st.sampled_from([
    "a", "\u05e9\u05dc\u05d5\u05dd", "\u05d1\u05b0\u05bc", "1,000", "~", ",", "Ab", "\U0001f600",
    "\u00a0", "\u200f", " ", "  ", "\t", "\r", "\n", "\x0b", "\f",
    "0", "5", "+5", "-5", "5.0", "1999", "n/a", "9223372036854775807", "9223372036854775808",
    "-9223372036854775808", "99999999999",
])
lines = st.one_of(st.none(), st.lists(pieces, max_size=14).map("".join))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines, min_size=20, max_size=60))
def test_spark_parse_matches_python(spark, values):
    raw = spark.createDataFrame([(i, v, 1) for i, v in enumerate(values)], "key long, value string, shard_id long")
    got = {r.key: r for r in ingest.parse_ngram_records(raw).collect()}
    for i, v in enumerate(values):
        reason, fields = python_parse(v)
        row = got[i]
        assert row.reason == reason, repr(v)
        if fields:
            assert (row.w1, row.w2, row.w3, row.year, row.occurrences) == fields, repr(v)
