"""The version diff against a plain-Python recomputation of both top-five
lists."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from nextword.operators import ingest
from nextword.plans import variants

LINES = [
    (1, 0, "a b c\t2000\t5"), (1, 1, "a b d\t2000\t3"), (1, 2, "x y z\t2000\t2"),
    (2, 0, "a b e\t2001\t9"), (2, 1, "p q r\t2001\t1"), (2, 2, "a b c\t2001\t1"),
    (3, 0, "x y w\t1999\t4"),
]
LANDED = [(1, "2026-04-01 00:00:00"), (2, "2026-06-01 00:00:00")]


def _python_top5(rows):
    n3 = defaultdict(int)
    for w1, w2, w3, c in rows:
        n3[(w1, w2, w3)] += c
    c2, c1, n2, n1 = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(int)
    for (w1, w2, w3), n in n3.items():
        c2[(w1, w2)] += n
        c1[w2] += n
        n2[(w2, w3)] += n
        n1[w3] += n
    c0 = 3 * sum(n3.values())
    scored = defaultdict(list)
    for (w1, w2, w3), n in n3.items():
        k3 = (math.log(n + 1) + 1) / (math.log(n + 1) + 2)
        m = n2[(w2, w3)]
        k2 = (math.log(m + 1) + 1) / (math.log(m + 1) + 2)
        p = k3 * n / c2[(w1, w2)] + (1 - k3) * k2 * m / c1[w2] + (1 - k3) * (1 - k2) * n1[w3] / c0
        scored[(w1, w2)].append((-p, w3.encode(), w3))
    return {ctx: [w for _, _, w in sorted(v)[:5]] for ctx, v in scored.items()}


def test_diff_matches_python(spark):
    raw = spark.createDataFrame([(k, v, s) for s, k, v in LINES], "key long, value string, shard_id long")
    records = ingest.valid_records(raw)
    shards = spark.createDataFrame(LANDED, "shard_id long, landed_at string").withColumn(
        "landed_at", F.to_timestamp("landed_at")
    )
    got = {(r.w1, r.w2): (list(r.old_top), list(r.new_top))
           for r in variants.knowledge_base_version_diff(records, shards).collect()}

    def parsed(shard_ids):
        out = []
        for s, _, v in LINES:
            if s in shard_ids:
                words, _, count = v.split("\t")
                out.append((*words.split(" "), int(count)))
        return out

    old, new = _python_top5(parsed({1})), _python_top5(parsed({1, 2, 3}))
    want = {}
    for ctx in set(old) | set(new):
        if old.get(ctx, []) != new.get(ctx, []):
            want[ctx] = (old.get(ctx, []), new.get(ctx, []))
    assert got == want
    assert ("p", "q") in got and got[("p", "q")][0] == []
