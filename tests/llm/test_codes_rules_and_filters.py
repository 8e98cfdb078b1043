"""Vector codes, URL rules and filter audits against plain-Python versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from nextword.llm import filter_audit, metric_trees, url_rules, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"  # the last clashes with an inner name


def test_trees_assign_like_a_full_comparison():
    random = np.random.default_rng(1)
    clumps = random.integers(-400, 400, (6, 3))[random.integers(0, 6, 3000)] + random.integers(-9, 9, (3000, 3))
    copies = np.repeat([[5, 5, 5]], 700, axis=0)
    for points in (clumps, random.integers(-3, 4, (900, 3)), np.concatenate([copies, clumps]), copies, clumps[:1]):
        tree = metric_trees.Tree(points)
        assert sorted(tree.order) == list(range(len(points))) and (tree.sums[tree.root] == points.sum(0)).all()
        for ball in range(len(tree.radius)):
            inside = points[tree.order[tree.first[ball]:tree.last[ball]]]
            assert (tree.sums[ball] == inside.sum(0)).all()
            assert np.linalg.norm(inside - tree.centre[ball], axis=1).max() <= tree.radius[ball] + 1e-6
        entries = np.concatenate([points[:20], points[:5], points[:20] + 1])  # ties among them
        nearest, sums, members = metric_trees.assign(tree, entries)
        want = ((points[:, None] - entries[None]) ** 2).sum(2).argmin(1)
        assert (nearest == want).all()
        assert (members == np.bincount(want, minlength=len(entries))).all()
        assert all((sums[e] == points[want == e].sum(0)).all() for e in range(len(entries)))


def plain_codes(rows, parts=16, entries=64):
    kept = sorted((i, [int(np.floor(256 * float(x))) for x in v], label) for i, v, label, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    points = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((points[:, p, None] - books[p][None]) ** 2).sum(2).argmin(1) for p in range(parts)], axis=1)

    for _ in range(2):
        code = nearest()
        for p in range(parts):
            for e in set(code[:, p]):
                books[p, e] = points[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    code = nearest()
    error = [int(sum(((points[n, p] - books[p, code[n, p]]) ** 2).sum() for p in range(parts))) for n in range(len(kept))]
    labels = Counter()
    for (*_, label), e in zip(kept, error, strict=True):
        labels[label] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((i, bytes(c.astype(np.uint8)).hex(), e, labels[label], digest) for (i, _, label), c, e in zip(kept, code, error, strict=True))


@pytest.mark.parametrize("count", [9, 700])
def test_codes_equal_plain_ones(spark, count):
    random = np.random.default_rng(count)
    rows = [(n * 7 % count, [float(np.float32(x)) for x in random.normal(size=32)], [0, 1, None][n % 3], "x") for n in range(count)]
    odd = [None, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32]
    rows += [(count + n, v, 0, "x") for n, v in enumerate(odd)] + rows[:3] + [(2000 + n, rows[1][1], 5, "x") for n in range(40)]
    got = vector_codes.code_report(spark.createDataFrame(rows, VECTORS).repartition(3))
    assert sorted(map(tuple, got.collect())) == plain_codes(rows)


RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("WWW.example.com", "/en/", "allow"), ("net", "/es/", "block"),
    ("net", "/es/a/", "allow"), ("b.net", "", "block"), ("b.net", "/es/", "allow"), ("b.net", "/es/", "block"), (None, "/", "block"),
    ("org", "/x", "block"), ("org", "/x/y", "allow"), ("org", "/x/z", "allow"),
]
HOSTS = ["com", "a.com", "example.com", "Sub.Example.com", "www.example.com", "badexample.com", "net", "b.net", "a.b.net", "bb.net", "org", "a.org", "", "x..com", "com."]
PATHS = ["", "/", "/en/", "/en", "/en/1?q=/es/", "/es/a/b#x", "/es/a", "/es/", "/x", "/x/y/1", "/x/yy", "/x/zz", "?/en/", "/EN/"]
ODD_URLS = [None, "", "no scheme/en/", "://", "http://com/a://example.com/en/", "http://example.com/en/\n2", "http://שלום.com/😀"]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.index(c) for c in "?#" if c in rest], default=len(rest))
    rest = rest[:cut]
    host, path = (rest[:rest.index("/")], rest[rest.index("/"):]) if "/" in rest else (rest, "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [
        (len(h) + len(p), len(h), h.lower() + p, v) for h, p, v in RULES
        if h is not None and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    *_, rule, verdict = max(fits, default=(None, "allow"))
    return host, path, rule, verdict


def test_url_rules_equal_plain_ones(spark, monkeypatch):
    urls = [f"https://{host}{path}" for host in HOSTS for path in PATHS] + ODD_URLS
    rows = [(n, url, "x", n) for n, url in enumerate(urls)] + [(0, urls[0], "x", 0)] + [(9000 + n, "http://a.com/hot", "x", 0) for n in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string, slice int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted(url_rules.judge_urls(pages, rules).collect())
    want = sorted([(n, *plain_verdict(url)) for n, url, *_ in rows], key=lambda r: r[0])
    assert [tuple(r) for r in got] == want
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_filter_audit_equals_applying_every_order(spark):
    def words(n, count, distinct):
        return " ".join(f"w{n}x{i % distinct}" for i in range(count))

    texts = [None, "", words(1, 300, 300), words(2, 300, 100), words(3, 100, 100) + " $", "A" * 50 + words(4, 250, 250), words(5, 220, 5) + "|", "AB cd"]
    texts = [texts[n % 8] if n % 3 else words(n, 150 + n, 60 + n) + "A" * (n % 9) for n in range(80)]
    rows = [(n, text, ["en", "de", None][n % 3], "x") for n, text in enumerate(texts)]
    labels = [(n, n % 2, int(n % 5 == 0)) for n in range(0, 90, 2)] + [(4, 1, None), (6, None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    got = filter_audit.audit_filters(*filter_audit.failing_ids(documents), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))

    fails, seen = {}, set()
    for n, text, *_ in rows:
        text = text or ""
        split, failed = text.split(), set()
        failed |= {"A"} if len(split) < 200 else set()
        failed |= {"B"} if 100 * len(set(split)) < 50 * len(split) else set()
        failed |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text) else set()
        failed |= {"D"} if set(text) & set("#$%&*|") else set()
        failed |= {"E"} if text in seen else set()
        seen.add(text)
        fails[n] = failed
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, t in labels if t == 1}
    want, shapley = [], Counter()
    for part in ("en", "de", ""):
        for order in permutations("ABCDE"):
            left = {n for n, _, lang, _ in rows if (lang or "") == part}
            everyone = set(left)
            for step, name in enumerate(order, 1):
                gone = {n for n in left if name in fails[n]}
                redundant = {n for n in everyone - left if name in fails[n]}
                left = left - gone
                shapley[part, name] += len(gone)
                unique = sum(fails[n] == {name} for n in everyone)
                want.append((part, "".join(order), step, len(left), len(gone), len(redundant), unique, len(gone & good), len(gone & toxic)))
    want = sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in want)
    assert sorted(map(tuple, got.collect())) == want
