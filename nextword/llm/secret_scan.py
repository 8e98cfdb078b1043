"""Finds secrets in texts with regular expressions, helped by an inverted index of trigrams.

From each rule's regular expression follows a Boolean query of trigrams that
any match must contain. Intersecting the postings of these trigrams leaves the
documents worth searching; only they are searched for the rule. A rule without
mandatory trigrams searches every document.

Null texts count as empty. Spans are in code points, end exclusive. Repeated
rows are searched each on its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Leftmost, non-overlapping matches of ``pattern`` that also match ``keep`` as a whole."""

    kind: str
    pattern: str
    keep: str | None = None


RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""[^:=]*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)

# Character classes and sets of strings up to these sizes are spelled out when trigrams are derived.
SPELLED_CLASS, SPELLED_STRINGS = 8, 64

# A query in conjunctive form: each clause is a set of alternatives, each of them trigrams that must all occur.
Query = tuple[frozenset[frozenset[str]], ...]


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` contains; () if none are certain."""
    clauses: list[frozenset[frozenset[str]]] = []
    close_run(literal_runs(parser.parse(pattern), {""}, clauses), clauses)
    return tuple(dict.fromkeys(clauses))


def close_run(run: set[str], clauses: list) -> None:
    """Ends a run of known text: one of its strings must occur, so all trigrams of that string."""
    needs = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
    if all(needs):
        clauses.append(frozenset(n for n in needs if not any(other < n for other in needs)))


def literal_runs(items, run: set[str], clauses: list) -> set[str]:
    """Extends ``run``, the strings that may stand just before ``items``, over them; what ends a run
    adds its clause. Returns the strings that may stand at the end."""
    for kind, value in items:
        choices = None
        if kind is kinds.LITERAL:
            choices = {chr(value).lower()}
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value) and len(value) <= SPELLED_CLASS:
            choices = {chr(v).lower() for _, v in value}
        elif kind is kinds.SUBPATTERN:
            run = literal_runs(value[-1], run, clauses)
            continue
        elif kind is kinds.BRANCH:
            choices = spelled_out(value[1])
        elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
            choices = spelled_out([value[2]])
            choices = choices and choices | {""}
        elif kind is kinds.MAX_REPEAT and value[0] == value[1] and value[0] <= SPELLED_CLASS:
            run = literal_runs(list(value[2]) * value[0], run, clauses)
            continue
        if choices and len(run) * len(choices) <= SPELLED_STRINGS:
            run = {a + b for a, b in product(run, choices)}
        else:
            close_run(run, clauses)
            run = {""}
    return run


def spelled_out(branches) -> set[str] | None:
    """All strings the branches can match, if they are few and known."""
    strings: set[str] = set()
    for items in branches:
        inner: list = []
        ends = literal_runs(items, {"\0"}, inner)
        if inner or not all(s.startswith("\0") for s in ends):
            return None
        strings |= {s[1:] for s in ends}
    return strings


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings: one row ``(trigram, doc_id)`` for each of ``trigrams`` (by number) and document holding it.

    Letters count in lower case. Only trigrams that some rule asks for are
    indexed; the others could not narrow a search.
    """
    lowered = texts.select("doc_id", F.lower("text").alias("lowered"))
    found = F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(n)) for n, t in enumerate(trigrams)])
    return lowered.select(F.explode(F.array_compact(found)).alias("trigram"), "doc_id")


def intersect_postings(index: DataFrame, queries: dict[str, Query], trigrams: list[str]) -> DataFrame:
    """The documents that satisfy a query, with a Boolean column for each query."""
    number = {t: n for n, t in enumerate(trigrams)}

    def holds(needs: frozenset[str]) -> Column:
        return reduce(Column.__and__, [F.col(f"has_{number[t]}") for t in sorted(needs)])

    def satisfied(query: Query) -> Column:
        clauses = [reduce(Column.__or__, [holds(n) for n in sorted(clause, key=sorted)]) for clause in query]
        return reduce(Column.__and__, clauses)

    held = index.groupBy("doc_id").agg(
        *[F.bool_or(F.col("trigram") == n).alias(f"has_{n}") for n in range(len(trigrams))]
    )
    return held.select(F.col("doc_id").alias("candidate_id"), *[satisfied(q).alias(f"maybe_{k}") for k, q in queries.items()])


def spans(text: str, rule: Rule, order: int) -> Column:
    """The rule's spans in column ``text``, from the lengths of its matches and of the text between them."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    pairs = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("gap"))
    span = "struct<start:int,rank:int,end:int,kind:string>"
    walked = F.aggregate(
        pairs,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans")),
        lambda done, pair: F.struct(
            (done["at"] + F.length(pair["gap"]) + F.length(pair["found"])).alias("at"),
            F.when(
                F.regexp_like(pair["found"], F.lit(f"^(?:{rule.keep})$")) if rule.keep else F.lit(True),
                F.concat(done["spans"], F.array(F.struct(
                    (done["at"] + F.length(pair["gap"])).alias("start"), F.lit(order).alias("rank"),
                    (done["at"] + F.length(pair["gap"]) + F.length(pair["found"])).alias("end"),
                    F.lit(rule.kind).alias("kind"),
                ).cast(span))),
            ).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), walked).otherwise(F.array().cast(f"array<{span}>"))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``documents``: ``doc_id`` and ``spans``, an array of structs with start, rank
    (the rule's place in ``rules``), end and kind, sorted in this order. Other columns are dropped."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    searched = texts
    if queries:
        trigrams = sorted({t for q in queries.values() for clause in q for needs in clause for t in needs})
        candidates = intersect_postings(trigram_index(texts, trigrams), queries, trigrams)
        searched = texts.join(candidates, texts["doc_id"].eqNullSafe(candidates["candidate_id"]), "left")
    found = [
        F.when(F.col(f"maybe_{rule.kind}"), spans("text", rule, n)) if rule.kind in queries else spans("text", rule, n)
        for n, rule in enumerate(rules)
    ]
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return searched.select("doc_id", F.sort_array(F.concat(*[F.coalesce(f, none) for f in found])).alias("spans"))


def secret_report(documents: DataFrame, base: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """Per document, the number of spans of each ``base`` kind, a digest of these spans, and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in base]
    return find_secrets(documents).select(
        "doc_id", *counts,
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
