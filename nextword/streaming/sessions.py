"""Suggestions that adapt to what a user typed a moment ago.

Streaming state keeps, for each session, the words of its current burst of typing
and when each was typed first. A burst ends after half an hour without a request,
and a timer then removes its words. Each micro-batch hands on its requests and,
once per session, the words of the bursts they belong to; both are then joined
with the next words of the contexts asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions.parsing import last_two_tokens, tokens
from ..operators import ranking
from ..operators.requests import DEFAULT_K
from ..plans import versions
from ..session import ROCKSDB
from ..sources import folders, kb_store
from . import tables

GAP = 30 * 60 * 1_000_000  # microseconds
# Requests have a request_id, words of a burst have a word.
SEEN = (
    "session_id long, burst long, request_id long, at long, w1 string, w2 string, k int, own array<string>, word string, first_typed long"
)
Seen = Row(*[column.split()[0] for column in SEEN.split(", ")])
SUGGESTED = "request_id long, rank long, w3 string, prob double, recent boolean"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class BurstWords(StatefulProcessor):
    """Tells which burst of its session each request belongs to, and the words of these bursts so far.

    A session's state is one value: every access to state is a call from Python to Spark, so a call per word
    would take most of the time."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.burst = handle.getValueState("burst", "start long, last long, words array<string>, first_typed array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        session = key[0]
        saved = self.burst.get()
        start, last, words = (saved[0], saved[1], dict(zip(saved[2], saved[3], strict=True))) if saved else (None, None, {})
        timer = saved and self.expiry(last)
        for row in sorted(rows, key=lambda row: (row.at, row.request_id is None, row.request_id)):
            if start is None or row.at > last + GAP:
                yield from self.typed(session, start, words)
                start, last, words = row.at, row.at, {}
            last = max(row.at, last)
            for word in row.own:
                words.setdefault(word, row.at)
            yield Seen(session, start, row.request_id, row.at, row.w1, row.w2, row.k, row.own, None, None)
        yield from self.typed(session, start, words)

        self.burst.update((start, last, list(words), list(words.values())))
        if timer != self.expiry(last):
            if timer:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(self.expiry(last))

    def typed(self, session: int, burst: int | None, words: dict[str, int]) -> Iterator[Row]:
        for word, first in words.items():
            yield Seen(session, burst, None, None, None, None, None, None, word, first)

    def expiry(self, last: int) -> int:
        """The millisecond after which a burst is over."""
        return (last + GAP) // 1000 + 1

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.burst.clear()
        yield from ()

    def close(self) -> None:
        pass


def suggest(seen: DataFrame, kb: DataFrame) -> DataFrame:
    """The next words of each request in ``seen``, those typed in its burst before it first."""
    requests = seen.filter("request_id is not null and w1 is not null and k > 0").drop("word", "first_typed")
    words = seen.filter("word is not null").select("session_id", "burst", F.col("word").alias("w3"), "first_typed")
    largest = requests.agg(F.max("k")).first()[0] or 1
    usual = requests.join(ranking.predict_next_words(kb, requests, largest), ["w1", "w2"])
    # Contexts meet the words of a burst once, however often the burst asks for them.
    asked = requests.select("session_id", "burst", "w1", "w2").distinct()
    typed = kb.join(asked, ["w1", "w2"]).join(words, ["session_id", "burst", "w3"])
    recent = requests.join(typed, ["session_id", "burst", "w1", "w2"]).filter(
        (F.col("first_typed") < F.col("at")) | F.array_contains("own", F.col("w3"))
    )
    columns = ["request_id", "k", "w3", "prob"]
    both = usual.select(*columns, F.lit(False).alias("recent")).unionByName(recent.select(*columns, F.lit(True).alias("recent")))
    best = Window.partitionBy("request_id").orderBy(F.desc("recent"), *ranking.candidate_order())
    return (
        both.groupBy(*columns).agg(F.max("recent").alias("recent"))
        .withColumn("rank", F.row_number().over(best).cast("long")).filter("rank <= k")
        .select("request_id", "rank", "w3", "prob", "recent")
    )


def suggest_by_session(spark: SparkSession, requests: DataFrame, store: str, root: str) -> DataFrame:
    """Answers each request of the stream once with up to its k best words of the knowledge base in ``store``,
    those that the same user typed a moment ago first.

    Re-sent copies count once. The stream may be up to half an hour out of order
    between micro-batches. Answers are written under a version keyed by the batch
    id, and the checkpoint holds the words, so a restart repeats and forgets nothing.
    """
    w1, w2 = last_two_tokens(F.col("typed"))
    own = F.coalesce(F.array_distinct(tokens(F.col("typed"))), F.array().cast("array<string>"))
    contexts = requests.withWatermark("received_at", "30 minutes").dropDuplicates(["request_id"]).select(
        "session_id", "request_id", "received_at", F.unix_micros("received_at").alias("at"), w1.alias("w1"), w2.alias("w2"),
        F.coalesce("k", F.lit(DEFAULT_K)).alias("k"), own.alias("own"),
    )
    seen = contexts.groupBy("session_id").transformWithState(BurstWords(), SEEN, "Append", "EventTime")
    answers = f"{root}/answers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(version: str) -> None:
            known = folders.written(batch, f"{version}/seen")
            kb = kb_store.look_up(spark, store, known.select("w1", "w2"))
            suggest(known, kb).write.parquet(f"{version}/rows")

        tables._once(spark, answers, batch_id, work)

    provider = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the only one that keeps several kinds of state
    try:
        tables._run(seen, f"{root}/checkpoint", handle)
    finally:
        spark.conf.set(PROVIDER, provider)
    parts = [f"{answers}/{n}/rows" for n in folders.list_children(spark, answers)
             if folders.exists(spark, f"{answers}/{n}/{versions.MARKER}")]
    return spark.read.schema(SUGGESTED).parquet(*parts) if parts else spark.createDataFrame([], SUGGESTED)
