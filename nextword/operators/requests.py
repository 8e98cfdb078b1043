"""The lookup requests of the prediction service: contexts, answers,
coverage, sessions and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import last_two_tokens, tokens
from . import ranking

DEFAULT_K = 5
BURST_GAP = "30 minutes"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; re-sent copies are identical."""
    return requests.dropDuplicates(["request_id"])


def request_contexts(requests: DataFrame) -> DataFrame:
    """Distinct requests with their context (w1, w2): the last two tokens of
    ``typed``, compared exactly; NULL when there are fewer than two."""
    w1, w2 = last_two_tokens(F.col("typed"), F.col("_tokens"))
    columns = ["request_id", "session_id", "client_ts", "received_at", "k"]
    # The one-row ``inline`` keeps a later filter on the context from splitting every text again.
    return distinct_requests(requests).select(
        *columns[:-1], F.coalesce(F.col("k"), F.lit(DEFAULT_K)).alias("k"), tokens(F.col("typed")).alias("_tokens")
    ).select(*columns, F.inline(F.array(F.struct(w1.alias("w1"), w2.alias("w2")))))


def asked_contexts(requests: DataFrame) -> DataFrame:
    """Distinct contexts users asked about."""
    return request_contexts(requests).filter(F.col("w1").isNotNull()).select("w1", "w2").distinct()


def known_contexts(kb: DataFrame) -> DataFrame:
    """Contexts of a knowledge base, or of the trigram records it is built from, which has the same."""
    return kb.select("w1", "w2").distinct()


def serve_prediction_requests(kb: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request answered with up to its k best next words.

    The knowledge base is narrowed to asked contexts and ranked with a group
    limit of the largest k asked (one scalar read from the requests), then
    joined back to requests; a context asked by a third of all requests is a
    skewed join that adaptive execution splits.
    """
    reqs = request_contexts(requests).filter(F.col("w1").isNotNull())
    # One number read from the k column alone (no de-duplication needed).
    largest = requests.agg(F.max(F.coalesce(F.col("k"), F.lit(DEFAULT_K)))).first()[0] or 0
    if largest <= 0:
        top = ranking.top_k_next_words(kb.limit(0), 1)
    else:
        top = ranking.predict_next_words(kb, reqs.select("w1", "w2"), int(largest))
    return reqs.join(top, ["w1", "w2"]).filter(F.col("rank") <= F.col("k")).select(
        "request_id", "w1", "w2", "rank", "w3", "prob"
    )


def unseen_context_rate(kb: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests, those without a context, those whose context the knowledge
    base lacks, those it serves, and the unseen share of requests with one."""
    reqs = request_contexts(requests)
    known = known_contexts(kb).withColumn("known", F.lit(True))
    flagged = reqs.join(known, ["w1", "w2"], "left")
    out = flagged.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("w1").isNull(), 1)).alias("no_context"),
        F.count(F.when(F.col("w1").isNotNull() & F.col("known").isNull(), 1)).alias("unseen"),
        F.count(F.when(F.col("known"), 1)).alias("served"),
    )
    return out.withColumn(
        "unseen_rate", F.try_divide(F.col("unseen"), F.col("requests") - F.col("no_context")).cast("double")
    )


def frequent_request_contexts(kb: DataFrame, requests: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` contexts by number of requests, with whether the knowledge
    base knows them; ties by w1 then w2."""
    order = [F.col("requests").desc(), F.col("w1").asc(), F.col("w2").asc()]
    best = (
        request_contexts(requests)
        .filter(F.col("w1").isNotNull())
        .groupBy("w1", "w2")
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(*order)
        .limit(top)
    )
    # At most ``top`` rows: a broadcast with a proven size bound.
    known = kb.join(F.broadcast(best.select("w1", "w2")), ["w1", "w2"], "left_semi").select("w1", "w2").distinct()
    return (
        best.join(known.withColumn("known", F.lit(True)), ["w1", "w2"], "left")
        .select(
            "w1", "w2", "requests", F.coalesce(F.col("known"), F.lit(False)).alias("known"),
            F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        )
    )


def late_request_report(requests: DataFrame, late_after_us: int = 3_600_000_000) -> DataFrame:
    """Requests that arrived more than an hour after their client time, or
    before it, with the lag in microseconds."""
    lag = F.unix_micros("received_at") - F.unix_micros("client_ts")
    return (
        distinct_requests(requests)
        .filter(F.col("client_ts").isNotNull())
        .select("request_id", "session_id", "client_ts", "received_at", lag.alias("lag_us"))
        .filter((F.col("lag_us") > late_after_us) | (F.col("lag_us") < 0))
    )


def request_volume_by_window(requests: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Requests and distinct sessions per tumbling window of client time."""
    return (
        distinct_requests(requests)
        .filter(F.col("client_ts").isNotNull())
        .groupBy(F.window("client_ts", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("session_id").alias("sessions"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests", "sessions")
    )


def typing_sessions(requests: DataFrame, gap: str = BURST_GAP, bucket: str = "hour") -> DataFrame:
    """Bursts of each session: a new burst starts after more than ``gap`` idle.

    Sessionising a whole session in one window would put a scripted session
    with a third of all requests into one task. Instead bursts are first cut
    within (session, hour) buckets, spreading a heavy session over its hours,
    and the much smaller list of burst pieces is then stitched per session
    wherever a piece starts within ``gap`` of the previous one's end.
    """
    gap_us = F.expr(f"INTERVAL {gap}")
    reqs = distinct_requests(requests).select(
        "session_id", "received_at", F.date_trunc(bucket, "received_at").alias("b")
    )
    w = Window.partitionBy("session_id", "b").orderBy("received_at")
    starts = F.when(
        F.lag("received_at").over(w).isNull() | (F.col("received_at") > F.lag("received_at").over(w) + gap_us), 1
    ).otherwise(0)
    pieces = (
        reqs.withColumn("new", starts)
        .withColumn("piece", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("session_id", "b", "piece")
        .agg(F.min("received_at").alias("s"), F.max("received_at").alias("e"), F.count(F.lit(1)).alias("n"))
    )
    ws = Window.partitionBy("session_id").orderBy("s", "e")
    prev_end = F.max("e").over(ws.rowsBetween(Window.unboundedPreceding, -1))
    stitched = pieces.withColumn(
        "new", F.when(prev_end.isNull() | (F.col("s") > prev_end + gap_us), 1).otherwise(0)
    ).withColumn("burst", F.sum("new").over(ws.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy("session_id", "burst").agg(
        F.min("s").alias("burst_start"), F.max("e").alias("burst_end"), F.sum("n").alias("requests")
    ).drop("burst")
