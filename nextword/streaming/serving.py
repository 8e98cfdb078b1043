"""Live answers and live quality figures for the prediction service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_hour_start
from ..operators import ranking
from ..operators.requests import asked_contexts, request_contexts, serve_prediction_requests
from ..plans import versions
from ..sources import folders, kb_store
from . import tables

RANKED = "w1 string, w2 string, w3 string, prob double, rank long"


ANSWERS = "request_id long, w1 string, w2 string, rank long, w3 string, prob double"


def serve_request_stream(spark: SparkSession, requests: DataFrame, store: str, root: str) -> DataFrame:
    """Answers each request of the stream once with up to its k best words,
    against the knowledge base that ``kb_store.write_store`` wrote to ``store``.

    Re-sent copies (same request_id) are dropped across batches however late
    they come, and requests are answered in whatever order their files arrive.
    The ids seen so far are streaming state, which ``build_session`` keeps on
    disk. Each micro-batch reads only the parts of the store that its contexts
    fall in, and is answered by the batch serving operator, with a group limit of the batch's largest k, so any k is answered
    exactly and no context is ranked whole. Answers are written under a
    version keyed by the batch id, so a replayed batch answers nothing twice.
    """
    deduped = requests.dropDuplicates(["request_id"])
    answers = f"{root}/answers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(version: str) -> None:
            # Read back, as every use of the batch itself would run the stream's query again.
            known = folders.written(batch, f"{version}/requests")
            kb = kb_store.look_up(spark, store, asked_contexts(known))
            serve_prediction_requests(kb, known).write.parquet(f"{version}/rows")

        tables._once(spark, answers, batch_id, work)

    tables._run(deduped, f"{root}/checkpoint", handle)
    parts = [f"{answers}/{n}/rows" for n in folders.list_children(spark, answers)
             if folders.exists(spark, f"{answers}/{n}/{versions.MARKER}")]
    if not parts:
        return spark.createDataFrame([], ANSWERS)
    return spark.read.schema(ANSWERS).parquet(*parts)


def request_windows(spark: SparkSession, requests: DataFrame, root: str, width: str = "10 minutes",
                    late: str = "1 hour") -> DataFrame:
    """Requests and (approximate) active sessions per window of client time;
    rows later than the ``late`` watermark are dropped, and finished windows
    leave the state store."""
    counts = (
        requests.filter(F.col("client_ts").isNotNull())
        .withWatermark("client_ts", late)
        .dropDuplicatesWithinWatermark(["request_id"])
        .groupBy(F.window("client_ts", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("session_id").alias("sessions"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests", "sessions")
    )
    version = tables.upserted_aggregate(spark, counts, root, ["window_start"])
    return tables.read_version_table(
        spark, version, "rows", "window_start timestamp, window_end timestamp, requests long, sessions long"
    )


def hit_rate_stream(spark: SparkSession, feedback: DataFrame, requests: DataFrame, kb: DataFrame,
                    root: str, k: int = 5) -> DataFrame:
    """Hourly events and hits at 1 and at k of feedback as it streams in,
    against fixed requests and a fixed knowledge base (written top-k)."""
    top_path = f"{root}/top"
    ranking.top_k_next_words(kb, k).write.parquet(top_path)
    top = spark.read.schema(RANKED).parquet(top_path).select("w1", "w2", F.col("w3").alias("next_word"), "rank")
    ctx_path = f"{root}/contexts"
    request_contexts(requests).filter(F.col("w1").isNotNull()).select("request_id", "w1", "w2").write.parquet(ctx_path)
    ctx = spark.read.schema("request_id long, w1 string, w2 string").parquet(ctx_path)
    hourly = (
        feedback.filter(F.col("next_word").isNotNull())
        .join(ctx, "request_id")
        .join(top, ["w1", "w2", "next_word"], "left")
        .groupBy(utc_hour_start(F.col("event_ts")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("rank") == 1, 1)).alias("hits_at_1"),
            F.count(F.when(F.col("rank") <= k, 1)).alias("hits_at_5"),
        )
    )
    version = tables.upserted_aggregate(spark, hourly, root, ["hour_start"])
    return tables.read_version_table(
        spark, version, "rows", "hour_start timestamp, events long, hits_at_1 long, hits_at_5 long"
    )
