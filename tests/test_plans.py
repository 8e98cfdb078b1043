"""The physical plans of the build stay on the JVM and stay partitioned."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from nextword import schemas
from nextword.jobs import inputs
from nextword.plans import variants


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    d = os.path.join(data_root, "sf0.001")
    if not os.path.exists(os.path.join(d, "ngram_lines.parquet")):
        pytest.skip("no sf0.001 tables")
    return d


def test_build_plan_has_no_udf_cartesian_or_global_window(spark, small):
    kb = inputs.knowledge_base(spark, small)
    plan = _plan(kb)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "Window" not in plan


def test_scan_reads_only_the_value_column(spark, small):
    plan = _plan(inputs.counts(spark, small))
    assert "ReadSchema: struct<value:string>" in plan


def test_top_k_uses_a_group_limit(spark, small):
    from nextword.operators import ranking

    plan = _plan(ranking.top_k_next_words(inputs.knowledge_base(spark, small), 5))
    assert "WindowGroupLimit" in plan


def test_statistics_reuse_one_trigram_shuffle(spark, small):
    stats = inputs.stats(spark, small)
    stats.collect()
    final = stats._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final
    # Every derived total reads the shared trigram shuffle instead of
    # scanning and parsing the raw lines again.
    main = final.split("== Initial Plan ==")[0]
    assert main.count("FileScan parquet") <= 1


def test_coverage_needs_no_statistics(spark, small):
    from nextword.jobs import service

    # One join, of the requests with the known contexts.
    plan = _plan(service.unseen_context_rate(spark, small)).split("== Initial Plan ==")[0]
    assert sum("Join" in line for line in plan.splitlines()) == 1


def test_asked_contexts_are_picked_before_totals_are_attached(spark, small):
    from nextword.jobs import service

    lines = service.predict_next_words(spark, small)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = {kind: [len(line) - len(line.lstrip(" :+-")) for line in lines if f"Join {kind}" in line] for kind in ("Inner", "LeftSemi")}
    assert len(depth["Inner"]) == 4
    assert min(depth["LeftSemi"]) > max(depth["Inner"])


def test_document_statistics_reuse_one_trigram_shuffle(spark, small):
    from nextword.jobs import reports

    kb = reports.knowledge_base_from_documents(spark, small)
    kb.collect()
    assert "ReusedExchange" in kb._jdf.queryExecution().executedPlan().toString()


def test_totals_of_records_counted_once_share_one_trigram_shuffle(spark):
    def stages(name: str, records) -> int:
        """How many stages a model of ``records`` runs."""
        spark.sparkContext.setJobGroup(name, name)
        variants.knowledge_base(records).write.format("noop").mode("overwrite").save()
        tracker = spark.sparkContext.statusTracker()
        found = {n for job in tracker.getJobIdsForGroup(name) for n in tracker.getJobInfo(job).stageIds}
        return sum(bool((stage := tracker.getStageInfo(n)) and stage.numCompletedTasks) for n in found)

    words = [F.concat(F.lit("w"), (F.col("id") % n).cast("string")).alias(w) for w, n in (("w1", 5), ("w2", 7), ("w3", 11))]
    records = spark.range(500).select(
        (F.col("id") % 3).alias("shard_id"), F.col("id").alias("key"), *words, F.lit(2000).alias("year"), F.col("id").alias("occurrences")
    )
    records = schemas.words_not_null(records.union(records))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert stages("counted once", variants.counted_once(records)) == stages("all records", records) + 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
