"""Resuming the step-by-step build and refreshing it incrementally."""

from __future__ import annotations

import os

from nextword.operators import ingest
from nextword.plans import build, incremental, variants
from nextword.sources import folders, tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _lines(spark, tmp_path, rows):
    path = str(tmp_path / "raw")
    spark.createDataFrame(rows, "key long, value string, shard_id long").write.parquet(path)
    return path


RAW = [(0, "a b c\t2000\t3", 1), (1, "a b d\t2000\t1", 1), (2, "x b c\t2001\t4", 1), (3, "bad", 1),
       (0, "b c a\t2001\t2", 2), (1, "a b c\t2002\t5", 2)]


def test_resume_after_step_one_never_reads_raw(spark, tmp_path):
    raw = _lines(spark, tmp_path, RAW)
    root = str(tmp_path / "out")
    expected = _rows(build.build_knowledge_base(spark, raw, str(tmp_path / "ref")))
    build.run_build(spark, raw, root, stop_after=1)
    # The raw input is gone for the second run: resuming must not need it.
    resumed = build.build_knowledge_base(spark, str(tmp_path / "no-such-input"), root)
    assert _rows(resumed) == expected
    assert build.read_quarantine(spark, folders.latest_complete(spark, root + "/records")).count() == 1


def test_half_written_step_is_redone(spark, tmp_path):
    raw = _lines(spark, tmp_path, RAW)
    root = str(tmp_path / "out")
    expected = _rows(build.build_knowledge_base(spark, raw, str(tmp_path / "ref")))
    build.run_build(spark, raw, root, stop_after=2)
    # A step-three attempt that died mid-write: files but no _SUCCESS marker.
    broken = folders.new_attempt(root + "/step3_knowledge_base")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    assert folders.latest_complete(spark, root + "/step3_knowledge_base") is None
    assert _rows(build.build_knowledge_base(spark, raw, root)) == expected


def test_incremental_refresh_equals_full_build(spark, tmp_path):
    raw_rows = RAW + [(0, "q r s\t2000\t7", 3)]
    raw = spark.createDataFrame(raw_rows, "key long, value string, shard_id long")
    records = ingest.valid_records(raw)
    shards = spark.createDataFrame(
        [(1, "2026-04-01 00:00:00"), (2, "2026-06-01 00:00:00")], "shard_id long, landed_at string"
    ).selectExpr("shard_id", "to_timestamp(landed_at) AS landed_at")
    root = str(tmp_path / "refresh")
    first = incremental.refresh(spark, raw, shards, root, until="2026-05-01 00:00:00")
    only_first = variants.knowledge_base(records.filter("shard_id = 1"))
    assert _rows(incremental.knowledge_base(spark, first)) == _rows(only_first)
    second = incremental.refresh(spark, raw, shards, root)
    third = incremental.refresh(spark, raw, shards, root)
    assert third == second
    assert _rows(incremental.knowledge_base(spark, third)) == _rows(variants.knowledge_base(records))


def test_refresh_merges_shards_that_arrive_or_are_listed_late(spark, tmp_path):
    raw = spark.createDataFrame([*RAW, (0, "q r s\t2000\t7", 3), (0, "q r t\t2000\t2", 4)],
                                "key long, value string, shard_id long")

    def listed(*ids):
        days = {1: "2026-04-01", 2: "2026-04-02", 3: "2026-06-01", 4: "2026-03-01"}
        return spark.createDataFrame([(i, days[i]) for i in ids], "shard_id long, day string").selectExpr(
            "shard_id", "to_timestamp(day) AS landed_at")

    root, cutoff = str(tmp_path / "refresh"), "2026-07-01 00:00:00"
    # Shard 3 is listed before its records arrive; shard 4 is listed last though it landed first.
    incremental.refresh(spark, raw.filter("shard_id < 3"), listed(1, 2, 3), root, until=cutoff)
    incremental.refresh(spark, raw, listed(1, 2, 3), root, until=cutoff)
    last = incremental.refresh(spark, raw, listed(1, 2, 3, 4), root, until=cutoff)
    assert _rows(incremental.knowledge_base(spark, last)) == _rows(variants.knowledge_base(ingest.valid_records(raw)))


def test_build_without_valid_records_is_empty(spark, tmp_path):
    raw = _lines(spark, tmp_path, [(0, "no count", 1), (1, None, 1)])
    assert build.build_knowledge_base(spark, raw, str(tmp_path / "out")).count() == 0


def test_table_readers_take_declared_schema(spark, tmp_path):
    raw = _lines(spark, tmp_path, RAW)
    df = tables.read_raw_records(spark, raw)
    assert [f.name for f in df.schema.fields] == ["key", "value", "shard_id"]


def test_publish_refuses_broken_statistics(spark, tmp_path):
    import pytest

    from nextword.operators.profiles import InvariantViolation

    # Made-up statistics that break n3 <= c2.
    bad = spark.createDataFrame([("a", "b", "c", 5, 5, 9, 27, 5, 5)],
                                "w1 string, w2 string, w3 string, n1 long, n2 long, n3 long, c0 long, c1 long, c2 long")
    with pytest.raises(InvariantViolation):
        build.publish_knowledge_base(bad, str(tmp_path / "kb"))
    assert not (tmp_path / "kb").exists()


def test_models_per_corpus_are_independent(spark, tmp_path):
    from pyspark.sql import functions as F

    records = ingest.valid_records(spark.createDataFrame(RAW, "key long, value string, shard_id long"))
    shards = spark.createDataFrame([(1, "heb-all"), (2, "heb-fiction")], "shard_id long, corpus string")
    kb = variants.knowledge_base_by_corpus(records, shards)
    path = str(tmp_path / "kb")
    kb.write.partitionBy("corpus").parquet(path)
    assert sorted(p.name for p in (tmp_path / "kb").iterdir() if p.is_dir()) == [
        "corpus=heb-all", "corpus=heb-fiction"]
    for corpus, shard in (("heb-all", 1), ("heb-fiction", 2)):
        alone = variants.knowledge_base(records.filter(F.col("shard_id") == shard))
        mine = kb.filter(F.col("corpus") == corpus).drop("corpus")
        assert _rows(mine) == _rows(alone)


def test_refresh_merges_records_without_a_shard_once(spark, tmp_path):
    rows = [(0, "a b c\t2000\t3", 1), (0, "a b d\t2000\t1", None), (1, "a b d\t2001\t1", None)]
    raw = spark.createDataFrame(rows, "key long, value string, shard_id long")
    shards = spark.createDataFrame([], "shard_id long, landed_at timestamp")
    first = incremental.refresh(spark, raw, shards, str(tmp_path))
    assert _rows(incremental.knowledge_base(spark, first)) == _rows(variants.knowledge_base(ingest.valid_records(raw)))
    assert incremental.refresh(spark, raw, shards, str(tmp_path)) == first


def test_extending_by_files_in_any_order(spark, tmp_path):
    """Two files have equal records, which count twice."""
    old = spark.createDataFrame([(0, "a b c\t2000\t3", 1), (1, "x y z\t2000\t1", 1)], "key long, value string, shard_id long")
    lines = [["a b c\t1999\t2", "a b d\t1999\t4", "broken"], ["q b c\t1999\t5", None], ["q b c\t1999\t5", None]]
    for n, values in enumerate(lines):
        spark.sparkContext.parallelize(list(enumerate(values)), 1).filter(lambda r: r[1]).saveAsSequenceFile(str(tmp_path / f"f{n}"))
    files = spark.createDataFrame([(n, str(tmp_path / f"f{n}" / "part-00000")) for n in range(3)], "file_id long, path string")
    new = spark.createDataFrame([(n, v, 2) for values in lines for n, v in enumerate(values)], "key long, value string, shard_id long")
    want = _rows(variants.knowledge_base(ingest.valid_records(old.unionByName(new))))
    shards = spark.createDataFrame([], "shard_id long, landed_at timestamp")
    for name, order in (("one", [[2], [0, 2], [1, 0]]), ("all", [[0, 1, 2]])):
        root = str(tmp_path / name)
        incremental.refresh(spark, old, shards, root)
        for some in order:
            last = incremental.extend(spark, files.filter(files.file_id.isin(some)), root)
        assert _rows(incremental.knowledge_base(spark, last)) == want
        assert incremental.extend(spark, files, root) == last == incremental.refresh(spark, old, shards, root)
