"""SequenceFile shards, plain and compressed, read back exactly."""

from __future__ import annotations

from nextword.sources.sequencefile import scan_sequencefile, scan_shards


def test_scan_plain_and_compressed(spark, tmp_path):
    sc = spark.sparkContext
    a = [(0, "a b c\t2000\t3\t1\t1"), (1, " lead\t1\t1"), (2, "x y z\t1\t1\r")]
    b = [(0, "q r s\t1999\t2\t2\t2"), (0, "q r s\t1999\t2\t2\t2")]
    sc.parallelize(a, 1).saveAsSequenceFile(str(tmp_path / "s1" / "records"))
    sc.parallelize(b, 1).saveAsSequenceFile(str(tmp_path / "s2" / "records"), "org.apache.hadoop.io.compress.GzipCodec")
    sc.parallelize([(3, None)], 1).saveAsSequenceFile(str(tmp_path / "s1" / "nulls"))
    manifest = spark.createDataFrame(
        [(1, str(tmp_path / "s1" / "*" / "part-*")), (2, str(tmp_path / "s2" / "*" / "part-*"))],
        "shard_id long, path string",
    )
    got = sorted(tuple(r) for r in scan_shards(spark, manifest).collect())
    want = sorted([(1, k, v) for k, v in a] + [(1, 3, None)] + [(2, k, v) for k, v in b])
    assert got == want
    assert scan_sequencefile(spark, str(tmp_path / "s2" / "records")).count() == 2


def test_hebrew_tokens_survive_every_layout(spark, tmp_path):
    from nextword.operators import counts as C
    from nextword.operators import ingest, scoring, statistics
    from nextword.sources import kb_text, stats_text

    sc = spark.sparkContext
    # Made-up records of Hebrew letters with points, a right-to-left mark
    # and a no-break space inside a token.
    words = ["\u05d0", "\u05d1\u05b0\u05bc", "\u05d2\u200f", "\u05d3\u00a0\u05d4", "\u05d5"]
    lines = [(0, f"{words[0]} {words[1]} {words[2]}\t1999\t3\t1\t1"),
             (1, f"{words[3]} {words[1]} {words[4]}\t2000\t2\t1\t1")]
    sc.parallelize(lines, 1).saveAsSequenceFile(str(tmp_path / "seq"), "org.apache.hadoop.io.compress.DefaultCodec")
    raw = scan_sequencefile(spark, str(tmp_path / "seq")).selectExpr("key", "value", "1L AS shard_id")
    stats = statistics.trigram_statistics(C.trigram_counts(ingest.ngrams(raw)))
    stats_text.write_stats_text(stats, str(tmp_path / "stats"), "tsv")
    back, bad = stats_text.read_stats_text(spark, str(tmp_path / "stats"), "tsv")
    assert bad.count() == 0
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stats.collect()))
    kb = scoring.score_trigrams(back)
    kb_text.write_knowledge_base(kb, str(tmp_path / "kb"), "tsv", num_files=2)
    again = kb_text.read_knowledge_base_text(spark, str(tmp_path / "kb"), "tsv")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, kb.collect()))
    assert {r.w1 for r in again.collect()} == {words[0], words[3]}


def test_build_from_sequencefiles_to_text(spark, tmp_path):
    """Plain and compressed files build what the same records build as Parquet; the text is in the comma-joined layout."""
    from nextword.plans import build
    from nextword.sources import kb_text

    # Made-up records, one of them malformed.
    lines = [(n, f"a{n % 3} b{n % 2} c{n}\t1999\t{n}\t1\t1") for n in range(12)] + [(12, "short")]
    sc = spark.sparkContext
    sc.parallelize(lines[:6], 1).saveAsSequenceFile(str(tmp_path / "plain"))
    sc.parallelize(lines[6:], 1).saveAsSequenceFile(str(tmp_path / "packed"), "org.apache.hadoop.io.compress.DefaultCodec")
    spark.createDataFrame([(*line, 1) for line in lines], "key long, value string, shard_id long").write.parquet(str(tmp_path / "rows"))
    layout = build.run_build(spark, str(tmp_path / "p*" / "part-*"), str(tmp_path / "one"), source="sequencefile")
    found = sorted(map(tuple, build.knowledge_base(spark, layout).collect()))
    assert found == sorted(map(tuple, build.build_knowledge_base(spark, str(tmp_path / "rows"), str(tmp_path / "two")).collect()))
    text = build.export_text(spark, layout)
    assert sorted(map(tuple, kb_text.read_knowledge_base_text(spark, text, "compat").collect())) == found


def test_build_resumes_from_adopted_step_folders(spark, tmp_path):
    """The totals of step one stay as stored; the others come from the lines that can be read."""
    from nextword.plans import build

    # Made-up statistics; the second line has a word with a comma.
    (tmp_path / "first").mkdir()
    (tmp_path / "first" / "part-0").write_text("a,b,c\t0,0,4,0,9,9\na,b,1,000\t0,0,5,0,9,9\n~,x,c\t0,0,2,0,2,2\n")
    build.adopt_step_text(spark, str(tmp_path / "first"), str(tmp_path / "one"), step=1)
    layout = build.run_build(spark, "", str(tmp_path / "one"))
    stats = sorted(map(tuple, build.step_table(spark, layout.step2).collect()))
    assert stats == [("a", "b", "c", 6, 4, 4, 18, 9, 9), ("~", "x", "c", 6, 2, 2, 18, 2, 2)]
    assert [r.line for r in spark.read.parquet(layout.malformed).collect()] == ["a,b,1,000\t0,0,5,0,9,9"]
    assert build.knowledge_base(spark, layout).count() == 2

    (tmp_path / "second").mkdir()
    (tmp_path / "second" / "part-0").write_text("a,b,c\t6,4,4,33,9,9\n")
    build.adopt_step_text(spark, str(tmp_path / "second"), str(tmp_path / "two"), step=2)
    layout = build.run_build(spark, "", str(tmp_path / "two"), audit=False)
    assert build.step_table(spark, layout.step2).first().c0 == 33
    assert build.knowledge_base(spark, layout).count() == 1
