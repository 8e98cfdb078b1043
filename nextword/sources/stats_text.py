"""Statistics tables as text lines, for interchange and for resuming a build.

Two layouts:

* ``tsv``: ``w1 w2 w3 n1 n2 n3 c0 c1 c2`` separated by tabs. Tokens never hold
  ASCII whitespace, so this is lossless for every token.
* ``compat``: ``w1,w2,w3<TAB>n1,n2,n3,c0,c1,c2``, the comma-joined layout
  some consumers expect. A token holding a comma cannot survive it; such lines
  read back as malformed.

Counts not yet computed are written as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.parsing import parse_long

WORDS = schemas.WORDS
COUNTS = schemas.STAT_COLUMNS


def _s(c: str) -> Column:
    return F.col(c).cast("string")


def stats_lines(stats: DataFrame, layout: str = "tsv") -> DataFrame:
    if layout == "tsv":
        return stats.select(F.concat_ws("\t", *[F.col(w) for w in WORDS], *[_s(c) for c in COUNTS]).alias("value"))
    if layout == "compat":
        return stats.select(
            F.concat(
                F.concat_ws(",", *[F.col(w) for w in WORDS]), F.lit("\t"), F.concat_ws(",", *[_s(c) for c in COUNTS])
            ).alias("value")
        )
    raise ValueError(f"unknown layout {layout!r}")


def write_stats_text(stats: DataFrame, path: str, layout: str = "tsv", compression: str | None = None) -> None:
    """Writes one line per row (plain, or compressed with e.g. ``gzip``)."""
    w = stats_lines(stats, layout).write.mode("errorifexists")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def parse_stats_lines(lines: DataFrame, layout: str = "tsv") -> DataFrame:
    """Every line with its nine typed columns and ``error`` (NULL when well
    formed). A line is well formed when it has exactly the layout's fields and
    six 64-bit integer counts."""
    v = F.col("value")
    if layout == "tsv":
        f = F.split(v, "\t", -1)
        words = [F.get(f, i) for i in range(3)]
        nums = [F.get(f, 3 + i) for i in range(6)]
        shape_ok = F.size(f) == 9
    elif layout == "compat":
        halves = F.split(v, "\t", -1)
        wf = F.split(F.get(halves, 0), ",", -1)
        nf = F.split(F.get(halves, 1), ",", -1)
        words = [F.get(wf, i) for i in range(3)]
        nums = [F.get(nf, i) for i in range(6)]
        shape_ok = (F.size(halves) == 2) & (F.size(wf) == 3) & (F.size(nf) == 6)
    else:
        raise ValueError(f"unknown layout {layout!r}")
    parsed = [parse_long(n) for n in nums]
    nums_ok = F.lit(True)
    for p in parsed:
        nums_ok = nums_ok & p.isNotNull()
    error = F.when(~shape_ok, F.lit("wrong_field_count")).when(~nums_ok, F.lit("count_not_integer"))
    return lines.select(
        v.alias("line"),
        *[w.alias(n) for w, n in zip(words, WORDS)],
        *[p.alias(n) for p, n in zip(parsed, COUNTS)],
        error.alias("error"),
    )


def read_stats_text(spark: SparkSession, path: str, layout: str = "tsv",
                    mode: str = "permissive") -> tuple[DataFrame, DataFrame]:
    """(rows, malformed): well-formed lines as ``STATS`` rows, and the other
    lines with their text and the reason. Compressed files are read by their
    extension. ``mode="strict"`` makes the first malformed line fail the job
    that reads the rows."""
    parsed = parse_stats_lines(spark.read.text(path, lineSep="\n"), layout)
    if mode == "strict":
        parsed = parsed.withColumn(
            "error",
            F.coalesce(
                F.when(F.col("error").isNotNull(), F.raise_error(F.concat(F.lit("malformed line: "), F.col("line"))))
                .cast("string"),
                F.col("error"),
            ),
        )
    elif mode != "permissive":
        raise ValueError(f"unknown mode {mode!r}")
    good = schemas.words_not_null(parsed.filter(F.col("error").isNull()).select(*WORDS, *COUNTS))
    bad = parsed.filter(F.col("error").isNotNull()).select("line", "error")
    return good, bad
