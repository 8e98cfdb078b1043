"""Attaching the context, suffix and corpus totals to every trigram.

Two plans compute the same table:

* ``strategy="join"`` (default) aggregates each total separately (cheap, with
  map-side combining) and joins it back. The joins on one word (c1, n1) meet a
  vocabulary-sized table that adaptive execution broadcasts when it turns out
  small; otherwise they are sort-merge joins whose skewed partitions (a word in
  a third of all trigrams) adaptive execution splits. The pair joins run last
  on (w1, w2), so the result is already partitioned by context for ranking and
  sorted writing.
* ``strategy="window"`` sums over windows partitioned by w2 and by w3. It
  needs fewer exchanges, but a window cannot be split, so one frequent middle
  word lands in a single task. Use it only when no word dominates.
* ``strategy="pairs"`` joins the per-word totals (the skew-prone keys) and
  sums the pair totals over windows on (w2, w3) and (w1, w2). It saves the
  pair aggregates and their joins, and is safe as long as no single word pair
  holds a large share of the trigrams.

The corpus total c0 is a scalar subquery, computed once and shipped to every
task as a constant: no cross join and no single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import counts as C


def _c0(counts: DataFrame, frame: DataFrame, by: Sequence[str]) -> DataFrame:
    total = C.total_words(counts, by)
    if by:
        return frame.join(total, list(by))
    return frame.withColumn("c0", total.scalar())


def attach_context_counts(counts: DataFrame, by: Sequence[str] = (), strategy: str = "join") -> DataFrame:
    """Each trigram total with c1 (its middle word) and c2 (its context)."""
    by = list(by)
    if strategy == "window":
        return counts.withColumn("c1", F.sum("n3").over(Window.partitionBy(*by, "w2"))).withColumn(
            "c2", F.sum("n3").over(Window.partitionBy(*by, "w2", "w1"))
        )
    return counts.join(C.middle_word_counts(counts, by), by + ["w2"]).join(
        C.context_counts(counts, by), by + ["w1", "w2"]
    )


def attach_suffix_counts(counts: DataFrame, by: Sequence[str] = (), strategy: str = "join") -> DataFrame:
    """Each row with n2 (its trailing pair) and n1 (its last word) added."""
    by = list(by)
    if strategy == "window":
        return counts.withColumn("n2", F.sum("n3").over(Window.partitionBy(*by, "w2", "w3"))).withColumn(
            "n1", F.sum("n3").over(Window.partitionBy(*by, "w3"))
        )
    base = counts.select(*by, "w1", "w2", "w3", "n3")
    return counts.join(C.last_word_counts(base, by), by + ["w3"]).join(C.suffix_counts(base, by), by + ["w2", "w3"])


def attach_total_words(frame: DataFrame, counts: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Each row with c0, the corpus word total (of ``counts``, default ``frame``)."""
    return _c0(frame if counts is None else counts, frame, list(by))


def trigram_statistics(
    counts: DataFrame, by: Sequence[str] = (), strategy: str = "join", contexts: DataFrame | None = None
) -> DataFrame:
    """Every distinct trigram with n1, n2, n3, c0, c1, c2.

    With ``contexts``, a table of (w1, w2), only their trigrams are returned.
    The totals still come from all counts, but the ``join`` plan attaches them
    to the wanted trigrams alone.
    """
    by = list(by)
    wanted = counts
    if contexts is not None:
        if strategy != "join":
            raise ValueError("contexts need the join strategy: windows sum over all trigrams")
        wanted = counts.join(contexts.select("w1", "w2").distinct(), ["w1", "w2"], "left_semi")
    if strategy == "window":
        frame = attach_suffix_counts(attach_context_counts(counts, by, "window"), by, "window")
    elif strategy == "pairs":
        frame = (
            counts.join(C.middle_word_counts(counts, by), by + ["w2"])
            .join(C.last_word_counts(counts, by), by + ["w3"])
            .withColumn("n2", F.sum("n3").over(Window.partitionBy(*by, "w2", "w3")))
            .withColumn("c2", F.sum("n3").over(Window.partitionBy(*by, "w1", "w2")))
        )
    elif strategy == "join":
        # Word-level totals first (broadcast when small), then the pair
        # totals, ending partitioned by context (w1, w2).
        frame = (
            wanted.join(C.middle_word_counts(counts, by), by + ["w2"])
            .join(C.last_word_counts(counts, by), by + ["w3"])
            .join(C.suffix_counts(counts, by), by + ["w2", "w3"])
            .join(C.context_counts(counts, by), by + ["w1", "w2"])
        )
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    frame = _c0(counts, frame, by)
    return frame.select(*by, "w1", "w2", "w3", "n1", "n2", "n3", "c0", "c1", "c2")


def count_step_table(counts: DataFrame, by: Sequence[str] = (), strategy: str = "join") -> DataFrame:
    """The step-one table: n3, c1, c2 computed; n1, n2 and c0 still 0."""
    by = list(by)
    zero = F.lit(0).cast("long")
    frame = attach_context_counts(counts, by, strategy)
    return frame.select(*by, "w1", "w2", "w3", zero.alias("n1"), zero.alias("n2"), "n3", zero.alias("c0"), "c1", "c2")


def complete_statistics(step_one: DataFrame, by: Sequence[str] = (), strategy: str = "join") -> DataFrame:
    """The step-two table: n2, n1 and c0 added to a step-one table."""
    by = list(by)
    base = step_one.select(*by, "w1", "w2", "w3", "n3", "c1", "c2")
    frame = attach_suffix_counts(base, by, strategy)
    frame = _c0(base, frame, by)
    return frame.select(*by, "w1", "w2", "w3", "n1", "n2", "n3", "c0", "c1", "c2")
