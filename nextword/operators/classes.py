"""Sorts words into classes by the company they keep, by exchanging words between classes.

Classes are good if a word's class tells much about the next word's: their mutual
information is large. In each round every word finds the class it would fit best
with all others staying where they are. For this it only needs its counts beside
each class, which are summed over the cluster, and the counts of class pairs, which
do not grow with the corpus. Some of the words that would gain then move at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_folder
from ..sources.folders import written


def neighbour_pairs(counts: DataFrame) -> DataFrame:
    """How many distinct trigrams that occurred hold each pair of neighbours: ``first``, ``second``, ``n``."""
    pairs = F.array(F.struct(F.col("w1").alias("first"), F.col("w2").alias("second")), F.struct(F.col("w2").alias("first"), F.col("w3").alias("second")))
    return counts.filter("n3 > 0").select(F.inline(pairs)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def entropy_terms(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def information(table: np.ndarray) -> float:
    """The mutual information of neighbouring classes, from the counts of their pairs."""
    total = table.sum()
    terms = entropy_terms(table).sum() - entropy_terms(table.sum(0)).sum() - entropy_terms(table.sum(1)).sum()
    return float((terms + entropy_terms(total)) / total) if total else 0.0


def best_move(table: np.ndarray, own: int, after: np.ndarray, before: np.ndarray, itself: float) -> tuple[int, float]:
    """The class that a word of class ``own`` fits best, and by how much the information rises if it moves there.

    ``after`` and ``before`` count the word's neighbours by class, ``itself`` the times it stands beside itself."""
    first, second = after.sum() + itself, before.sum() + itself
    rest, rows, columns = table.copy(), table.sum(1), table.sum(0)
    rest[own] -= after
    rest[:, own] -= before
    rest[own, own] -= itself
    rows[own] -= first
    columns[own] -= second
    terms = entropy_terms(rest)
    as_first, as_second = entropy_terms(rest + after) - terms, entropy_terms(rest + before[:, None]) - terms
    both = entropy_terms(rest.diagonal() + after + before + itself) - terms.diagonal()
    fit = as_first.sum(1) - as_first.diagonal() + as_second.sum(0) - as_second.diagonal() + both
    fit -= entropy_terms(rows + first) - entropy_terms(rows) + entropy_terms(columns + second) - entropy_terms(columns)
    best = int(fit.argmax())
    return best, max(0.0, float(fit[best] - fit[own]) / table.sum())


def word_classes(counts: DataFrame, classes: int = 50, settled: float = 0.01, rounds: int = 200) -> DataFrame:
    """Every word of ``counts`` (w1, w2, w3, n3) with its ``class``, from 0 on.

    Rounds end once what single words could still gain adds up to the share
    ``settled`` of the information; if that takes more than ``rounds``, an error is raised."""
    root = new_work_folder(counts.sparkSession, "word-classes")
    pairs = written(neighbour_pairs(counts), f"{root}/pairs")
    words = pairs.select(F.explode(F.array("first", "second")).alias("word")).distinct()
    placed = written(words.withColumn("class", F.pmod(F.xxhash64("word"), F.lit(classes)).cast("int")), f"{root}/classes-0")
    moving, before = 0.5, 0.0
    for turn in range(1, rounds + 1):
        sides = [placed.select(F.col("word").alias(side), F.col("class").alias(f"{side}_class")) for side in ("first", "second")]
        beside = pairs.join(sides[0], "first").join(sides[1], "second")
        table = np.zeros((classes, classes))
        for a, b, n in beside.groupBy("first_class", "second_class").agg(F.sum("n")).collect():  # one row per pair of classes
            table[a, b] = n
        now = information(table)
        # A word's neighbours by place: those after it by class, those before it by class, and itself.
        itself = F.col("first") == F.col("second")
        cells = F.when(itself, F.array(F.struct(F.col("first").alias("word"), F.lit(2 * classes).alias("cell")))).otherwise(F.array(
            F.struct(F.col("first").alias("word"), F.col("second_class").alias("cell")),
            F.struct(F.col("second").alias("word"), (F.col("first_class") + classes).alias("cell")),
        ))
        company = beside.select("n", F.inline(cells)).groupBy("word", "cell").agg(F.sum("n").alias("n"))
        company = company.groupBy("word").agg(F.collect_list("cell").alias("cells"), F.collect_list("n").alias("counts")).join(placed, "word")

        def choose(batches: Iterator[pd.DataFrame], table: np.ndarray = table) -> Iterator[pd.DataFrame]:
            for batch in batches:
                moves = []
                for own, cells, numbers in zip(batch["class"], batch["cells"], batch["counts"], strict=True):
                    beside = np.zeros(2 * classes + 1)
                    beside[cells] = numbers
                    moves.append(best_move(table, own, beside[:classes], beside[classes:-1], beside[-1]))
                yield batch[["word", "class"]].assign(better=[m[0] for m in moves], rise=[m[1] for m in moves])

        moves = written(company.mapInPandas(choose, "word string, class int, better int, rise double"), f"{root}/moves-{turn}")
        if (moves.agg(F.sum("rise")).first()[0] or 0.0) <= settled * now:
            return placed
        # Words that move together may spoil each other's gain; then fewer move at once.
        moving, before = (moving if now >= before else moving / 2), now
        moves_now = (F.col("rise") > 0) & (F.pmod(F.xxhash64("word", F.lit(turn)), F.lit(1000)) < int(1000 * moving))
        placed = written(moves.select("word", F.when(moves_now, F.col("better")).otherwise(F.col("class")).alias("class")), f"{root}/classes-{turn}")
    raise RuntimeError(f"classes have not settled after {rounds} rounds")
