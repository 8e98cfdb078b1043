"""Compresses vectors to short codes: each part of a vector becomes the number of a similar codebook entry.

Components become whole numbers. Every block of vectors has a metric tree for each
part position, built once and stored. A round of training sends the codebooks,
whose size does not grow with the data, to the trees; balls of points that belong
to one entry as a whole count by their cached sums.

Vectors that are null or hold null or non-finite components are left out. Shorter
vectors count as ending in zeros, as do those whose length no number of parts
divides. Repeated rows count each. Results are exact for components up to 2^20.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.llm.metric_trees import Tree, assign
from nextword.llm.tables import stored
from nextword.llm.vectors import as_doubles, is_finite

BLOCK = 4096


def plant_trees(rows: DataFrame, parts: int, width: int) -> DataFrame:
    """One row per block of vectors: their ``ids`` and ``labels``, and a tree for each part position."""
    label = rows.schema["label"].dataType.simpleString()

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                some = batch[at:at + BLOCK]
                points = np.zeros((len(some), parts * width), np.int64)
                for n, vector in enumerate(some["vector"]):
                    points[n, :len(vector)] = vector
                trees = [Tree(np.ascontiguousarray(part)) for part in np.split(points, parts, axis=1)]
                labels = [None if pd.isna(x) else x for x in some["label"].astype(object)]
                yield pd.DataFrame({"ids": [some["vec_id"].to_numpy()], "labels": [labels], "trees": [pickle.dumps(trees)]})

    return rows.mapInPandas(plant, f"ids array<long>, labels array<{label}>, trees binary")


def improved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry replaced by the mean of its points, rounded down."""
    parts, _, width = codebooks.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, members = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(pickle.loads(trees)):
                    _, more, points = assign(tree, codebooks[part])
                    sums[part] += more
                    members[part] += points
        part, entry = np.nonzero(members)
        yield pd.DataFrame({"part": part, "entry": entry, "points": members[part, entry], "total": list(sums[part, entry])})

    found = blocks.select("trees").mapInPandas(add_up, "part int, entry int, points long, total array<long>")
    totals = [F.sum(F.col("total")[n]).alias(f"total_{n}") for n in range(width)]
    better = codebooks.copy()
    # As many rows as the codebooks have entries.
    for part, entry, points, *total in found.groupBy("part", "entry").agg(F.sum("points"), *totals).collect():
        better[part, entry] = [t // points for t in total]
    return better


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (the entries' numbers) and ``error`` of every vector."""
    label = blocks.schema["labels"].dataType.elementType.simpleString()

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, labels, trees in zip(batch["ids"], batch["labels"], batch["trees"], strict=True):
                code, error = np.empty((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids), np.int64)
                for part, tree in enumerate(pickle.loads(trees)):
                    code[:, part] = nearest = assign(tree, codebooks[part])[0]
                    error += ((tree.points - codebooks[part][nearest]) ** 2).sum(1)
                yield pd.DataFrame({"vec_id": ids, "label": pd.Series(labels, dtype=object), "code": [c.tobytes() for c in code], "error": error})

    return blocks.mapInPandas(look_up, f"vec_id long, label {label}, code binary, error long")


def compress_vectors(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable ``embeddings`` (``vec_id``, ``label``, ``code``, ``error``: squared distance between
    vector and code) and the codebooks by part and entry, at most 256 entries each.

    The codebooks start as the parts of the vectors with the smallest ids."""
    whole = F.transform(as_doubles("embedding"), lambda x: F.floor(x * scale).cast("long")).alias("vector")
    usable = embeddings.filter(is_finite("embedding") & F.col("vec_id").isNotNull())
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), "label", whole)
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // parts)
    first = rows.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    codebooks = np.zeros((parts, len(first), width), np.int64)
    for entry, (vector,) in enumerate(first):
        codebooks[:, entry] = np.pad(vector, (0, parts * width - len(vector))).reshape(parts, width)
    blocks = stored(plant_trees(rows, parts, width), "metric-trees")
    for _ in range(rounds):
        codebooks = improved(blocks, codebooks)
    return encode(blocks, codebooks), codebooks


def code_report(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``code`` in hex digits, ``error``, ``label_error`` (the errors of all vectors of the same label,
    those without one together) and ``codebooks_sha256``."""
    codes, codebooks = compress_vectors(embeddings)
    codes = stored(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
