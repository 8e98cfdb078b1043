"""Links embeddings of the same label whose cosine reaches a threshold, and groups what is linked.

Equal vectors are one vector with a weight. The others are rotated onto the
principal axes of all vectors, so that the leading dimensions hold most of each
product, and compared tile by tile: after the leading dimensions, the norms of
the remaining ones bound the rest of a product, and a pair that can no longer
reach the threshold is dropped. Pairs that remain are decided by the cosine of
the original vectors in double precision.

Vectors that are null, zero or hold null or non-finite components, and rows
without a label, link with nothing. Shorter vectors count as ending in zeros.
Repeated rows count as vectors of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.llm.components import smallest_members
from nextword.llm.tables import stored
from nextword.llm.vectors import as_doubles, is_finite

TILE = 1024
STEP = 16
LINKED = "id long, links long, peer long"


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """An orthogonal matrix whose columns are the principal axes of ``unit``, main axis first."""
    if vectors.limit(2).count() < 2:
        return np.eye(size)
    axes = PCA(k=size, inputCol="point", outputCol="rotated").fit(vectors.select(array_to_vector("unit").alias("point"))).pc
    return np.linalg.qr(axes.toArray())[0]


def linked_pairs(one: np.ndarray, other: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of rows whose cosine is at least ``threshold``."""
    unit_one, unit_other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (one, other))
    a, b = unit_one @ axes, unit_other @ axes
    rest_a, rest_b = (np.sqrt(np.maximum(0, np.cumsum((v**2)[:, ::-1], axis=1)[:, ::-1])) for v in (a, b))
    bar = threshold - 1e-9
    size = a.shape[1]

    def bound(i, j, at: int):
        return rest_a[i, at] * rest_b[j, at] if at < size else 0.0

    found = []
    for rows in range(0, len(a), 128):
        product = a[rows:rows + 128, :STEP] @ b[:, :STEP].T
        rest = np.outer(rest_a[rows:rows + 128, STEP], rest_b[:, STEP]) if STEP < size else 0.0
        i, j = np.nonzero(product + rest >= bar)
        product = product[i, j]
        i += rows
        for at in range(STEP, size, STEP):
            product = product + np.einsum("nd,nd->n", a[i, at:at + STEP], b[j, at:at + STEP])
            hopeful = product + bound(i, j, at + STEP) >= bar
            i, j, product = i[hopeful], j[hopeful], product[hopeful]
        exact = np.einsum("nd,nd->n", one[i], other[j]) / (np.linalg.norm(one, axis=1)[i] * np.linalg.norm(other, axis=1)[j])
        found.append((i[exact >= threshold], j[exact >= threshold]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def smallest_peers(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For places 0 to ``count`` - 1 and the links between ``i`` and ``j``, the smallest place reachable from each."""
    peer = np.arange(count)
    while True:
        least = peer.copy()
        np.minimum.at(least, i, peer[j])
        np.minimum.at(least, j, peer[i])
        least = least[least]
        if (least == peer).all():
            return peer
        peer = least


def link_embeddings(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest ``vec_id`` reachable by links) and ``kept`` (whether that is itself)."""
    vector = as_doubles("embedding")
    usable = is_finite("embedding") & F.exists(vector, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.when(usable, vector).alias("vector"))
    size = rows.agg(F.max(F.size("vector"))).first()[0]
    if size is None or size < 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))
    rows = stored(rows.withColumn("vector", filled), "vectors")
    distinct = rows.filter("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    distinct = stored(distinct.withColumn("unit", F.transform("vector", lambda x: x / norm)), "distinct-vectors")
    axes = principal_axes(distinct, size)

    tiles = distinct.groupBy("label").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = distinct.drop("unit").join(tiles, "label").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.struct(F.least("tile", other).alias("low"), F.greatest("tile", other).alias("high")),
    )
    dealt = dealt.withColumn("meeting", F.explode(meetings))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        low = np.flatnonzero(group["tile"] == group["low"])
        high = np.flatnonzero(group["tile"] == group["high"])
        vectors = np.stack(group["vector"])
        i, j = linked_pairs(vectors[low], vectors[high], axes, threshold) if len(low) and len(high) else (low[:0], low[:0])
        i, j = low[i], high[j]
        if group["low"].iloc[0] == group["high"].iloc[0]:
            i, j = i[i < j], j[i < j]
        weight = group["weight"].to_numpy()
        links = np.bincount(i, weight[j], len(group)) + np.bincount(j, weight[i], len(group))
        ids = group["id"].to_numpy()
        found = pd.DataFrame({"id": ids, "links": links.astype(np.int64), "peer": ids[smallest_peers(len(ids), i, j)]})
        return found[found["links"] > 0]

    linked = stored(
        dealt.select("label", "id", "vector", "weight", "tile", "meeting.low", "meeting.high")
        .groupBy("label", "low", "high").applyInPandas(compare, LINKED),
        "linked",
    )
    groups = smallest_members(linked.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    members = distinct.select("label", "vector", "id", "weight").join(links, "id", "left").join(groups, "id", "left")
    component = F.coalesce("component_id", "id", "vec_id")
    return rows.join(members, ["label", "vector"], "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("weight") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
