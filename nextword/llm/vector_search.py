"""Exact nearest vectors by inner product, with vector approximations.

Vectors become whole numbers, and each component falls into a cell four numbers
wide. The cells alone bound every inner product from above. Exact vectors are
then read in the order of these bounds, until the k-th best product found is
above all bounds that are left. Vectors and queries meet in blocks, each block
gives a query its best, and the best of these are the result.

Vectors that are null or hold null or non-finite components take no part. Of
equal vectors only those with the smallest ids can be among the best, so only
these are searched. Equal products rank by the smaller id. Shorter vectors
count as ending in zeros. Repeated ids are candidates of their own but none
finds its own id.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.llm.tables import stored
from nextword.llm.vectors import as_doubles, is_finite

CELL = 4
VECTOR_BLOCK, QUERY_BLOCK = 8192, 1024


def best_products(query: np.ndarray, own: int, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """Ids and products of the ``k`` best vectors for one query, reading vectors from the highest bound down."""
    found_ids, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    read, count = 0, min(len(ids), 8 * k)
    order = np.argpartition(-bounds, count - 1)[:count] if count < len(ids) else np.arange(len(ids))
    order = order[np.argsort(-bounds[order])]
    while True:
        near = order[read:]
        near = near[ids[near] != own]
        found_ids, found = np.concatenate([found_ids, ids[near]]), np.concatenate([found, vectors[near] @ query])
        best = np.lexsort((found_ids, -found))[:k]
        found_ids, found = found_ids[best], found[best]
        read = len(order)
        if read == len(ids):
            return found_ids, found
        count = min(len(ids), 4 * read)
        order = np.argpartition(-bounds, count - 1)[:count] if count < len(ids) else np.arange(len(ids))
        order = order[np.argsort(-bounds[order], kind="stable")]
        if len(found) == k and found[-1] > bounds[order[read]]:
            return found_ids, found
        found_ids, found, read = found_ids[:0], found[:0], 0  # ties of bounds may reorder what was read


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows with the highest inner product of
    ``floor(scale * x)``: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``."""
    whole = F.transform(as_doubles("embedding"), lambda x: F.floor(x * scale).cast("long"))
    usable = embeddings.filter(is_finite("embedding") & F.col("vec_id").isNotNull())
    rows = stored(usable.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), is_query.alias("asks")), "vectors")
    equal = Window.partitionBy("vector").orderBy("vec_id")
    vectors = rows.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= k + 1)
    count, queries, size = rows.agg(
        F.count("*"), F.count_if(F.coalesce("asks", F.lit(False))), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    vector_blocks, query_blocks = -(-count // VECTOR_BLOCK) or 1, -(-queries // QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select(
            "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    def matrix(series: pd.Series) -> np.ndarray:
        filled = np.zeros((len(series), size), np.int64)
        for n, vector in enumerate(series):
            filled[n, : len(vector)] = vector
        return filled

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(asked) and len(given):
            ids, vectors = given["vec_id"].to_numpy(np.int64), matrix(given["vector"])
            queries = matrix(asked["vector"])
            low = (vectors // CELL * CELL).astype(np.float64)
            upper = queries @ low.T + (CELL - 1) * np.maximum(queries, 0).sum(1, keepdims=True)
            for own, query, bounds in zip(asked["vec_id"], queries, upper, strict=True):
                found, scores = best_products(query, own, bounds, vectors, ids, k)
                results.append(pd.DataFrame({"query_id": own, "vec_id": found, "score": scores}))
        return pd.concat(results) if results else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    asked = dealt(rows.filter("asks"), "query_block", query_blocks, "vector_block", vector_blocks)
    given = dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks)
    blocks = ["query_block", "vector_block"]
    found = asked.groupBy(*blocks).cogroup(given.groupBy(*blocks)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
