"""Removes lines that several documents share, from an index that documents can enter and leave.

A line's key is the line without white space at its ends and with A-Z in lower
case. The index keeps, under one folder:

* ``holders``: which documents hold each key (the exact references);
* ``counts``: per key, its number of documents and the smallest id among them;
* ``filters``: per shard of keys, a cuckoo filter of the keys in ``counts``.

New documents ask the filters first: keys they surely lack become new counts
as they are, and only the others are looked up in the exact counts. Documents
that leave lower the counts, and keys that nobody holds leave the filters, so
the index is the same as if they had never come. Each change writes a new
version of the tables; nothing is overwritten.

A key of at least ``LEAST`` code points held by two documents or more keeps its
lines in the document with the smallest id only. Null and empty texts are one
empty line. Rows without an id keep all lines and hold none. Repeated rows are
one document and keep the same lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nextword.llm.cuckoo import CuckooFilter
from nextword.llm.tables import stored

SPACE = " \t\n\x0b\x0c\r"
LEAST = 10
KEY = ["shard", "key_a", "key_b"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(SPACE))
    # ``lower`` is much faster, and changes nothing but A-Z if all characters are single bytes.
    plain = F.octet_length(trimmed) == F.length(trimmed)
    return F.when(plain, F.lower(trimmed)).otherwise(
        F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def hashes(key: Column) -> list[Column]:
    """Two independent hashes of the key, 128 bits together."""
    return [F.xxhash64(key).alias("key_a"), F.xxhash64(F.lit(1), key).alias("key_b")]


def sharded(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod(F.shiftright("key_a", 20), F.lit(shards)).cast("int"))


def text_lines(documents: DataFrame) -> DataFrame:
    """The long enough lines of each document: id, a hash of the text, line number and hashes of the key."""
    text = F.coalesce("text", F.lit(""))
    lines = documents.filter("doc_id is not null").select(
        "doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n", -1)).alias("line_no", "line")
    )
    keyed = lines.withColumn("key", line_key(F.col("line"))).filter(F.length("key") >= LEAST)
    return keyed.select("doc_id", "text_hash", "line_no", *hashes(F.col("key")))


def line_holders(documents: DataFrame) -> DataFrame:
    return text_lines(documents).select("doc_id", "key_a", "key_b").distinct()


def count_holders(holders: DataFrame) -> DataFrame:
    return holders.groupBy(*KEY).agg(F.count("*").alias("documents"), F.min("doc_id").alias("owner"))


@dataclass(frozen=True)
class LineIndex:
    """One version of an index. The number of ``shards`` stays as chosen first."""

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int

    @staticmethod
    def of(documents: DataFrame, shard_keys: int = 2_000_000, least_shards: int = 64) -> LineIndex:
        """The index of a first set of documents. No shard starts with many more keys than ``shard_keys``."""
        holders = stored(line_holders(documents), "line-holders")
        shards = max(least_shards, -(-holders.count() // shard_keys))
        holders = sharded(holders, shards)
        counts = stored(count_holders(holders), "line-counts")
        return LineIndex(holders, counts, stored(build_filters(counts), "line-filters"), shards)

    def insert(self, documents: DataFrame) -> LineIndex:
        """The index with further documents; ids that it has already are ignored."""
        came = line_holders(documents).join(self.holders.select("doc_id").distinct(), "doc_id", "left_anti")
        came = sharded(stored(came, "line-holders-new"), self.shards)
        asked = stored(ask_filters(count_holders(came), self.filters), "line-keys-asked")
        known = asked.filter("maybe").join(self.counts.withColumnsRenamed({"documents": "had", "owner": "old"}), KEY, "left")
        changed = known.select(
            *KEY, (F.col("documents") + F.coalesce("had", F.lit(0))).alias("documents"), F.least("owner", "old").alias("owner")
        )
        fresh = asked.filter("not maybe").drop("maybe")
        counts = self.counts.join(changed.select(*KEY), KEY, "left_anti").unionByName(changed).unionByName(fresh)
        return self.changed(self.holders.unionByName(came), counts)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents in ``doc_ids`` (column ``doc_id``)."""
        gone = doc_ids.select("doc_id").distinct()
        left = stored(self.holders.join(gone, "doc_id", "left_anti"), "line-holders-left")
        touched = self.holders.join(gone, "doc_id", "left_semi").select(*KEY).distinct()
        recounted = count_holders(left.join(touched, KEY, "left_semi"))
        return self.changed(left, self.counts.join(touched, KEY, "left_anti").unionByName(recounted))

    def changed(self, holders: DataFrame, counts: DataFrame) -> LineIndex:
        counts = stored(counts.select(self.counts.columns), "line-counts")
        filters = stored(update_filters(self.filters, self.counts, counts), "line-filters")
        return LineIndex(stored(holders.select(self.holders.columns), "line-holders"), counts, filters, self.shards)

    def drop_repeated_lines(self, documents: DataFrame) -> DataFrame:
        """``documents``, which the index holds, without their repeated lines, and with two more columns:
        ``n_lines`` before dropping and ``n_dropped``."""
        shared = self.counts.filter("documents > 1").select(*KEY, "owner")
        gone = (
            sharded(text_lines(documents), self.shards).join(shared, KEY).filter("doc_id != owner")
            .groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("line_nos"))
            .withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_text"})
        )
        text = F.coalesce(documents["text"], F.lit(""))
        # Columns are named by their table: documents may have any others.
        return (
            documents.join(gone, (documents["doc_id"] == gone["of_id"]) & (F.xxhash64(text) == gone["of_text"]), "left")
            .select(
                *[documents[c] for c in documents.columns if c not in ("text", "n_lines", "n_dropped")],
                without_lines(text, F.coalesce(gone["line_nos"], F.array().cast("array<int>"))).alias("text"),
                (F.regexp_count(text, F.lit("\n")) + 1).cast("long").alias("n_lines"),
                F.coalesce(F.size(gone["line_nos"]), F.lit(0)).cast("long").alias("n_dropped"),
            )
        )


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def kept(text: str, gone: np.ndarray) -> str:
        if not len(gone):
            return text
        gone = set(gone.tolist())
        return "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)

    return pd.Series([kept(t, d) for t, d in zip(texts, dropped, strict=True)], dtype=object)


def build_filters(counts: DataFrame) -> DataFrame:
    def build(keys: pd.DataFrame) -> pd.DataFrame:
        held = CuckooFilter.holding(np.unique(keys["key_a"].to_numpy()))
        return pd.DataFrame({"shard": keys["shard"][:1], "cells": [held.to_bytes()]})

    return counts.select("shard", "key_a").groupBy("shard").applyInPandas(build, "shard int, cells binary")


def ask_filters(keys: DataFrame, filters: DataFrame) -> DataFrame:
    """Adds ``maybe``: False where the index surely lacks the key."""
    def ask(keys: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        held = CuckooFilter.from_bytes(cells["cells"].iloc[0]) if len(cells) else None
        return keys.assign(maybe=held.contains(keys["key_a"].to_numpy()) if held else False)

    return keys.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(
        ask, "shard int, key_a long, key_b long, documents long, owner long, maybe boolean"
    )


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The filters with the keys that came and without those that left; a full one is built anew by shard."""
    came = after.join(before, KEY, "left_anti").select("shard", "key_a", F.lit(True).alias("came"))
    left = before.join(after, KEY, "left_anti").select("shard", "key_a", F.lit(False).alias("came"))

    def update(changes: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        shard = (changes if len(changes) else cells)["shard"].iloc[0]
        keys = changes["key_a"].to_numpy(np.int64)
        came = changes["came"].to_numpy(bool)
        if not len(cells):
            held, full = CuckooFilter.holding(np.unique(keys[came])), False
        else:
            held = CuckooFilter.from_bytes(cells["cells"].iloc[0])
            held.remove(np.unique(keys[~came]))
            full = not held.insert(np.unique(keys[came]))
        return pd.DataFrame({"shard": [shard], "cells": [None if full else held.to_bytes()]})

    updated = came.unionByName(left).groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(
        update, "shard int, cells binary"
    )
    updated = stored(updated, "line-filters-updated")
    full = updated.filter("cells is null").select("shard")
    return updated.filter("cells is not null").unionByName(build_filters(after.join(full, "shard", "left_semi")))


def dedup_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with each repeated line kept in one document only, by an index made of three quarters
    of them, which the others then enter by way of its filters."""
    later = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    index = LineIndex.of(documents.filter(~later)).insert(documents.filter(later))
    return index.drop_repeated_lines(documents)


def line_report(documents: DataFrame) -> DataFrame:
    """Per document, its lines, how many were dropped, and a digest of the text that is left."""
    return dedup_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
