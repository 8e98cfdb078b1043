"""Counts the tokens that a byte-level BPE vocabulary makes of each text, without making them.

A merge joins two symbols into one, so the token count of a piece is its byte
count minus the merges it allows. Merges are found with a heap of adjacent
pairs, lowest rank first, over a linked list of symbols.

Nulls count as empty texts (0 tokens). Whole texts are counted, whatever their
length; equal texts in several rows are counted in each.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.memo import Memo

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Where a space touches other white space or the end, a word's pieces depend on what surrounds it.
SPACE_RUNS = regex.compile(r" (?:\s|\Z)|(?:\s|\A) ")


def byte_letters() -> dict[str, str]:
    """The letter that stands for each byte in the vocabulary file, mapped to chr(byte).

    Printable bytes stand for themselves, the others for the letters from
    U+0100 on, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


def merge_count(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """How many merges join the bytes of one piece (one character per byte)."""
    at = list(symbols)
    size = len(at)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    heap = []
    for i in range(size - 1):
        rank = ranks.get((at[i], at[i + 1]))
        if rank is not None:
            heap.append((rank, i, at[i], at[i + 1]))
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if j >= size or at[i] != left or at[j] != right:
            continue  # a neighbour was merged since this pair was noted
        merges += 1
        at[i] = joined = left + right
        at[j] = ""
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            rank = ranks.get((joined, at[k]))
            if rank is not None:
                heapq.heappush(heap, (rank, i, joined, at[k]))
        h = before[i]
        if h >= 0:
            rank = ranks.get((at[h], joined))
            if rank is not None:
                heapq.heappush(heap, (rank, h, at[h], joined))
    return merges


class TokenCounter:
    """Counts tokens with one vocabulary, remembering the pieces and words it has seen."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        self.ranks = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks["".join(map(letters.get, left)), "".join(map(letters.get, right))] = rank
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = Memo(self.count_piece, size=200_000)
        self.spaced_words = Memo(lambda word: self.count_part(" " + word))

    def count_piece(self, piece: str) -> int:
        symbols = piece.encode().decode("latin-1")
        return len(symbols) - merge_count(symbols, self.ranks)

    def count_part(self, part: str) -> int:
        return sum(map(self.pieces.__getitem__, PIECES.findall(part)))

    def count(self, text: str) -> int:
        """Tokens of a text; each special token's string in it is one token."""
        if self.special is not None and self.special.search(text):
            between = self.special.split(text)
            return len(between) - 1 + sum(map(self.count_part, between))
        if SPACE_RUNS.search(text):
            return self.count_part(text)
        first, *words = text.split(" ")
        return self.count_part(first) + sum(map(self.spaced_words.__getitem__, words))


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(
    documents: DataFrame, vocabulary_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_tokens`` and whether the tokens exceed ``limit``.

    ``vocabulary_path`` names a byte-level BPE file of the tokenizers library
    that the process starting the job can read; its few megabytes are
    broadcast. Other columns are dropped.
    """
    vocabulary = SparkSession.active().sparkContext.broadcast(Path(vocabulary_path).read_text(encoding="utf-8"))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(vocabulary.value).count
        for texts in batches:
            yield pd.Series([count(text) for text in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = documents.select(id_col, F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
