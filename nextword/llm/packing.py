"""Packs tokenised documents into as few training sequences as it can, with a grouping genetic algorithm.

Documents longer than a sequence are cut into whole sequences and a rest. The
pieces are dealt at random to groups of bounded size, and each group is packed
by several islands. An individual is a packing: a list of bins. Crossover puts
well-filled bins of one parent whole into the other, drops the bins that now
hold a document twice, and places the documents that this displaced where they
fit best, longest first. Between epochs each island's best packing moves to
the next island. At last the pieces of each group's least-filled sequences are
packed once more, in groups of their own.

Null and empty texts are packed as the end token alone. Repeated rows are
packed each on its own.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nextword.llm.tables import stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP_PIECES = 2048
# Of each group, so many least-filled sequences are packed again, in groups that fill at least GROUP_SEQUENCES.
LOOSE_SEQUENCES, GROUP_SEQUENCES = 2, 16
# Words are remembered per worker process; once they hold this many characters, those not used again are forgotten.
REMEMBERED_CHARACTERS = 4_000_000
TEXTS_AT_ONCE = 256

# How the tokenizer cuts a word in lower case before it merges: endings of English words, letters, single digits, signs.
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|_)+")
# Words beyond Latin letters, and those that may hold a special token, are left to the tokenizer, which normalises
# some of them in ways of its own.
LEFT_TO_TOKENIZER = re.compile(r"<\||[^\x20-\x7e\xa0-\u02ff]")


class WordIds:
    """Token ids of texts as little-endian 32-bit bytes.

    White space separates words before merges begin, so a text's ids are those
    of its words in a row, and each word is tokenised once. New words are cut
    into pieces, and each new piece goes through the tokenizer once.
    """

    def __init__(self, vocabulary: str):
        tokenizer = Tokenizer.from_str(vocabulary)
        self.encode = tokenizer.encode_batch_fast
        special = json.loads(vocabulary)["added_tokens"][0]
        self.mark, self.mark_id = special["content"], special["id"]
        self.ends_piece = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_piece[[n for token, n in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.characters = 0

    def tokenised(self, text: str) -> np.ndarray:
        return np.array(self.encode([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: Iterable[str]) -> None:
        left, cut = [], {}
        for word in words:
            if LEFT_TO_TOKENIZER.search(word):
                left.append(word)
            else:
                low = word.lower()
                cut[word] = (low,) if low.isalpha() else PIECE.findall(low)
        # A piece's ids are those of the word that looks like it, so both share one memory.
        pieces = list(set().union(*cut.values()).difference(self.words))
        ids = self.tokenised(" ".join(pieces))
        self.words.update(zip(pieces, slices(ids, np.flatnonzero(self.ends_piece[ids]) + 1, 0), strict=True))
        self.words.update((word, b"".join(map(self.words.__getitem__, parts))) for word, parts in cut.items() if parts != (word,))

        marked = [word for word in left if self.mark in word]
        self.words.update((word, self.tokenised(word).tobytes()) for word in marked)
        if len(marked) < len(left):
            plain = [word for word in left if self.mark not in word]
            ids = self.tokenised(self.mark.join(plain))
            self.words.update(zip(plain, slices(ids, [*np.flatnonzero(ids == self.mark_id), len(ids)], 1), strict=True))

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if self.characters > REMEMBERED_CHARACTERS:
            self.older, self.words, self.characters = self.words, {}, 0
        new = set().union(*split).difference(self.words)
        self.characters += sum(map(len, new))
        again = new & self.older.keys()
        self.words.update(zip(again, map(self.older.__getitem__, again)))
        new -= again
        if new:
            self.learn(new)
        for words in split:
            yield b"".join(map(self.words.__getitem__, words))


def slices(ids: np.ndarray, ends: Iterable[int], gap: int) -> list[bytes]:
    """The bytes of ``ids`` up to each of ``ends``, leaving out ``gap`` ids after each."""
    data, found, at = ids.tobytes(), [], 0
    for end in np.asarray(ends).tolist():
        found.append(data[4 * at:4 * end])
        at = end + gap
    return found


@dataclass
class Vocabulary:
    """A tokenizer file's text, broadcast to the workers. What a worker learns from it stays with its copy, and so
    goes when Spark takes the broadcast back, not with the process, which serves later jobs too."""

    text: str

    @cached_property
    def words(self) -> WordIds:
        return WordIds(self.text)


def cut_pieces(documents: DataFrame, vocabulary_path: str, size: int, end_id: int) -> DataFrame:
    """The pieces of each document: their place among its ids, their length and a checksum of their ids."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(Vocabulary(Path(vocabulary_path).read_text(encoding="utf-8")))
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = vocabulary.value.words.ids
        for batch in batches:
            rows = []
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch[first:first + TEXTS_AT_ONCE]
                for doc_id, ids in zip(some["doc_id"], ids_of(some["text"].tolist()), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at:at + 4 * size]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    text = F.coalesce("text", F.lit("")).alias("text")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInPandas(cut, PIECES)


Packing = list[list[int]]


def best_fit(lengths: list[int], size: int, bins: Packing, pieces: list[int]) -> None:
    """Adds ``pieces``, longest first, each to the bin it leaves least room in, or to a new bin."""
    room = sorted((size - sum(lengths[p] for p in bin_), n) for n, bin_ in enumerate(bins))
    for piece in sorted(pieces, key=lambda p: -lengths[p]):
        at = bisect_left(room, (lengths[piece],))
        if at == len(room):
            free, n = size, len(bins)
            bins.append([])
        else:
            free, n = room.pop(at)
        bins[n].append(piece)
        insort(room, (free - lengths[piece], n))


def fitness(lengths: list[int], size: int, bins: Packing) -> float:
    """Fewer bins first, then unevenly filled ones, which leave more room together."""
    return -len(bins) + sum((sum(lengths[p] for p in bin_) / size) ** 2 for bin_ in bins) / (len(bins) + 1)


def crossover(lengths: list[int], size: int, one: Packing, other: Packing, random: np.random.Generator) -> Packing:
    """``one`` with some of the better-filled bins of ``other``."""
    filled = sorted(other, key=lambda bin_: -sum(lengths[p] for p in bin_))[: max(1, len(other) // 2)]
    taken = [filled[i] for i in random.permutation(len(filled))[: random.integers(1, len(filled) + 1)]]
    inside = {p for bin_ in taken for p in bin_}
    child = [bin_[:] for bin_ in taken]
    displaced = []
    for bin_ in one:
        if inside.isdisjoint(bin_):
            child.append(bin_[:])
        else:
            displaced += [p for p in bin_ if p not in inside]
    best_fit(lengths, size, child, displaced)
    return child


def evolve(lengths: list[int], size: int, people: list[Packing], births: int, random: np.random.Generator) -> Packing:
    """The best packing after ``births``, or as soon as no packing can have fewer bins."""
    least = -(-sum(lengths) // size)
    scored = sorted(((fitness(lengths, size, p), n, p) for n, p in enumerate(people)), reverse=True)
    for birth in range(births):
        if len(scored[0][2]) <= least:
            break
        a, b = random.permutation(len(scored))[:2]
        child = crossover(lengths, size, scored[a][2], scored[b][2], random)
        scored[-1] = max(scored[-1], (fitness(lengths, size, child), len(people) + birth, child))
        scored.sort(reverse=True)
    return scored[0][2]


def first_packings(lengths: list[int], size: int, people: int, random: np.random.Generator) -> list[Packing]:
    """Best-fit packings of all pieces, most of them after some pieces were bound together at random."""
    packings: list[Packing] = []
    for n in range(people):
        order = random.permutation(len(lengths)).tolist()
        early = order[: len(order) * n // (2 * people)]
        bins: Packing = []
        for piece in early:
            if bins and sum(lengths[p] for p in bins[-1]) + lengths[piece] <= size:
                bins[-1].append(piece)
            else:
                bins.append([piece])
        best_fit(lengths, size, bins, order[len(early):])
        packings.append(bins)
    return packings


def pack_groups(
    pieces: DataFrame, groups: int, size: int, islands: int, epochs: int, people: int, births: int, seed: int
) -> DataFrame:
    """``pieces`` dealt to groups (``pack``), with the number of their sequence there (``elite``)."""
    place = F.xxhash64(F.lit(seed), "doc_id", "piece", "ids_crc32")
    dealt = pieces.withColumn("pack", F.pmod(place, F.lit(groups)))
    dealt = dealt.withColumn("island", F.explode(F.array(*map(F.lit, range(islands))))).withColumn("elite", F.lit(None).cast("int"))
    schema = dealt.schema

    def run(epoch: int):
        def evolve_island(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
            island = int(rows["island"].iloc[0])
            random = np.random.default_rng([seed, epoch, island, len(rows)])
            lengths = rows["length"].tolist()
            packings = first_packings(lengths, size, people, random)
            if epoch:
                packings[-1] = [g.tolist() for g in rows.groupby("elite").indices.values()]
            best = evolve(lengths, size, packings, births, random)
            elite = np.empty(len(rows), np.int32)
            for n, bin_ in enumerate(best):
                elite[bin_] = n
            return rows.assign(elite=elite, island=(island + 1) % islands)  # the best moves on

        return evolve_island

    for epoch in range(epochs):
        dealt = dealt.groupBy("pack", "island").applyInPandas(run(epoch), schema)
    packed = stored(dealt, "packings")
    bins = packed.groupBy("pack", "island").agg(F.max("elite").alias("bins"))
    best = bins.groupBy("pack").agg(F.min(F.struct("bins", "island")).alias("best")).select("pack", "best.island")
    return packed.join(best, ["pack", "island"]).select(*pieces.columns, "pack", "elite")


def pack_pieces(
    pieces: DataFrame, size: int, islands: int = 2, epochs: int = 2, people: int = 4, births: int = 12, seed: int = 3
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``."""
    pieces = stored(pieces, "pieces")
    groups = max(1, pieces.count() // GROUP_PIECES)
    packed = pack_groups(pieces, groups, size, islands, epochs, people, births, seed)
    if groups > 1:
        packed = stored(packed, "packed-groups")
        least_filled = Window.partitionBy("pack").orderBy("filled", "elite")
        loose = (
            packed.groupBy("pack", "elite").agg(F.sum("length").alias("filled"))
            .withColumn("rank", F.row_number().over(least_filled)).filter(F.col("rank") <= LOOSE_SEQUENCES).select("pack", "elite")
        )
        again = stored(packed.join(loose, ["pack", "elite"], "left_semi").select(pieces.columns), "loose-pieces")
        count, length = again.agg(F.count("*"), F.sum("length")).first()
        fewer = max(1, min(count // GROUP_PIECES, length // (GROUP_SEQUENCES * size)))
        again = pack_groups(again, fewer, size, islands, epochs, people, births, seed + 1)
        packed = packed.join(loose, ["pack", "elite"], "left_anti").unionByName(again.withColumn("pack", F.col("pack") + groups))
    in_bin = Window.partitionBy("pack", "elite").orderBy("doc_id", "piece", "ids_crc32")
    return packed.select(
        *pieces.columns, (F.col("pack") * 2**20 + F.col("elite")).alias("sequence_id"),
        (F.sum("length").over(in_bin.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"),
    )


def pack_documents(documents: DataFrame, vocabulary_path: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece``, ``start`` and ``length`` in its ids,
    ``ids_crc32``, and where it lies: ``sequence_id`` and ``offset``."""
    return pack_pieces(cut_pieces(documents, vocabulary_path, size, end_id), size)
