"""Groups near-duplicate documents with order MinHash and a banded alignment.

A document is its sequence of runs of five words, in lower case and without
punctuation; a repeated run carries its occurrence number. Each of several hash
functions samples the three runs with the smallest values and keeps them in
text order. Documents that share a sample are compared by aligning their
sequences of runs: runs aligned in order, over all runs of both, must reach the
threshold.

Texts with the same words count as one text, so copies cost nothing. In each
bucket of equal samples all documents are first compared with the smallest id.
Members that are then still in different groups are compared with each other:
a bucket's texts meet in blocks of bounded size, which report only the links
that join groups. The samples miss about one in a hundred thousand links at the
threshold; nothing else is left out.

Texts without words, empty ones among them, resemble only their exact copies;
null texts resemble nothing. Those of fewer than five words are one run. Rows without an id are kept apart.
Repeated ids count as one document if their texts are equal, and link if not
only where the texts are alike.

Stored tables are small on disk but not in memory: texts compress well, and a
text has 16 samples. So joins sort both sides (``merge``) instead of sending
the smaller file to every executor through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from nextword.llm.components import smallest_members
from nextword.llm.memo import Memo
from nextword.llm.tables import stored

WORDS = re.compile(r"\w+")
RUN = 5
SAMPLES, SAMPLED = 16, 3
# Characters of text in a block; a task compares two blocks at a time.
BLOCK = 8_000_000

MIXERS = np.random.default_rng(11).integers(1, 2**63, (SAMPLES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Frequent words fill most of a text; remembering rare ones too would cost every worker process memory for little time.
WORD_HASHES = Memo(xxhash.xxh3_64_intdigest, size=50_000)


def word_runs(text: str) -> np.ndarray:
    """Hashes of the runs of five words, in text order."""
    words = WORDS.findall(text.lower())
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    count = max(1, len(hashes) - RUN + 1) if len(hashes) else 0
    runs = np.zeros(count, np.uint64)
    for n in range(min(RUN, len(hashes))):
        runs = (runs ^ hashes[n:n + count]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return runs


def label_repeats(runs: np.ndarray) -> np.ndarray:
    """The runs with every further occurrence of a run told apart by its number."""
    order = np.argsort(runs, kind="stable")
    inside = runs[order]
    starts = np.flatnonzero(np.r_[True, inside[1:] != inside[:-1]])
    if len(starts) == len(runs):
        return runs
    number = np.arange(len(runs)) - np.repeat(starts, np.diff(np.r_[starts, len(runs)]))
    labelled = runs.copy()
    labelled[order] += number.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return labelled


def ordered_samples(runs: np.ndarray) -> list[int]:
    """One hash per hash function: of its smallest runs, in text order."""
    labelled = label_repeats(runs)
    values = labelled * MIXERS
    values ^= values >> np.uint64(32)
    if len(runs) > SAMPLED:
        places = np.sort(np.argpartition(values, SAMPLED - 1, axis=1)[:, :SAMPLED], axis=1)
    else:
        places = np.tile(np.arange(len(runs)), (SAMPLES, 1))
    keys = np.zeros(SAMPLES, np.uint64)
    for picked in labelled[places].T:
        keys = (keys ^ picked) * np.uint64(0xC2B2AE3D27D4EB4F)
        keys ^= keys >> np.uint64(31)
    return keys.astype(np.int64).tolist()


class RunPlaces:
    """Where each run stands in a text, in memory that grows with the text's length alone.

    A run has a list of its places. Only those that hold more than one in 1024 of
    all places, of which there are few, have a bit for every place of the text.
    """

    def __init__(self, runs: np.ndarray):
        order = np.argsort(runs, kind="stable")
        values, starts = np.unique(runs[order], return_index=True)
        self.order, self.frequent = order, {}
        ends = np.r_[starts[1:], len(runs)]
        for n in np.flatnonzero(ends - starts > max(16, len(runs) // 1024)):
            present = np.zeros(len(runs), bool)
            present[order[starts[n]:ends[n]]] = True
            self.frequent[int(values[n])] = int.from_bytes(np.packbits(present, bitorder="little").tobytes(), "little")
        self.ranges = dict(zip(values.tolist(), zip(starts.tolist(), ends.tolist(), strict=True), strict=True))

    def bits(self, run: int, low: int, width: int) -> int:
        """The places of ``run`` from ``low`` on as bits, as far as ``width`` has bits."""
        every = self.frequent.get(run)
        if every is not None:
            return (every >> low if low >= 0 else every << -low) & width
        start, end = self.ranges.get(run, (0, 0))
        found = 0
        for place in self.order[start:end].tolist():
            if place >= low:
                found |= 1 << place - low
        return found & width


def aligned_in_band(one: np.ndarray, other: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence that pairs only places at most ``band`` apart.

    One bit per place of ``one`` in the band around the current place of
    ``other``; a cleared bit that leaves the band counts.
    """
    where = RunPlaces(one)
    width = (1 << 2 * band + 1) - 1
    row, aligned = width, 0  # bit k stands for place j - band + k
    for j, run in enumerate(other.tolist()):
        matches = where.bits(run, j - band, width)
        if matches:
            hit = row & matches
            row = ((row + hit) | (row - hit)) & width
        aligned += not row & 1
        row = row >> 1 | 1 << 2 * band
    return aligned + (2 * band + 1 - row.bit_count())


def alike(one: np.ndarray, other: np.ndarray, threshold: float) -> bool:
    """Whether aligned runs are at least ``threshold`` of all runs of both."""
    total = len(one) + len(other)
    least = int(np.ceil(threshold / (1 + threshold) * total - 1e-9))
    if min(len(one), len(other)) < least or not total:
        return False
    if len(np.intersect1d(one, other)) < least - (total - len(np.unique(one)) - len(np.unique(other))):
        return False
    return aligned_in_band(one, other, max(len(one), len(other)) - least) >= least


def sample_documents(documents: DataFrame) -> DataFrame:
    """Per document: its id, a hash of its words and its ordered samples. Without words, the hash is that
    of the text, and there are no samples."""
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                runs = word_runs(text)
                digest = xxhash.xxh3_128_digest(runs.tobytes() if len(runs) else text.encode())
                rows.append((doc_id, digest, ordered_samples(runs) if len(runs) else []))
            yield pd.DataFrame(rows, columns=["doc_id", "content", "samples"])

    texts = documents.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInPandas(sample, "doc_id long, content binary, samples array<long>")


def shared_samples(texts_once: DataFrame) -> DataFrame:
    """The buckets of equal samples with two texts or more, one row per text: sample, key, id, size, leader."""
    spread = texts_once.select("id", F.posexplode("samples").alias("sample", "key"))
    buckets = spread.groupBy("sample", "key").agg(F.count("*").alias("size"), F.min("id").alias("leader")).filter("size > 1")
    return spread.join(buckets.hint("merge"), ["sample", "key"])


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` of ids in ``texts`` whose texts are alike."""
    @F.pandas_udf(BooleanType())
    def are_alike(one: pd.Series, other: pd.Series) -> pd.Series:
        runs = Memo(word_runs, size=64)
        return pd.Series([alike(runs[a], runs[b], threshold) for a, b in zip(one, other, strict=True)], dtype=bool)

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return stored(both.filter(are_alike("text_a", "text_b")).select("a", "b"), "links")


def links_between(one: pd.DataFrame, other: pd.DataFrame | None, sample: int, threshold: float) -> list[tuple[int, int]]:
    """Links that join the groups of two blocks of one bucket, or of one block if ``other`` is None.

    A pair that also shares an earlier sample is left to that bucket. Of the
    rest, pairs in different groups that have enough runs in common are aligned.
    """
    rows = one if other is None else pd.concat([one, other])
    ids, groups = rows["id"].to_numpy(), rows["group"].to_numpy().copy()
    runs = [word_runs(text) for text in rows["text"]]
    samples = np.array([ordered_samples(r) for r in runs])
    sizes = np.array([len(r) for r in runs])
    numbers = np.unique(np.concatenate([label_repeats(r) for r in runs]), return_inverse=True)[1]
    numbered = np.split(numbers, np.cumsum(sizes)[:-1])
    present = np.zeros(len(numbers), bool)
    links = []
    for i in range(len(one)):
        start = i + 1 if other is None else len(one)
        least = np.maximum(1, np.ceil(threshold / (1 + threshold) * (sizes[start:] + sizes[i]) - 1e-9))
        near = (groups[start:] != groups[i]) & (np.minimum(sizes[start:], sizes[i]) >= least)
        near &= samples[start:, sample] == samples[i, sample]
        near &= ~(samples[start:, :sample] == samples[i, :sample]).any(axis=1)
        places = np.flatnonzero(near)
        if not len(places):
            continue
        present[numbered[i]] = True
        shared = present[np.concatenate([numbered[start + j] for j in places])]
        common = np.add.reduceat(shared, np.r_[0, np.cumsum(sizes[start + places])[:-1]], dtype=np.int64)
        present[numbered[i]] = False
        for j in start + places[common >= least[places]]:
            if groups[j] != groups[i] and alike(runs[i], runs[j], threshold):
                links.append((max(ids[i], ids[j]), min(ids[i], ids[j])))
                groups[groups == groups[j]] = groups[i]
    return links


def links_left(members: DataFrame, groups: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links between members of one bucket that are in different groups. ``members``: sample, key, id, size, leader.

    A bucket of more than one block keeps the group of its leader in blocks of
    its own, which are compared only with the blocks of all other members.
    """
    bucket = ["sample", "key"]
    members = members.filter("size > 2")  # both texts of a pair have been compared
    sized = texts.groupBy("id").agg(F.sum(F.length("text")).alias("length"))
    grouped = members.join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id")).join(sized, "id")
    led = members.filter("id = leader").select(*bucket, "id").join(groups, "id", "left")
    led = led.select(*bucket, F.coalesce("component_id", "id").alias("home"))
    inside = F.col("group") == F.col("home")
    grouped = grouped.join(led.hint("merge"), bucket)
    blocks = grouped.groupBy(*bucket).agg(
        F.ceil(F.sum("length") / BLOCK).alias("blocks"),
        F.ceil(F.sum(F.when(inside, F.col("length"))) / BLOCK).alias("home_blocks"),
        F.ceil(F.sum(F.when(~inside, F.col("length"))) / BLOCK).alias("other_blocks"),
    ).filter("other_blocks > 0")
    split = F.col("blocks") > 1
    first_other = F.when(split, F.col("home_blocks")).otherwise(0)
    others = F.when(split, F.col("other_blocks")).otherwise(1)
    at_home = split & inside
    placed = grouped.join(blocks.hint("merge"), bucket).select(
        *bucket, "id", "group", at_home.alias("at_home"), first_other.alias("first"), (first_other + others - 1).alias("last"),
        F.when(at_home, F.pmod(F.xxhash64("id"), "home_blocks"))
        .otherwise(first_other + F.pmod(F.xxhash64("id"), others)).alias("block"),
    )
    met = F.explode(F.sequence(F.when(F.col("at_home"), F.col("first")).otherwise(0), "last"))
    placed = placed.withColumn("met", met).select(
        *bucket, "id", "group", "block", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high")
    )

    def compare(place: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sample, _, low, high = place
        one, other = rows[rows["block"] == low], rows[rows["block"] == high] if low != high else None
        found = links_between(one, other, sample, threshold) if len(one) and (other is None or len(other)) else []
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return stored(placed.join(texts, "id").groupBy(*bucket, "low", "high").applyInPandas(compare, "a long, b long"), "links-left")


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``group_id`` (the smallest id among its near duplicates) and
    ``kept`` (whether that is itself)."""
    sampled = stored(sample_documents(documents), "samples")
    texts_once = stored(
        sampled.groupBy("content").agg(F.min("doc_id").alias("id"), F.first("samples").alias("samples")), "distinct-texts"
    )
    members = stored(shared_samples(texts_once), "buckets").hint("merge")
    texts = documents.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    # Only these texts can have a partner; all comparisons read them from here.
    texts = stored(texts.join(members.select("id").distinct(), "id", "left_semi"), "compared-texts").hint("merge")
    first = members.filter("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    links = verified(first, texts, threshold)
    groups = smallest_members(links)
    links = links.union(links_left(members, groups, texts, threshold))
    groups = smallest_members(links)
    found = (
        sampled.select("doc_id", "content").distinct().join(texts_once.select("content", "id").hint("merge"), "content")
        .join(groups.hint("merge"), "id", "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("component_id", "id")).alias("group_id"))
    )
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"))
    group = F.coalesce("group_id", "doc_id")
    return ids.join(found.hint("merge"), "doc_id", "left").select(
        "doc_id", group.alias("group_id"), F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, that with the smallest id."""
    dropped = near_duplicates(documents, threshold).filter("not kept").select("doc_id").distinct()
    return documents.join(dropped.hint("merge"), "doc_id", "left_anti").select(documents.columns)
