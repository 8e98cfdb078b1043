"""Scores texts for toxicity with a bidirectional gated recurrent network.

A word enters the network as a few numbers: how much more often labelled toxic
documents hold the word itself, and how much more often they hold its character
sequences. The network reads windows of words in both directions, pools its
states by attention and gives each window a probability. Windows overlap by
half and cover the whole text; a document scores as its worst window.

Training uses numpy on a bounded sample of labelled documents. The network
reads each half of the sample by the evidence of the other half, so it learns
from evidence as it is for unseen documents.

Null and empty texts get the score of a window without words. Repeated rows
get equal scores. Without labels of both kinds every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.llm.memo import Memo

WORDS = re.compile(r"[^\W\d_]+")
WINDOW, STRIDE = 32, 16
HIDDEN = 8
# A document with at least this score counts as toxic.
TOXIC = 0.7
# Evidence needs this many labelled documents.
LEAST_DOCUMENTS = 3
WINDOWS_AT_ONCE = 1024
# Word features are remembered per worker process; with this many words the memory starts anew.
REMEMBERED_WORDS = 500_000


def sequences(word: str) -> list[str]:
    """The character sequences of length 4 of a word with its edges marked; short words whole."""
    marked = f"<{word}>"
    return [marked[i:i + 4] for i in range(max(1, len(marked) - 3))]


def tally(texts: Iterable[str], toxic: Iterable[int], parts) -> dict[int, Counter]:
    """By label, how many documents hold each of the ``parts`` of their words; None counts the documents."""
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic, strict=True):
        seen[label].update({p for word in set(WORDS.findall(text.lower())) for p in parts(word)})
        seen[label][None] += 1
    return seen


def evidence(seen: dict[int, Counter]) -> dict[str, float]:
    """Log odds of the label by document for each part that enough documents hold, if it tells anything."""
    odds = {}
    for part in seen[0].keys() | seen[1].keys():
        bad, good = seen[1][part], seen[0][part]
        if bad + good >= LEAST_DOCUMENTS and part is not None:
            value = math.log((bad + 0.5) / (seen[1][None] + 1)) - math.log((good + 0.5) / (seen[0][None] + 1))
            if abs(value) >= 1:
                odds[part] = value
    return odds


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


@dataclass
class Network:
    """The weights: per direction input (F, 3H) and state (H, 3H) matrices for the update gate, the
    reset gate and the candidate state; then attention, output and bias."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def start(features: int, seed: int) -> Network:
        draw = np.random.default_rng(seed).normal
        shapes = {"bias": (1,), "attention": (2 * HIDDEN,), "out": (2 * HIDDEN,)}
        for way in ("ahead", "back"):
            shapes |= {f"in_{way}": (features, 3 * HIDDEN), f"state_{way}": (HIDDEN, 3 * HIDDEN), f"bias_{way}": (3 * HIDDEN,)}
        return Network({k: draw(0, 0.0 if "bias" in k else 0.3, s).astype(np.float32) for k, s in shapes.items()})

    def read(self, x: np.ndarray, way: str, tape: list | None = None) -> np.ndarray:
        """States (L, N, H) after each word of ``x`` (L, N, F), in reading order."""
        w = self.weights
        inputs = x @ w[f"in_{way}"] + w[f"bias_{way}"]
        state_weights = w[f"state_{way}"]
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((len(x), x.shape[1], HIDDEN), np.float32)
        for t in range(len(x)):
            from_state = h @ state_weights
            gates = sigmoid(inputs[t, :, : 2 * HIDDEN] + from_state[:, : 2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            recalled = from_state[:, 2 * HIDDEN:]
            new = np.tanh(inputs[t, :, 2 * HIDDEN:] + reset * recalled)
            if tape is not None:
                tape.append((h, keep, reset, recalled, new))
            h = new + keep * (h - new)
            states[t] = h
        return states

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of windows ``x`` (L, N, F)."""
        return self.pool(self.states(x))[0]

    def states(self, x: np.ndarray, tapes: tuple[list, list] | None = None) -> np.ndarray:
        ahead = self.read(x, "ahead", tapes and tapes[0])
        back = self.read(x[::-1], "back", tapes and tapes[1])[::-1]
        return np.concatenate([ahead, back], axis=2)

    def pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        weight = states @ w["attention"]
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("ln,lnh->nh", weight, states)
        return sigmoid(pooled @ w["out"] + w["bias"]), weight, pooled

    def gradients(self, x: np.ndarray, label: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean weighted log loss, by back-propagation through time."""
        w, grads = self.weights, {}
        tapes: tuple[list, list] = ([], [])
        states = self.states(x, tapes)
        probability, weight, pooled = self.pool(states)
        error = ((probability - label) * importance / len(label)).astype(np.float32)
        grads["out"], grads["bias"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * w["out"]
        to_weight = np.einsum("nh,lnh->ln", to_pooled, states)
        to_weight = weight * (to_weight - (weight * to_weight).sum(0))
        grads["attention"] = np.einsum("ln,lnh->h", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * w["attention"]
        for way, tape, inputs, to_state in (
            ("ahead", tapes[0], x, to_states[:, :, :HIDDEN]), ("back", tapes[1], x[::-1], to_states[::-1, :, HIDDEN:])
        ):
            by_input, by_state = np.zeros_like(w[f"in_{way}"]), np.zeros_like(w[f"state_{way}"])
            by_bias, carried = np.zeros_like(w[f"bias_{way}"]), np.zeros_like(to_state[0])
            for t in range(len(x) - 1, -1, -1):
                h, keep, reset, recalled, new = tape[t]
                total = to_state[t] + carried
                to_new = total * (1 - keep) * (1 - new**2)
                to_gates = np.concatenate(
                    [total * (h - new) * keep * (1 - keep), to_new * recalled * reset * (1 - reset)], axis=1
                )
                from_state = np.concatenate([to_gates, to_new * reset], axis=1)
                from_input = np.concatenate([to_gates, to_new], axis=1)
                by_input += inputs[t].T @ from_input
                by_bias += from_input.sum(0)
                by_state += h.T @ from_state
                carried = total * keep + from_state @ w[f"state_{way}"].T
            grads |= {f"in_{way}": by_input, f"bias_{way}": by_bias, f"state_{way}": by_state}
        return grads

    def fit(self, x: np.ndarray, label: np.ndarray, epochs: int, seed: int, rate: float = 0.02) -> None:
        """Adam steps over windows ``x`` (L, N, F); both labels weigh the same in all."""
        share = label.mean()
        importance = np.where(label == 1, 0.5 / share, 0.5 / (1 - share))
        order = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            for batch in np.array_split(order.permutation(len(label)), max(1, len(label) // 512)):
                step += 1
                for k, g in self.gradients(x[:, batch], label[batch], importance[batch]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - rate * change).astype(np.float32)


@dataclass
class ToxicityModel:
    words: dict[str, float]
    characters: dict[str, float]
    network: Network
    table: np.ndarray = field(init=False, repr=False)
    memo: Memo = field(init=False, repr=False)

    FEATURES = 3

    def __post_init__(self):
        self.start_memo()

    def __getstate__(self):
        return {"words": self.words, "characters": self.characters, "network": self.network}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.start_memo()

    def start_memo(self) -> None:
        """Row 0 of the table stands for no word."""
        self.memo = Memo(self.add_word, size=2 * REMEMBERED_WORDS)
        self.table = np.zeros((1024, self.FEATURES), np.float32)

    def add_word(self, word: str) -> int:
        row = len(self.memo) + 1
        if row >= len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        characters = [self.characters.get(s, 0.0) for s in sequences(word)]
        self.table[row] = self.words.get(word, 0.0), max(characters), sum(characters) / len(characters)
        return row

    def windows(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some of the texts at a time, the inputs (windows, WINDOW, F) of all their windows and
        where each text's begin."""
        rows, firsts, count = [], [], 0
        for text in texts:
            if len(self.memo) > REMEMBERED_WORDS:
                if rows:
                    yield self.table[np.concatenate(rows)], np.array(firsts)
                    rows, firsts, count = [], [], 0
                self.start_memo()
            found = WORDS.findall(text.lower())
            ids = np.fromiter(map(self.memo.__getitem__, found), np.int32, len(found))
            n = max(1, -(-(len(ids) - STRIDE) // STRIDE))
            padded = np.zeros((n + 1) * STRIDE, np.int32)
            padded[: len(ids)] = ids
            rows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
            firsts.append(count)
            count += n
            if count >= WINDOWS_AT_ONCE:
                yield self.table[np.concatenate(rows)], np.array(firsts)
                rows, firsts, count = [], [], 0
        if rows:
            yield self.table[np.concatenate(rows)], np.array(firsts)

    def score(self, texts: Iterable[str]) -> np.ndarray:
        scores = [np.zeros(0)]
        for x, firsts in self.windows(texts):
            each = [self.network.score(x[i:i + WINDOWS_AT_ONCE].transpose(1, 0, 2)) for i in range(0, len(x), WINDOWS_AT_ONCE)]
            scores.append(np.maximum.reduceat(np.concatenate(each), firsts))
        return np.concatenate(scores)


def train(texts: list[str], toxic: list[int], seed: int = 5, rounds: int = 3) -> ToxicityModel | None:
    """A model from labelled texts, or None if a half of them lacks one of the labels.

    Which window makes a document toxic is not labelled: each round trains on
    the window of each document that the evidence, and later the network, finds
    worst, and for clean documents on another window too.
    """
    half = len(texts) // 2
    halves = [(texts[:half], toxic[:half]), (texts[half:], toxic[half:])]
    if any(len({*labels}) < 2 for _, labels in halves):
        return None
    network = Network.start(ToxicityModel.FEATURES, seed)
    tallies = [(tally(*half, lambda word: (word,)), tally(*half, sequences)) for half in halves]
    readers = [ToxicityModel(evidence(words), evidence(characters), network) for words, characters in tallies]
    label = np.array(halves[1][1] + halves[0][1], np.float32)
    clean = np.flatnonzero(label == 0)
    random = np.random.default_rng(seed)
    for turn in range(rounds):
        worst, other = [], []
        for reader, (unseen, _) in zip(readers, reversed(halves), strict=True):
            for x, firsts in reader.windows(unseen):
                scores = network.score(x.transpose(1, 0, 2)) if turn else x.max((1, 2))
                for a, b in zip(firsts, [*firsts[1:], len(x)], strict=True):
                    worst.append(x[a + scores[a:b].argmax()])
                    other.append(x[random.integers(a, b)])
        x = np.concatenate([np.stack(worst), np.stack(other)[clean]]).transpose(1, 0, 2)
        network.fit(x, np.concatenate([label, label[clean]]), epochs=4, seed=seed + turn)
    words, characters = ({k: one[k] + other[k] for k in one} for one, other in zip(*tallies, strict=True))
    return ToxicityModel(evidence(words), evidence(characters), network)


def held_out(doc_id: str = "doc_id"):
    """Whether a labelled document is kept from training: crc32 of the id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 5000) -> ToxicityModel | None:
    """Trains on ``sample`` labelled documents that are not held out (all, if fewer), drawn by a hash of the id."""
    drawn = (
        labels.filter(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(sample)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(drawn), "doc_id").collect()  # at most ``sample`` documents
    rows.sort(key=lambda r: (hash(r["doc_id"]) * 2654435761 % 2**32, r["doc_id"], r["text"]))
    return train([r["text"] for r in rows], [int(r["toxic"] > 0) for r in rows])


def toxicity_column(documents: DataFrame, model: ToxicityModel | None) -> Column:
    """The toxicity of the column ``text`` of ``documents``, from 0 to 1."""
    if model is None:
        return F.lit(0.0)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts), dtype="float64")

    return toxicity(F.coalesce("text", F.lit("")))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``documents`` with a column ``toxicity``, from 0 to 1; a column of that name is replaced."""
    return documents.withColumn("toxicity", toxicity_column(documents, model))


def drop_toxic(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The ``documents`` that do not count as toxic, with their own columns, whatever their names."""
    return documents.filter(toxicity_column(documents, model) < TOXIC)
