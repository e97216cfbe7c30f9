"""Quality classifier trained without labels.

Several rough labellers each look at one trait of a text and vote good, bad or
abstain.  Expectation maximisation over all documents' votes estimates how
accurate each labeller is, and from that how likely each combination of votes
means a good text.  These likelihoods train a linear scorer over hashed words and
letters, which also judges texts on which the labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.tokens import WHITE_SPACE, Words, slices, words_of

#: Distinct texts that train the scorer, at most: those with the smallest hash of their content.
MAX_TRAINING = 4000
#: Hashed features of the scorer.
FEATURES = 1 << 12
#: Share of good texts that expectation maximisation starts from.
PRIOR = 0.8

#: Traits, and from where on each votes bad and good.  What lies between abstains.
LABELLERS = {
    "symbols": (0.05, 0.005),  # share of symbols among characters
    "capitals": (0.5, 0.1),
    "repeated": (0.6, 0.45),  # share of words that stood before in the text, over its expected share
    "neighbours": (0.1, 0.02),  # share of words equal to the one before
    "ends": (0.5, 0.25),  # share of words that end in a mark
    "length": (-20.0, -60.0),  # words, negated: too short is bad
}
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>!=~^"))
_CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
_MARKS = frozenset(b"!#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values, dtype=np.float64))
    return total[first[1:]] - total[first[:-1]]


def _traits(texts: pa.Array, words: Words) -> np.ndarray:
    """One row for each text, one column for each labeller."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = binary.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.maximum(words.counts, 1)
    owner = words.text
    pairs = np.unique(owner.astype(np.int64) << 32 | words.codes)
    distinct = np.bincount(pairs >> 32, minlength=len(texts))
    again = np.append(False, (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1]))[:len(owner)]
    marked = np.array([w[-1] in _MARKS for w in words.distinct], bool)
    return np.column_stack([
        _sums(_SYMBOLS[data], offsets) / n_bytes, _sums(_CAPITALS[data], offsets) / n_bytes,
        1 - distinct / np.maximum(n_words, 1) ** 0.93, _sums(again, words.first) / n_words,
        _sums(marked[words.codes] if len(owner) else again, words.first) / n_words, -words.counts])


def _votes(traits: np.ndarray) -> np.ndarray:
    """-1 for bad, 1 for good, 0 if the labeller abstains."""
    bad, good = np.array(list(LABELLERS.values())).T
    return (traits <= good).astype(int) - (traits >= bad)


def _pattern(votes: np.ndarray) -> np.ndarray:
    return (votes + 1) @ 3 ** np.arange(votes.shape[1])


def _hashed(words: Words, n_texts: int) -> np.ndarray:
    """Normalised counts of hashed word shapes and words, one row for each text.

    A word's shape is its length, its first and last character's class, and whether
    it is written in capitals."""
    def shape(word: bytes) -> bytes:
        kind = lambda c: b"A" if 65 <= c <= 90 else b"9" if 48 <= c <= 57 else b"a" if c > 96 or c > 127 else bytes([c])
        return kind(word[0]) + kind(word[-1]) + (b"^" if word.isupper() else b"_") + bytes([48 + min(len(word), 12)])

    shapes = pd.util.hash_array(np.array([shape(w) for w in words.distinct] or [b""], object), categorize=False)
    out = np.zeros((n_texts, FEATURES), np.float32)
    if len(words.codes):
        for hashes in (words.distinct_hashes, shapes):
            np.add.at(out, (words.text, (hashes[words.codes] % np.uint64(FEATURES)).astype(int)), 1)
        out = np.sqrt(out / np.maximum(words.counts, 1)[:, None])
    return out


@dataclass
class QualityModel:
    """``good`` is the probability of each vote pattern, ``weights`` the scorer with its bias last."""

    accuracies: dict[str, tuple[float, float]]
    good: dict[int, float]
    weights: np.ndarray


def fit_votes(counts: dict[int, int], rounds: int = 100) -> tuple[dict[str, tuple[float, float]], dict[int, float]]:
    """Expectation maximisation over the counts of all vote patterns.

    Returns each labeller's accuracy on good and on bad texts, where it votes, and
    the probability of a good text for each pattern."""
    patterns = np.array(sorted(counts), np.int64)
    n = np.array([counts[p] for p in patterns.tolist()], float)
    votes = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3  # 0 bad, 1 abstains, 2 good
    one_hot = np.eye(3)[votes]
    good = np.clip(votes.mean(axis=1) / 2, 0.05, 0.95)
    share = PRIOR
    for _ in range(rounds):
        rates = []
        for weight in (good * n, (1 - good) * n):
            seen = np.einsum("p,plv->lv", weight, one_hot) + 0.5
            rates.append(seen / seen.sum(axis=1, keepdims=True))
        logs = [np.einsum("plv,lv->p", one_hot, np.log(r)) for r in rates]
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0] + np.log((1 - share) / share), -50, 50)))
        share = float(np.clip((good * n).sum() / max(n.sum(), 1), 0.01, 0.99))
    accuracy = {name: (float(rates[0][i, 2] / (rates[0][i, 2] + rates[0][i, 0])),
                       float(rates[1][i, 0] / (rates[1][i, 2] + rates[1][i, 0]))) for i, name in enumerate(LABELLERS)}
    return accuracy, dict(zip(patterns.tolist(), good.tolist()))


def _vote_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        texts = part.column("text")
        patterns, n = np.unique(_pattern(_votes(_traits(texts, words_of(texts, WHITE_SPACE, lower=False)))),
                                return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(patterns), pa.array(n)], names=["pattern", "n"])


def train_quality(docs: DataFrame) -> QualityModel:
    """Learn from the texts alone; ``docs`` has text.  Votes of all documents count,
    the scorer is trained on MAX_TRAINING distinct texts with words at most.  An empty
    table gives a model that scores every text 0.5."""
    counts = docs.select("text").mapInArrow(_vote_rows, "pattern long, n long").groupBy("pattern").agg(F.sum("n"))
    counts = {int(p): int(n) for p, n in counts.collect()}
    if not counts:
        return QualityModel({}, {}, np.zeros(FEATURES + 1, np.float32))
    accuracies, good = fit_votes(counts)
    # Texts without words have no features to learn from, and copies add nothing new.
    # The hashes alone show where to cut, so that only the chosen texts move.
    hashed = docs.select("text", F.xxhash64("text").alias("order")).where(F.col("text").rlike(r"[^ \t-\r]"))
    last = hashed.select("order").distinct().orderBy("order").limit(MAX_TRAINING).agg(F.max("order")).first()[0]
    if last is None:
        return QualityModel(accuracies, good, np.zeros(FEATURES + 1, np.float32))
    sample = (hashed.where(F.col("order") <= last).distinct().orderBy("order").limit(MAX_TRAINING)
              .select("text").toPandas())
    texts = pa.array(sample["text"], pa.string())
    words = words_of(texts, WHITE_SPACE, lower=False)
    y = np.array([good[p] for p in _pattern(_votes(_traits(texts, words))).tolist()], np.float32)
    x = np.column_stack([_hashed(words, len(texts)), np.ones(len(texts), np.float32)])
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(300):  # gradient steps with momentum on the logistic loss
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        speed = 0.9 * speed + x.T @ (y - p) / len(x) - 1e-4 * w
        w += speed
    return QualityModel(accuracies, good, w)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Probability that each text is good, from 0 to 1.

    Returns doc_id, votes_good (from the labellers alone), score (from the trained
    scorer) and good (score of 0.5 or more) for each row.  Null texts are empty.
    Texts without words show the scorer nothing, so their score is that of the votes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p.slice(i, 500) for b in batches for p in slices(b) for i in range(0, p.num_rows, 500)):
            texts = part.column("text")
            words = words_of(texts, WHITE_SPACE, lower=False)
            patterns = _pattern(_votes(_traits(texts, words))).tolist()
            votes = np.array([model.good.get(p, 0.5) for p in patterns], float)
            score = 1 / (1 + np.exp(-(_hashed(words, len(texts)) @ model.weights[:-1] + model.weights[-1])))
            score = np.where(words.counts > 0, score, votes)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(votes),
                 pa.array(score.astype(float)), pa.array(score >= 0.5)], names=["doc_id", "votes_good", "score", "good"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, votes_good double, score double, good boolean")
