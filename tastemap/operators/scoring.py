"""Distributed batch sentiment scoring with a pluggable model.

A *scorer factory* is a picklable zero-argument callable that loads a model
and returns a function from a list of texts to ``(labels, scores)``: the top
label of each text and that label's confidence.  :func:`classify_text` ships
the factory to the executors, calls it once per Python worker (the loaded
model is cached in the worker process and reused by later tasks), and feeds
it Arrow batches through ``mapInPandas``.  Rows are never dropped or repeated:
NULL or empty texts get NULL label and score without reaching the model.

The library ships an offline lexicon scorer so the jobs run without model
weights.  It is a stand-in with the same kind of output as a binary
transformer classifier (``LABEL_1`` positive, confidence 0.5 to 1); it does
not reproduce any transformer's predictions.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.functions.sentiment import POSITIVE_LABEL

Scorer = Callable[[Sequence[str]], tuple[Sequence[str], Sequence[float]]]
ScorerFactory = Callable[[], Scorer]

NEGATIVE_LABEL = "LABEL_0"
MAX_CHARS = 512

# Opinion words of the offline lexicon scorer.
POSITIVE_WORDS = [
    "amazing", "awesome", "best", "cozy", "delicious", "excellent", "fantastic", "fair",
    "favorite", "fresh", "friendly", "generous", "good", "great", "helpful", "incredible",
    "love", "loved", "lovely", "nice", "perfect", "recommend", "recommended", "tasty",
    "attentive", "wonderful", "worth", "yummy", "excelente", "gut", "bien", "bueno", "sehr",
]
NEGATIVE_WORDS = [
    "awful", "bad", "bland", "burnt", "cold", "dirty", "disappointing", "disappointed",
    "expensive", "greasy", "horrible", "hungry", "mediocre", "overpriced", "poor", "rude",
    "salty", "slow", "soggy", "stale", "terrible", "worst", "wait", "waited", "never",
    "hard", "noisy", "cramped", "malo", "schlecht",
]
NEGATIONS = ["not", "no", "never", "nor"]

_TOKEN = regex.compile(r"[\p{L}\p{N}_]+")


def _tokens(text: str) -> list[str]:
    return [t.lower() for t in _TOKEN.findall(text)]


def _decide(pos: int, neg: int) -> tuple[str, float]:
    p = (pos + 1.0) / (pos + neg + 2.0)
    return (POSITIVE_LABEL, p) if p >= 0.5 else (NEGATIVE_LABEL, 1.0 - p)


class LexiconScorer:
    """Counts positive and negative words: p = (pos + 1) / (pos + neg + 2);
    ``LABEL_1`` with confidence p when p >= 0.5, else ``LABEL_0`` with 1 - p."""

    def __init__(self, negation_aware: bool = False):
        self.pos = frozenset(POSITIVE_WORDS)
        self.neg = frozenset(NEGATIVE_WORDS)
        self.negations = frozenset(NEGATIONS)
        self.negation_aware = negation_aware

    def __call__(self, texts: Sequence[str]) -> tuple[list[str], list[float]]:
        labels, scores = [], []
        for text in texts:
            pos = neg = 0
            prev = None
            for t in _tokens(text):
                flip = self.negation_aware and prev in self.negations
                if t in self.pos:
                    if flip:
                        neg += 1
                    else:
                        pos += 1
                elif t in self.neg:
                    if flip:
                        pos += 1
                    else:
                        neg += 1
                prev = t
            label, score = _decide(pos, neg)
            labels.append(label)
            scores.append(score)
        return labels, scores


def lexicon_scorer() -> Scorer:
    """Factory of the plain lexicon scorer."""
    return LexiconScorer()


def negation_lexicon_scorer() -> Scorer:
    """Factory of the lexicon scorer that flips a word preceded by a negation."""
    return LexiconScorer(negation_aware=True)


#: Words that decide the quick keyword score.
GOOD_KEYWORDS = ["great", "love", "amazing", "delicious", "perfect"]
BAD_KEYWORDS = ["not", "bland", "cold", "rude", "terrible"]


def keyword_scorer() -> Scorer:
    """Factory of a quick scorer for cleaned text: a few telling words, split at spaces."""
    def score(texts: Sequence[str]) -> tuple[list[str], list[float]]:
        found = [Counter(text.split(" ")) for text in texts]
        decided = [_decide(sum(f[w] for w in GOOD_KEYWORDS), sum(f[w] for w in BAD_KEYWORDS)) for f in found]
        return [label for label, _ in decided], [confidence for _, confidence in decided]
    return score


DEFAULT_SCORERS: dict[str, ScorerFactory] = {
    "lexicon": lexicon_scorer,
    "lexicon_negation": negation_lexicon_scorer,
}


def lexicon_columns(text: Column) -> tuple[Column, Column]:
    """The plain lexicon scorer as native expressions: (label, score).

    Gives exactly the batch scorer's output and lets a caller score without
    leaving the JVM when the lexicon model is the one wanted.
    """
    tokens = F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}_]+)"), 1),
                         lambda t: F.lower(t))
    pos_words = F.array(*[F.lit(w) for w in POSITIVE_WORDS])
    neg_words = F.array(*[F.lit(w) for w in NEGATIVE_WORDS])
    pos = F.size(F.filter(tokens, lambda t: F.array_contains(pos_words, t)))
    neg = F.size(F.filter(tokens, lambda t: F.array_contains(neg_words, t)))
    p = (pos + F.lit(1.0)) / (pos + neg + F.lit(2.0))
    usable = text.isNotNull() & (text != "")
    label = F.when(usable, F.when(p >= 0.5, F.lit(POSITIVE_LABEL)).otherwise(F.lit(NEGATIVE_LABEL)))
    score = F.when(usable, F.when(p >= 0.5, p).otherwise(F.lit(1.0) - p))
    return label, score


# ------------------------------------------------------------ batch inference

_LOADED: dict[str, Scorer] = {}


def _model(key: str, factory: ScorerFactory) -> Scorer:
    """The factory's model, loaded once per Python worker process.

    ``key`` is a hash of the pickled factory: two lambdas share a name, but not this.
    """
    model = _LOADED.get(key)
    if model is None:
        model = factory()
        _LOADED[key] = model
    return model


def classify_text(df: DataFrame, text_col: str, scorer: ScorerFactory = lexicon_scorer,
                  label_col: str = "labels", score_col: str = "scores",
                  max_chars: int = MAX_CHARS, batch_size: int = 512) -> DataFrame:
    """Adds the model's top label and confidence for the first ``max_chars``
    characters of ``text_col``.

    Output equals the scorer applied row by row, whatever the batching or
    partitioning.  NULL or empty text gives NULL label and score.
    """
    out_schema = T.StructType(df.schema.fields + [
        T.StructField(label_col, T.StringType(), True),
        T.StructField(score_col, T.DoubleType(), True)])

    key = hashlib.sha256(cloudpickle.dumps(scorer)).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(key, scorer)
        for pdf in batches:
            texts = pdf[text_col]
            usable = texts.notna() & (texts.astype("string").str.len() > 0)
            labels = pd.Series([None] * len(pdf), index=pdf.index, dtype="object")
            scores = pd.Series([None] * len(pdf), index=pdf.index, dtype="float64")
            idx = pdf.index[usable.fillna(False).to_numpy(dtype=bool)]
            for start in range(0, len(idx), batch_size):
                chunk = idx[start:start + batch_size]
                got_labels, got_scores = model([t[:max_chars] for t in texts.loc[chunk]])
                labels.loc[chunk] = list(got_labels)
                scores.loc[chunk] = [float(s) for s in got_scores]
            yield pdf.assign(**{label_col: labels, score_col: scores})

    return df.mapInPandas(run, out_schema)
