"""Toxicity by a support vector machine over a subsequence string kernel.

Two words are alike if they share letter subsequences, with gaps counting less,
so an insult with inserted or missing characters stays close to the plain one.
A few landmark words span the kernel's feature space (Nystroem's method), which
makes the machine a short sum over landmarks.  A text is judged by its worst
words.  The labels of whole texts are all that training needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.columns import ascii_lower, words
from tastemap.llm.tokens import WHITE_SPACE, slices, words_of
from tastemap.session import materialize

#: Labelled texts used for training, at most: those with the smallest hash of their id.
MAX_LABELLED = 6000
LANDMARKS = 48
#: Letters in a shared subsequence, and the weight of each letter it spans.
LETTERS, DECAY = 3, 0.6
#: Stands before each word, so that subsequences at its start count apart from others.
START = b"^"
#: Words longer than this are judged in overlapping pieces.
PIECE = 24
#: Word scores that a worker keeps.
CACHED = 1 << 21

#: Words that score higher are counted as bad.
BAD_WORD = 0.5
N_FEATURES = 4

_MARKS = bytes(c for c in range(128) if not chr(c).isalnum())


def _matrix(texts: list[bytes], fill: int) -> np.ndarray:
    """One column for each word, padded to the longest."""
    width = max(map(len, texts), default=0)
    return np.frombuffer(b"".join(t.ljust(width, bytes([fill])) for t in texts), np.uint8).reshape(-1, width).T


def _alike(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gap-weighted subsequence kernel of each column of ``left`` with that of ``right``."""
    n, m = left.shape[1], len(right)
    state = np.zeros((LETTERS, m + 1, n), np.float32)
    state[0] = 1
    total = np.zeros(n, np.float32)
    for letter in left:
        match = (right == letter) * np.float32(DECAY * DECAY)
        total += np.einsum("kn,kn->n", match, state[LETTERS - 1, :m])
        for i in range(LETTERS - 1, 0, -1):
            run = np.zeros(n, np.float32)
            for k in range(m):
                run = run * np.float32(DECAY) + match[k] * state[i - 1, k]
                state[i, k + 1] = state[i, k + 1] * np.float32(DECAY) + run
    return total


def _letters(texts: list[bytes]) -> np.ndarray:
    """The set of letters of each word as bits."""
    if not texts:
        return np.empty(0, np.uint32)
    chars = _matrix(texts, 0)
    return np.bitwise_or.reduce(np.where(chars > 0, np.uint32(1) << (chars & 31).astype(np.uint32), 0), axis=0)


def string_kernel(texts: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Similarity from 0 to 1 of each word with each landmark; 0 if they share fewer
    than two thirds of the landmark's letters."""
    out = np.zeros((len(texts), len(landmarks)), np.float32)
    if not texts:
        return out
    letters, marks = _letters(texts), _letters(landmarks)
    near = 3 * np.bitwise_count(letters[:, None] & marks[None, :]) >= 2 * np.bitwise_count(marks)[None, :]
    sizes = np.array([len(t) for t in texts])
    near &= (sizes >= LETTERS)[:, None]
    own = np.zeros(len(texts), np.float32)
    used = near.any(axis=1)
    for low in range(0, PIECE + 1, 4):  # words of like length together
        group = np.flatnonzero(used & (sizes > low) & (sizes <= low + 4))
        for at in (group[i:i + 20000] for i in range(0, len(group), 20000)):
            own[at] = _alike(_matrix([texts[i] for i in at], 0), _matrix([texts[i] for i in at], 1))
            for j, landmark in enumerate(landmarks):
                some = at[near[at, j]]
                if len(some):
                    right = np.broadcast_to(np.frombuffer(landmark, np.uint8)[:, None], (len(landmark), len(some)))
                    out[some, j] = _alike(_matrix([texts[i] for i in some], 0), right)
    base = _alike(_matrix(landmarks, 0), _matrix(landmarks, 1))
    return out / np.sqrt(np.maximum(own, 1e-12)[:, None] * base[None, :])


def _pieces(word: bytes) -> list[bytes]:
    word = START + word.translate(None, _MARKS)
    return [word[i:i + PIECE] for i in range(0, max(len(word) - PIECE // 2, 1), PIECE // 2)] if len(word) > PIECE else [word]


@dataclass
class ToxicityModel:
    """``weights`` and ``bias`` score a word; ``text_weights`` turn word scores into a probability."""

    landmarks: list[bytes]
    weights: np.ndarray
    bias: float
    text_weights: np.ndarray = field(default_factory=lambda: np.zeros(N_FEATURES))
    _known: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    _scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.float32))

    def word_scores(self, distinct: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Above 0 for words like insults.  Scores are kept by hash for later texts."""
        at = np.minimum(np.searchsorted(self._known, hashes), max(len(self._known) - 1, 0))
        new = self._known[at] != hashes if len(self._known) else np.ones(len(hashes), bool)
        if new.any():
            pieces = [_pieces(w) for w in distinct[new]]
            flat = string_kernel([p for ps in pieces for p in ps], self.landmarks) @ self.weights + self.bias
            firsts = np.cumsum([0] + [len(ps) for ps in pieces[:-1]])
            scores = np.maximum.reduceat(flat, firsts).astype(np.float32)
            if len(self._known) > CACHED:
                self._known, self._scores = self._known[:0], self._scores[:0]
            known, values = np.append(self._known, hashes[new]), np.append(self._scores, scores)
            order = np.argsort(known)
            self._known, self._scores = known[order], values[order]
            if len(known) - new.sum() == 0 and not new.all():  # the rest was dropped with the old scores
                return self.word_scores(distinct, hashes)
        return self._scores[np.searchsorted(self._known, hashes)]

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text: its worst word's score, the number of bad words (up to 4),
        the log of their share, and 1."""
        found = words_of(texts, WHITE_SPACE, lower=True)
        out = np.zeros((len(texts), N_FEATURES))
        out[:, 0], out[:, -1] = -1, 1
        full = np.flatnonzero(found.counts)
        if len(full):
            scores = self.word_scores(found.distinct, found.distinct_hashes)[found.codes]
            out[full, 0] = np.clip(np.maximum.reduceat(scores, found.first[full]), -1, 1)
            bad = np.add.reduceat((scores > BAD_WORD).astype(float), found.first[full])
            out[full, 1], out[full, 2] = np.minimum(bad, 4), np.log1p(200 * bad / found.counts[full])
        return out

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-features @ self.text_weights))


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps on the active rows."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        active = y * (x @ w) < 1
        a = x[active] * weight[active][:, None]
        new = np.linalg.solve(a.T @ x[active] + penalty * np.eye(len(w)), a.T @ y[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression; the rarer class counts more, by the root of the ratio."""
    w = np.zeros(x.shape[1])
    weight = np.where(y > 0, np.sqrt((len(y) - y.sum() + 1) / (y.sum() + 1)), 1.0)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (weight * (y - p)) - 0.01 * w)
    return w


def _feature_rows(model: ToxicityModel, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            found = model.features(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in columns), pa.array(list(found), pa.list_(pa.float64())),
                 pa.array(model.probability(found))], names=[*columns, "features", "score"])
    return run


def _letters_only(texts: Iterable[str], counts: Iterable[int]) -> dict[bytes, int]:
    """Words without marks, long pieces apart, and how often they stand in texts."""
    found: dict[bytes, int] = {}
    for word, count in zip(texts, counts):
        for piece in _pieces(word.encode()):
            if len(piece) > LETTERS:
                found[piece] = found.get(piece, 0) + count
    return found


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from texts labelled as a whole.

    ``labelled`` has text and toxic (0 or 1; null is left out), MAX_LABELLED rows at
    most.  Words that stand mostly in toxic texts are examples of insults, the usual
    words of the others are counter-examples.  Without toxic texts, or without such
    words, all texts score the same.
    """
    labelled = labelled.where(F.col("toxic").isNotNull())
    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = n.get(1, 0), n.get(0, 0)
    counts = (labelled.select("toxic", F.explode(F.array_distinct(words(ascii_lower(F.col("text"))))).alias("word"))
              .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"),
                                   F.count_if(F.col("toxic") == 0).alias("good")))
    lift = (F.col("bad") / max(bad, 1)) / ((F.col("good") + 0.5) / max(good, 1))
    insults = (counts.where((F.col("bad") >= max(3, bad // 65)) & (lift > 8))
               .orderBy(F.desc("bad"), "word").limit(4 * LANDMARKS).toPandas())
    usual = counts.where(F.col("good") > F.col("bad")).orderBy(F.desc("good"), "word").limit(30000).toPandas()
    insulting, usual_words = _letters_only(insults["word"], insults["bad"]), _letters_only(usual["word"], usual["good"])
    usual_words = {w: count for w, count in usual_words.items() if w not in insulting}
    model = ToxicityModel([b"###"], np.zeros(1), -1.0)
    if insulting and usual_words:
        weight = np.concatenate([np.sqrt(list(w.values())) for w in (insulting, usual_words)])
        n_bad, insulting = len(insulting), list(insulting)
        near, chosen = string_kernel(insulting, insulting), []
        for i in range(len(insulting)):  # most frequent first, none much like an earlier one
            if len(chosen) < LANDMARKS and (near[i, chosen] < 0.7).all():
                chosen.append(i)
        landmarks = [insulting[i] for i in chosen]
        among = near[np.ix_(chosen, chosen)]
        values, vectors = np.linalg.eigh((among + among.T) / 2)
        root = vectors / np.sqrt(np.maximum(values, 0.05))
        x = string_kernel(insulting + list(usual_words), landmarks) @ root
        y = np.where(np.arange(len(x)) < n_bad, 1.0, -1.0)
        weight *= len(y) / np.where(y > 0, 4 * weight[:n_bad].sum(), 4 / 3 * weight[n_bad:].sum())
        w = _svm(np.column_stack([x, np.ones(len(x))]), y, weight)
        model = ToxicityModel(landmarks, root @ w[:-1], float(w[-1]))
    rows = labelled.select("text", "toxic").mapInArrow(
        _feature_rows(model, ["toxic"]), "toxic int, features array<double>, score double").toPandas()
    if len(rows):
        model.text_weights = _logistic(np.stack(rows["features"]), rows["toxic"].to_numpy(float))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """Texts of up to ``most`` labelled documents, the same in every run; written once."""
    some = (labels.where(F.col("toxic").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
            .select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic")))
    return materialize(docs.select("doc_id", "text").join(F.broadcast(some), F.col("doc_id") == F.col("label_id"))
                       .select("doc_id", "text", "toxic"), "labelled-texts")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each text is toxic, from 0 to 1.  Returns doc_id and score for
    each row; texts that are null or empty have no bad words."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _feature_rows(model, ["doc_id"]), f"doc_id {kind}, features array<double>, score double").drop("features")
