"""Document quality: pooled random-indexing word vectors and a small network.

Every frequent word of the training texts gets a sparse random index vector. A
word's own vector is the sum of the index vectors of its neighbours, so words
that are used alike come to lie close together; rare words share the vector of
their shape (case, digits, length). A document is the mean and the spread of its
words' vectors, the mean likeness of neighbouring index vectors (high where
words repeat themselves) and its length. A two-layer network turns that into a
score, and a temperature fitted on training rows that the network did not learn
from makes the score a calibrated probability.

Fitting uses at most ``rows_per_class`` labelled rows of each label. Scoring
reads every text whole. Null and empty texts score as texts without words. If
only one label was seen, every document gets that label's share.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .training import labelled_sample, sigmoid

TOKEN = re.compile(r"\w+|[^\w\s]+")
VECTOR_SIZE = 48
VOCABULARY_SIZE = 2000
ROWS_PER_CLASS = 6000
# Training tasks; each sends the driver one table of word vectors.
FIT_TASKS = 6


def shape(token: str) -> str:
    """What a rare word looks like: its kind of characters and rough length."""
    kind = ("9" if token.isdigit() else "x" if token.islower() else "X" if token.isupper() and len(token) > 1
            else "Xx" if token.istitle() else "#" if not token[0].isalnum() else "mix")
    return f"\0{kind}{min(len(token), 24) // 4}"


SHAPES = [f"\0{kind}{n}" for kind in ("9", "x", "X", "Xx", "#", "mix") for n in range(7)]


def index_vectors(words: list[str]) -> np.ndarray:
    """A sparse vector of a few +1 and -1 for each word, drawn from the word's own hash."""
    out = np.zeros((len(words), VECTOR_SIZE), np.float32)
    for row, word in zip(out, words):
        draw = np.random.default_rng(zlib.crc32(word.encode()))
        row[draw.choice(VECTOR_SIZE, 6, replace=False)] = draw.choice([-1, 1], 6)
    return out


class Rows(dict):
    """Row of each vocabulary word; other words get the row of their shape and are kept for a while."""

    def __init__(self, words: list[str]):
        super().__init__((w, i) for i, w in enumerate(words))
        self.words = words

    def __missing__(self, token: str) -> int:
        if len(self) > 150_000:
            self.clear()
            self.update((w, i) for i, w in enumerate(self.words))
        self[token] = row = self[shape(token)]
        return row


@dataclass
class QualityModel:
    """Word vectors and network weights; small and of fixed size."""

    words: list[str]
    vectors: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0
    constant: float | None = None

    def pooled(self, texts: list[str], rows: Rows) -> np.ndarray:
        """One feature row for each text."""
        size = len(self.words)
        out = np.zeros((len(texts), 2 * VECTOR_SIZE + 2), np.float32)
        squares = self.vectors ** 2
        for k, text in enumerate(texts):
            tokens = TOKEN.findall(text)
            if not tokens:
                continue
            share = np.bincount(np.fromiter(map(rows.__getitem__, tokens), np.int32, len(tokens)),
                                minlength=size).astype(np.float32) / len(tokens)
            mean = share @ self.vectors
            again = sum(map(str.__eq__, tokens, tokens[1:])) / len(tokens)
            out[k] = [*mean, *np.sqrt(np.maximum(share @ squares - mean ** 2, 0)), again, np.log1p(len(tokens)) / 8]
        return out

    def logits(self, x: np.ndarray) -> np.ndarray:
        centre, scale, w1, b1, w2, b2 = self.layers
        return np.tanh((x - centre) / scale @ w1 + b1) @ w2 + b2

    def score(self, texts: list[str], rows: Rows) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        return sigmoid(self.logits(self.pooled(texts, rows)).astype(float) / self.temperature)


def fit_network(x: np.ndarray, y: np.ndarray, weight: np.ndarray, hidden: int = 24,
                steps: int = 400, rate: float = 0.01, decay: float = 1e-3) -> list[np.ndarray]:
    """Two layers fitted by Adam on the weighted log loss."""
    draw = np.random.default_rng(7)
    centre, scale = x.mean(0), x.std(0) + 1e-3
    z = (x - centre) / scale
    weight = weight / weight.sum()
    p = [draw.normal(0, 1 / np.sqrt(z.shape[1]), (z.shape[1], hidden)), np.zeros(hidden),
         draw.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(())]
    first, second = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for t in range(1, steps + 1):
        h = np.tanh(z @ p[0] + p[1])
        error = weight * (sigmoid(h @ p[2] + p[3]) - y)
        back = error[:, None] * p[2] * (1 - h ** 2)
        for k, g in enumerate((z.T @ back + decay * p[0], back.sum(0), h.T @ error + decay * p[2], error.sum())):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g ** 2
            p[k] = p[k] - rate * (first[k] / (1 - 0.9 ** t)) / (np.sqrt(second[k] / (1 - 0.999 ** t)) + 1e-8)
    return [centre, scale, *p]


def fit_temperature(logits: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """The temperature with the smallest log loss on rows that the network has not seen."""
    def loss(t: float) -> float:
        p = np.clip(sigmoid(logits / t), 1e-9, 1 - 1e-9)
        return -(weight * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum()

    return min(np.geomspace(0.25, 8, 41), key=loss)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column,
                rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Fit on the labelled rows that ``usable`` allows (``labels.quality``, 1 for good)."""
    sample, stands_for = labelled_sample(docs, labels, "quality", usable, rows_per_class)
    sample = sample.repartition(FIT_TASKS)

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(set(TOKEN.findall(text)))
        often = seen.most_common(20 * VOCABULARY_SIZE)
        if often:
            yield pd.DataFrame({"word": [w for w, _ in often], "docs": [n for _, n in often]})

    counts = sample.mapInPandas(count_words, "word string, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    frequent = counts.where("docs > 2").orderBy(F.desc("docs"), "word").limit(VOCABULARY_SIZE)
    words = SHAPES + [r["word"] for r in frequent.collect()]
    indexed = index_vectors(words)

    def add_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = Rows(words), len(words)
        met = np.zeros(size * size, np.int32)
        for batch in batches:
            for text in batch["text"]:
                tokens = TOKEN.findall(text)
                at = np.fromiter(map(rows.__getitem__, tokens), np.int64, len(tokens))
                for step in (1, 2):
                    pairs, n = np.unique(at[:-step] * size + at[step:], return_counts=True)
                    met[pairs] += n.astype(np.int32)
        met = met.reshape(size, size)
        yield pd.DataFrame({"sums": [((met @ indexed) + (met.T @ indexed)).astype("<f4").tobytes()]})

    vectors = np.zeros_like(indexed)
    for r in sample.mapInPandas(add_contexts, "sums binary").toLocalIterator():
        vectors += np.frombuffer(r["sums"], "<f4").reshape(vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-6
    model = QualityModel(words, vectors)

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = Rows(words)
        for batch in batches:
            x = model.pooled(batch["text"].tolist(), rows)
            yield pd.DataFrame({"x": list(x), "label": batch["label"],
                                "fold": [zlib.crc32(t[:4000].encode()) % 5 for t in batch["text"]]})

    rows = sample.mapInPandas(pool, "x array<float>, label int, fold int").toPandas()
    y = rows["label"].to_numpy(float)
    if len(set(y)) < 2:
        model.constant = float(y[0]) if len(y) else 0.5
        return model
    x = np.stack(rows["x"]).astype(float)
    weight = np.array([stands_for[int(v)] for v in y])
    check = (rows["fold"] == 0).to_numpy()
    model.layers = fit_network(x[~check], y[~check], weight[~check])
    if len(set(y[check])) == 2:
        model.temperature = float(fit_temperature(model.logits(x[check]), y[check], weight[check]))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that a text is good; an existing ``out_col`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows = Rows(shared.value.words)
        for texts in batches:
            yield pd.Series(shared.value.score(["" if t is None else t for t in texts], rows), dtype=float)

    return docs.withColumn(out_col, score(F.col(text_col)))
