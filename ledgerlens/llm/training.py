"""Shared parts of the text classifiers: training rows and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.materialize import materialize


def text_checksum(col: Column) -> Column:
    """CRC-32 of a value written as text, by which rows are held out."""
    return F.crc32(col.cast("string").cast("binary"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column,
                    rows_per_class: int) -> tuple[DataFrame, dict[int, float]]:
    """Texts to fit a classifier on, at most ``rows_per_class`` for each label 0 and 1.

    ``usable`` says which rows of ``labels`` may be used at all. Rows are taken in
    the order of a hash of their id. Returns (text, label) and, per label, how many
    labelled rows each chosen row stands for. Rows without a label or text are left
    out; a document labelled twice takes the larger label.
    """
    each = (labels.where(usable & F.col(label_col).isin(0, 1)).groupBy("doc_id")
            .agg(F.max(label_col).cast("int").alias("label")))
    totals = {r["label"]: r["count"] for r in each.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        part = each.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    sample = materialize(texts.join(materialize(chosen, 1), "doc_id").select("text", "label"))
    return sample, {k: max(1.0, n / rows_per_class) for k, n in totals.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1.0,
                 steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last one is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.ones(len(x)) if weight is None else weight
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ beta)
        curve = weight * np.maximum(p * (1 - p), 1e-6)
        step = np.linalg.solve((x * curve[:, None]).T @ x + np.diag(ridge), x.T @ (weight * (y - p)) - ridge * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta
