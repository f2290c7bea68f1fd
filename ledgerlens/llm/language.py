"""Languages of texts, also of texts that mix several.

Every word gets a score for each learned language from its character n-grams. The
script of a word narrows the candidates: a language that doesn't use the script is
out. The best path through the words (Viterbi), in which every change of language
costs a fixed penalty, cuts the text into spans of one language each. The language
that covers the most letters is the document's, and its share of them the score.

Most texts have one language. Where no stretch of other languages can earn back the
penalty, which a bound on running sums shows at once, the path is constant and needs
no search. All other texts of a batch are searched side by side.

A null text and one without letters is ``und`` with score 0 and no spans. If no
language could be learned, every text is. Equal languages go by alphabetical order.
Repeated rows count as they are; further columns stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from .words import MULTIPLIER, mix

# Training texts for each language at most; fitting costs the same at every size of the corpus.
ROWS_PER_LANGUAGE = 1500
FIT_TASKS = 8

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
GRAM_SIZES = (1, 2, 3, 4)
BUCKETS = 1 << 16

# Cost of a change of language, and the most that one word can count, as differences of log-likelihood.
SWITCH_PENALTY = 15.0
WORD_LIMIT = 5.0

# A language uses the scripts that at least this share of its words are written in.
LEAST_SCRIPT_SHARE = 0.02
REMEMBERED_WORDS = 200_000

# First code point of each range and the script written with it; an empty name has no own script.
SCRIPT_STARTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, ""), (0x0B80, "tamil"), (0x0C00, ""), (0x0E00, "thai"),
    (0x0E80, ""), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, ""), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, ""), (0x3040, "kana"), (0x3100, ""), (0x3400, "han"), (0xA000, ""), (0xAC00, "hangul"), (0xD7B0, ""),
    (0xF900, "han"), (0xFB00, ""), (0x20000, "han"), (0x30000, "")]
STARTS = np.array([start for start, _ in SCRIPT_STARTS])
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})
SCRIPT_OF_RANGE = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])

SPAN = "struct<start:int,end:int,lang:string>"


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, bucket) of every character n-gram of the words without case, and the script of each word."""
    words = [w.lower() for w in words]
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]]
    script = SCRIPT_OF_RANGE[np.searchsorted(STARTS, codes[starts + 1], side="right") - 1]
    owner, buckets = [], []
    for size in GRAM_SIZES:
        n = len(codes) - size + 1
        value = np.full(n, size, np.uint64)
        for k in range(size):
            value = value * MULTIPLIER + codes[k:k + n]
        # An n-gram starts at a word's leading space or later and ends by its trailing one.
        first = np.arange(n)
        word = np.minimum(np.searchsorted(ends, first, side="right"), len(words) - 1)
        whole = (first + size - 1 <= ends[word]) & (first < ends[word])
        owner.append(word[whole])
        buckets.append((mix(value[whole]) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owner), np.concatenate(buckets), script


@dataclass
class LanguageModel:
    """Log-likelihood of every n-gram bucket per language, and the scripts of each language."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each language for each word, cut off at ``WORD_LIMIT`` below the best."""
        owner, bucket, script = word_grams(words)
        total = np.stack([np.bincount(owner, self.grams[bucket, k], len(words)) for k in range(len(self.languages))], 1)
        # N-grams overlap, so their sum counts every letter once for each size.
        total /= len(GRAM_SIZES)
        usable = self.scripts[:, script].T
        total[~usable & usable.any(1)[:, None]] = -np.inf
        return np.maximum(total - total.max(1, keepdims=True), -WORD_LIMIT).astype(np.float32)


class WordScores(dict):
    """Number of each word met, and its scores; starts anew when full, which changes no result."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.empty((0, len(model.languages)), np.float32)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def of(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The word scores of each text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.table = self.table[:0]
        numbers = [np.fromiter(map(self.__getitem__, words), np.int32, len(words)) for words in texts]
        if self.new:
            self.table = np.concatenate([self.table, self.model.word_scores(self.new)])
            self.new = []
        return [self.table[at] for at in numbers]


def constant_path(scores: np.ndarray) -> int | None:
    """The best language of the whole text if no path with changes can beat it, else None.

    A path with m stretches of other languages has m changes at least, or m - 1 if it never
    uses this one. So it can't win if no stretch gains more than half the penalty.
    """
    best = int(scores.sum(0, dtype=float).argmax())
    ahead = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=float)
    lowest = np.minimum(np.minimum.accumulate(ahead, axis=0), 0)
    return best if (ahead - lowest).max() <= SWITCH_PENALTY / 2 else None


def best_paths(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Viterbi paths (a language for every word) of several texts, found side by side."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    lengths = np.array([len(texts[k]) for k in order])
    flat = np.concatenate([texts[k] for k in order])
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    size = flat.shape[1]
    came_from = np.zeros(flat.shape, np.int16)
    states = np.arange(size, dtype=np.int16)
    total = flat[starts].astype(float)
    ends = np.zeros(len(order), np.int16)
    active = len(order)
    for step in range(1, lengths[0] + 1):
        still = int(np.searchsorted(-lengths, -step, side="left"))
        ends[still:active] = total[still:active].argmax(1)
        active = still
        if not active:
            break
        now = total[:active]
        top = now.argmax(1)
        switched = now[np.arange(active), top] - SWITCH_PENALTY
        change = switched[:, None] > now
        at = starts[:active] + step
        came_from[at] = np.where(change, top[:, None], states)
        total[:active] = np.where(change, switched[:, None], now) + flat[at]
    paths = [np.empty(0, np.int16)] * len(texts)
    back = np.empty(len(flat), np.int16)
    state = ends.copy()
    for step in range(lengths[0] - 1, -1, -1):
        n = int(np.searchsorted(-lengths, -step, side="left"))
        at = starts[:n] + step
        back[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    for k, start, n in zip(order, starts, lengths):
        paths[k] = back[start:start + n]
    return paths


def label_texts(texts: list[str | None], scores: WordScores) -> list[tuple[str, float, list[dict]]]:
    """(language, score, spans) of each text."""
    languages = scores.model.languages
    words = [WORD.findall(text or "") if languages else [] for text in texts]
    out = [(UNKNOWN, 0.0, [])] * len(texts)
    mixed = []
    for k, found in enumerate(scores.of(words)):
        if not len(found):
            continue
        whole = constant_path(found)
        if whole is None:
            mixed.append((k, found))
        else:
            out[k] = (languages[whole], 1.0, [{"start": 0, "end": len(texts[k]), "lang": languages[whole]}])
    if mixed:
        for (k, _), path in zip(mixed, best_paths([found for _, found in mixed])):
            letters = np.bincount(path, [len(w) for w in words[k]], len(languages))
            top = int(letters.argmax())
            out[k] = (languages[top], float(letters[top] / letters.sum()), spans(texts[k], path, languages))
    return out


def spans(text: str, path: np.ndarray, languages: list[str]) -> list[dict]:
    """Start, end and language of each stretch of words with one language; together they cover the text."""
    changes = np.flatnonzero(np.diff(path)) + 1
    if not len(changes):
        return [{"start": 0, "end": len(text), "lang": languages[path[0]]}]
    places = [m.start() for m in WORD.finditer(text)]
    cuts = [0, *(places[at] for at in changes), len(text)]
    return [{"start": a, "end": b, "lang": languages[path[at]]} for a, b, at in zip(cuts, cuts[1:], [0, *changes])]


def fit_languages(docs: DataFrame, usable: Column, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn the values of ``docs.lang`` from the rows that ``usable`` allows, at most ``rows_per_language`` of each."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = (labelled.select("doc_id", "lang").withColumn("_place", F.row_number().over(order))
              .where(F.col("_place") <= rows_per_language).select("doc_id", "lang").distinct())
    sample = materialize(labelled.select("doc_id", "lang", "text").join(materialize(chosen, 1), ["doc_id", "lang"])
                         .select("lang", "text").repartition(FIT_TASKS))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = [w for text in texts for w in WORD.findall(text)]
                if not words:
                    continue
                _, bucket, script = word_grams(words)
                for kind, values in (("gram", bucket), ("script", script)):
                    value, n = np.unique(values, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "kind": kind, "value": value, "n": n})

    # At most one row for each language and bucket.
    found = (sample.mapInPandas(count, "lang string, kind string, value long, n long")
             .groupBy("lang", "kind", "value").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    grams, scripts = np.zeros((BUCKETS, len(languages))), np.zeros((len(languages), len(SCRIPTS)))
    for (lang, kind), rows in found.groupby(["lang", "kind"]):
        at, value, n = languages.index(lang), rows["value"].to_numpy(int), rows["n"].to_numpy(float)
        if kind == "gram":
            grams[value, at] = n
        else:
            scripts[at, value] = n / n.sum()
    return LanguageModel(languages, np.log((grams + 0.5) / (grams.sum(0) + 0.5 * BUCKETS)).astype(np.float32),
                         scripts >= LEAST_SCRIPT_SHARE)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", out_col: str = "language") -> DataFrame:
    """``docs`` with a struct (lang, score, spans) for a text column; spans are character ranges with their language.

    A column that is already called ``out_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"lang string, score double, spans array<{SPAN}>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shared.value)
        for texts in batches:
            found, part, size = [], [], 0
            for text in texts:
                part.append(text)
                size += len(text or "")
                if size > 1_000_000:
                    found += label_texts(part, scores)
                    part, size = [], 0
            yield pd.DataFrame(found + label_texts(part, scores), columns=["lang", "score", "spans"])

    return docs.withColumn(out_col, label(F.col(text_col)))
