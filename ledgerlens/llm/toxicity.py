"""Toxicity: a weighted lexicon matched by Aho-Corasick in disguise-proof text.

Folding turns a text into plain lower-case letters: look-alike letters of other
alphabets, accents, full-width forms and digits or signs written for letters
become the letters that they stand for, invisible characters vanish, and all
else becomes a space. Lexicon entries are word beginnings. One pass of an
Aho-Corasick automaton finds all of them; an exception phrase that starts at the
same word cancels a match. The weights found, taken alone and in proportion to
the text's length, give the score through a logistic regression.

A short list of common insults is built in. More entries, such as other
languages' words, are learned from at most ``rows_per_class`` labelled rows of
each label: word beginnings that are much more frequent in toxic texts, taken
one by one as long as they explain toxic texts that no earlier entry does.
Scoring reads every text whole. Null and empty texts score as texts without
matches.
"""

from __future__ import annotations

import heapq
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .training import fit_logistic, labelled_sample, sigmoid

# Insults known before any training, as whole beginnings of words.
INSULTS = ["idiot", "moron", "scum", "stupid", "loser", "pathetic", "worthless", "disgusting", "dumbass", "bastard",
           "arschloch", "dummkopf", "connard", "salaud", "imbecile", "estupido", "gilipollas", "pendejo"]
# Harmless phrases that begin with an entry.
EXCEPTIONS = ["idiot proof", "scumble", "stupid easy", "loser bracket", "clown fish", "clownfish", "trash can",
              "trash bin", "trash bag", "trash collection"]
# Letters of other alphabets that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁɡαβγεικνορτυχω", "abekmhopctyxijsdgabyeikvoptuxw")) | {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "€": "e", "ß": "ss", "ı": "i",
    "ł": "l", "ø": "o", "đ": "d"}
ROWS_PER_CLASS = 3000
BUILT_IN_WEIGHT = 3.0


class Folding(dict):
    """A translation table that works out each character when it first meets it."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        if char not in LOOK_ALIKES and char != "":
            char = "".join(c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c))
        folded = "".join(LOOK_ALIKES.get(c, c if c.isalpha() else "" if unicodedata.category(c) in ("Cf", "Mn", "Me")
                                         else " ") for c in char)
        self[code] = folded
        return folded


FOLDING = Folding()


def fold(text: str) -> str:
    """Letters and spaces only; see the module's description."""
    return text.translate(FOLDING)


def beginnings(words: set[str]) -> set[str]:
    """Beginnings of 4 to 12 letters."""
    return {w[:n] for w in words for n in range(4, min(len(w), 12) + 1)}


def learn_lexicon(toxic: list[set[str]], clean: list[set[str]], least_docs: int = 3,
                  least_ratio: float = 20.0) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log odds.

    Takes the words of each text. An entry must occur in ``least_docs`` toxic texts
    that no earlier entry explains, and be ``least_ratio`` times as frequent in
    toxic texts as in clean ones. Of beginnings that explain the same texts the
    longest is taken.
    """
    holders: dict[str, list[int]] = {}
    for k, words in enumerate(toxic):
        for term in beginnings(words):
            holders.setdefault(term, []).append(k)
    holders = {t: ks for t, ks in holders.items() if len(ks) >= least_docs}
    in_clean: Counter[str] = Counter()
    for words in clean:
        in_clean.update(beginnings(words) & holders.keys())
    ratio = {t: (len(ks) / max(len(toxic), 1)) / ((in_clean[t] + 0.5) / max(len(clean), 1)) for t, ks in holders.items()}
    waiting = [(-len(ks), -len(t), t) for t, ks in holders.items() if ratio[t] >= least_ratio]
    heapq.heapify(waiting)
    explained: set[int] = set()
    lexicon: dict[str, float] = {}
    while waiting:
        claimed, length, term = heapq.heappop(waiting)
        left = [k for k in holders[term] if k not in explained]
        if len(left) < least_docs:
            continue
        if len(left) < -claimed:
            heapq.heappush(waiting, (-len(left), length, term))
            continue
        explained.update(left)
        lexicon[term] = float(np.log(ratio[term]))
    return lexicon


@dataclass
class ToxicityModel:
    """The lexicon and the weights of the regression on the matches; small."""

    lexicon: dict[str, float]
    weights: np.ndarray

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.lexicon.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase in EXCEPTIONS:
            found.add_word(f" {phrase}", (len(phrase), 0.0))
        found.make_automaton()
        return found


def match_features(text: str, matcher: ahocorasick.Automaton) -> tuple[float, float]:
    """Weight of all matches and weight per hundred words, both as logarithms.

    Of the matches that start at one word the longest counts.
    """
    folded = " " + " ".join(fold(text).split())
    at: dict[int, tuple[int, float]] = {}
    for end, (length, weight) in matcher.iter(folded):
        if length > at.get(end - length, (0, 0.0))[0]:
            at[end - length] = (length, weight)
    total = sum(w for _, w in at.values())
    return np.log1p(total), np.log1p(100 * total / (folded.count(" ") + 20))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column,
                 rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Learn lexicon and weights from the labelled rows that ``usable`` allows (``labels.toxic``, 1 for toxic).

    Without toxic or without clean rows only the built-in list is used, with fixed weights.
    """
    sample, stands_for = labelled_sample(docs, labels, "toxic", usable, rows_per_class)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"words": [" ".join(set(fold(t).split())) for t in batch["text"]],
                                "label": batch["label"]})

    rows = sample.mapInPandas(words, "words string, label int").dropDuplicates(["words"]).toPandas()
    sets = {v: [set(w.split()) for w in rows.loc[rows["label"] == v, "words"]] for v in (0, 1)}
    model = ToxicityModel(dict.fromkeys(INSULTS, BUILT_IN_WEIGHT), np.array([1.5, 1.0, -3.0]))
    if not sets[0] or not sets[1]:
        return model
    model.lexicon |= learn_lexicon(sets[1], sets[0])

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = model.matcher()
        for batch in batches:
            found = [match_features(t, matcher) for t in batch["text"]]
            yield pd.DataFrame({"total": [a for a, _ in found], "rate": [b for _, b in found], "label": batch["label"]})

    rows = sample.mapInPandas(features, "total double, rate double, label int").toPandas()
    weight = rows["label"].map(stands_for).to_numpy(float)
    model.weights = fit_logistic(rows[["total", "rate"]].to_numpy(float), rows["label"].to_numpy(float), weight, 0.5)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that a text is toxic; an existing ``out_col`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher, weights = shared.value.matcher(), shared.value.weights
        for texts in batches:
            x = np.array([match_features(t or "", matcher) for t in texts], float).reshape(-1, 2)
            yield pd.Series(sigmoid(x @ weights[:-1] + weights[-1]), dtype=float)

    return docs.withColumn(out_col, score(F.col(text_col)))
