"""Benchmark decontamination by template canonicalisation.

Texts become templates: numbers, names (capitalised words within a sentence) and
units after numbers turn into placeholders of their type. Words all in capitals are not names. Runs of eight template
words of every document are hash-joined with those of the benchmark items, so a
question is found even when its numbers or names were changed. The values behind
the placeholders must then agree: within one occurrence of the item, equal values must
stand for equal values, and different ones for different ones. A document holds an
item when one occurrence has at least half of the item's runs in this way.

Occurrences are told apart by how far each run has moved from its place in the item.
If all runs that a document and an item share don't agree, they are split where these
distances lie furthest apart, and each part again, until a part agrees or is too small.
So a list of questions of one template is found, and so is an item with words put in.

All runs are also compared word by word without case. That finds copies in capitals or
in lower case, whose names can't be told, and runs of which half or more are
placeholders, which say too little as templates.

Before the join a filter of fixed size, built from the benchmark's runs, passes
only the documents' runs that may be in it; it never loses one. Items shorter than
eight words are looked for as one run, those under four words not at all. Null and
empty texts match nothing. Repeated rows of an item or document change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from .words import REMEMBERED_WORDS, hash_word, plain, windows

RUN_WORDS = 8
LEAST_WORDS = 4
LEAST_SHARE = 0.5
FILTER_BITS = 22

UNITS = {"mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "meters", "metres", "miles", "feet", "inches",
         "grams", "kilograms", "pounds", "litres", "liters", "seconds", "minutes", "hours", "days", "weeks", "months",
         "years", "dollars", "euros", "cents", "percent", "degrees"}
NUMBER, NAME, UNIT = (np.uint64(hash_word(f"<{kind}>")) for kind in ("number", "name", "unit"))
# Sets the hashes of runs compared word by word apart from those of templates.
EXACT = np.uint64(hash_word("<exact>"))
CAPITAL, IS_NUMBER, IS_UNIT, ENDS = 1, 2, 4, 8


class Words(dict):
    """(hash, flags) of each word as typed, packed in one number; bounded in size."""

    def __missing__(self, typed: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        word = plain(typed)
        letters = typed.lstrip("\"'([¿¡")
        flags = (CAPITAL * (letters[:1].isupper() and not letters[1:2].isupper()) | IS_NUMBER * any(map(str.isdigit, word))
                 | IS_UNIT * (word in UNITS) | ENDS * (typed.rstrip("\"')]")[-1:] in (".", "!", "?", ":")))
        self[typed] = packed = (hash_word(word) >> 4 << 4 | flags) if word else 0
        return packed


def template(text: str, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(template hashes, whether each word is a placeholder, hashes of the words themselves)."""
    typed = text.split()
    packed = np.fromiter(map(words.__getitem__, typed), np.uint64, len(typed))
    packed = packed[packed != 0]
    flags, value = packed & np.uint64(15), packed >> np.uint64(4)
    number = (flags & IS_NUMBER) > 0
    starts = np.concatenate([[True], (flags[:-1] & ENDS) > 0])[:len(packed)]
    unit = np.concatenate([[False], number[:-1]])[:len(packed)] & ((flags & IS_UNIT) > 0)
    name = ((flags & CAPITAL) > 0) & ~starts & ~number & ~unit
    return np.select([number, unit, name], [NUMBER, UNIT, NAME], value), number | unit | name, value


def runs_of(text: str, words: Words, sizes: list[int], keep=None) -> Iterator[tuple[int, int, list[int], int]]:
    """(hash, position, values behind the placeholders, run length) of the runs of a text.

    Runs with more words than placeholders come as templates, and all runs word by word.
    With ``keep`` only those that it passes come, the latter without values, as these
    equal the item's.
    """
    hashes, slots, values = template(text, words)
    filled = np.concatenate([[0], np.cumsum(slots)])
    for size in sizes:
        found = windows(hashes, size)
        if not len(found):
            continue
        good = 2 * (filled[size:] - filled[:-size]) < size
        exact = windows(values, size) ^ EXACT
        plainly = np.ones(len(found), bool)
        if keep is not None:
            good, plainly = good & keep(found), keep(exact)
        for at in np.flatnonzero(good):
            inside = slice(at, at + size)
            yield int(found[at].view(np.int64)), int(at), values[inside][slots[inside]].astype(np.int64).tolist(), size
        for at in np.flatnonzero(plainly):
            inside = slice(at, at + size)
            behind = values[inside][slots[inside]].astype(np.int64).tolist() if keep is None else []
            yield int(exact[at].view(np.int64)), int(at), behind, size


def largest_share(matches: list[np.ndarray], runs: int, least_share: float) -> float:
    """Share of an item's runs in its best occurrence whose values agree; 0 if none reaches ``least_share``.

    A match is its distance from the run's place in the item, that place, the values of
    the item and as many of the document.
    """
    best, open_ = 0.0, [sorted(matches, key=lambda m: m[0])]
    while open_:
        part = open_.pop()
        share = len({m[1] for m in part}) / runs
        if share < least_share or share <= best:
            continue
        pairs = {pair for m in part if len(m) > 2 for pair in zip(*m[2:].reshape(2, -1).tolist())}
        if len(pairs) == len({known for known, _ in pairs}) == len({met for _, met in pairs}):
            best = share
            continue
        gaps = np.diff([m[0] for m in part])
        if gaps.any():
            cuts = [0, *(np.flatnonzero(gaps == gaps.max()) + 1), len(part)]
            open_ += [part[a:b] for a, b in zip(cuts, cuts[1:])]
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which documents hold which benchmark items: (``id_col``, ``item_col``, share of the item's runs found)."""
    def item_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words()
        for batch in batches:
            out = []
            for item, text in zip(batch["item"], batch["text"]):
                n = len(template(text, words)[0])
                if n >= LEAST_WORDS:
                    out += [(item, *run) for run in runs_of(text, words, [min(n, RUN_WORDS)])]
            yield pd.DataFrame(out, columns=["item", "hash", "place", "known", "size"])

    items = (benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
             .where("text is not null and item is not null")
             .mapInPandas(item_runs, "item long, hash long, place int, known array<long>, size int"))
    items = materialize(items.dropDuplicates(["item", "hash", "place"]))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    slots = F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("slot")
    filled = np.zeros(1 << FILTER_BITS, bool)
    filled[[r["slot"] for r in items.select(slots).distinct().toLocalIterator()]] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(filled))

    def doc_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, known = Words(), np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            out = [(doc, found, at, values) for doc, text in zip(batch["doc"], batch["text"])
                   for found, at, values, _ in runs_of(text, words, sizes,
                                                       lambda h: known[h >> np.uint64(64 - FILTER_BITS)])]
            yield pd.DataFrame(out, columns=["doc", "hash", "at", "met"])

    runs = (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
            .mapInPandas(doc_runs, "doc long, hash long, at int, met array<long>"))
    match = F.concat(F.array((F.col("at") - F.col("place")).cast("long"), F.col("place").cast("long")), "known",
                     F.when(F.size("met") == 0, F.col("known")).otherwise(F.col("met")))
    totals = items.groupBy("item").agg(F.count_distinct("place").alias("runs"))
    shared_runs = (runs.join(items, "hash").groupBy("doc", "item").agg(F.collect_list(match).alias("matches"))
                   .join(totals, "item"))

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            share = [largest_share(m, n, least_share) for m, n in zip(batch["matches"], batch["runs"])]
            yield batch[["doc", "item"]].assign(share=share)

    return (shared_runs.mapInPandas(judged, "doc long, item long, share double").where("share > 0")
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "share"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(materialize(find_leaks(docs, benchmark, id_col=id_col).select(id_col).distinct()), id_col, "left_anti")
