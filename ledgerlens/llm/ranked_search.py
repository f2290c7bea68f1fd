"""The best documents for each of many short texts, ranked by the terms that they share.

A term is rarer, and so worth more, the fewer documents hold it. Repeats of a term in
a document add less and less, and long documents need more of them. All scores are
whole numbers, so the order is exact; equal scores go to the smaller doc_id.

The search walks two trees at once. One groups items with common terms, the other the
documents of a task. A group of documents knows the most that each term gives in any
of them, a group of items the terms that any of them has. Together they bound the
score of every pair of members. If the bound is below the weakest kth score of the
group's items, no pair is looked at. The kth scores of a first, small part of the
documents go along to all tasks, so that little is kept that can't be in the result.

Items are searched in blocks of bounded size against all documents. Documents without
text have no terms; they and documents without doc_id are never found. Items without
id are left out; several rows of one id are one item with the terms of all. Repeated
document rows count, and are found, as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize

ITEM_BLOCK = 1000
FIRST_PART = 64
GROUP = 16
MATRIX_CELLS = 4_000_000
LEAF_ITEMS = 1

# Terms are runs of letters and digits, of which only A-Z lose their case, and of all characters beyond ASCII.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
FOUND = "item_id long, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in order, with repeats."""
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class ItemGroup:
    """Items, the terms that any of them has, and the smaller groups that they fall into."""

    items: np.ndarray
    terms: np.ndarray
    parts: list["ItemGroup"] = field(default_factory=list)


def group_items(terms: list[np.ndarray], n_terms: int) -> ItemGroup:
    """Halve the items again and again, each time between the two that have least in common."""
    has = np.zeros((len(terms), n_terms), bool)
    for k, own in enumerate(terms):
        has[k, own] = True

    def group(items: np.ndarray) -> ItemGroup:
        found = ItemGroup(items, np.flatnonzero(has[items].any(0)))
        if len(items) > LEAF_ITEMS:
            first = terms[items[0]]
            other = terms[items[has[items][:, first].sum(1).argmin()]]
            nearer = has[items][:, first].sum(1) - has[items][:, other].sum(1).astype(int)
            order = items[np.argsort(-nearer, kind="stable")]
            found.parts = [group(order[:len(order) // 2]), group(order[len(order) // 2:])]
        return found

    return group(np.arange(len(terms)))


@dataclass
class Question:
    """A block of items with all that a task needs to rank documents for them."""

    ids: list[int]
    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    all_terms: int
    least: np.ndarray


class Ranking:
    """The k best documents so far for every item."""

    def __init__(self, question: Question, k: int):
        self.question, self.k = question, k
        self.root = group_items(question.terms, len(question.weights))
        self.weakest = question.least.copy()
        self.scores = [np.empty(0, np.int64)] * len(question.ids)
        self.docs = [np.empty(0, np.int64)] * len(question.ids)

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, terms: list[np.ndarray], times: list[np.ndarray]) -> None:
        """Rank some documents, given their numbers of terms and, for the items' terms, how often each occurs."""
        q = self.question
        if not len(doc_ids) or not len(q.weights):
            return
        row = np.repeat(np.arange(len(doc_ids)), [len(t) for t in terms])
        term, tf = np.concatenate(terms).astype(np.int64), np.concatenate(times).astype(np.int64)
        spread = 10 + 90 * lengths * q.documents // q.all_terms
        worth = np.zeros((len(doc_ids), len(q.weights)), np.int64)
        worth[row, term] = q.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * spread[row]))
        # Neighbours in the tree should share terms: sort by the part of the items that a document suits best.
        parts = [p for half in self.root.parts for p in half.parts or [half]]
        suits = np.stack([worth[:, p.terms].sum(1) for p in parts or [self.root]], 1)
        order = np.lexsort((suits.max(1), suits.argmax(1)))
        levels = [worth[order]]
        while len(levels[-1]) > GROUP:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), GROUP)))
        self._visit(levels, len(levels) - 1, np.arange(len(levels[-1])), self.root, doc_ids[order])

    def _visit(self, levels: list[np.ndarray], level: int, nodes: np.ndarray, group: ItemGroup, doc_ids: np.ndarray) -> None:
        most = levels[level][np.ix_(nodes, group.terms)].sum(1)
        reach = most >= self.weakest[group.items].min()
        nodes = nodes[reach]
        if not len(nodes):
            return
        if group.parts:
            for part in group.parts:
                self._visit(levels, level, nodes, part, doc_ids)
        elif level:
            below = (nodes[:, None] * GROUP + np.arange(GROUP)).ravel()
            self._visit(levels, level - 1, below[below < len(levels[level - 1])], group, doc_ids)
        else:
            item = int(group.items[0])
            scores = np.r_[self.scores[item], most[reach]]
            docs = np.r_[self.docs[item], doc_ids[nodes]]
            best = np.lexsort((docs, -scores))[:self.k]
            self.scores[item], self.docs[item] = scores[best], docs[best]
            if len(best) == self.k:
                self.weakest[item] = max(self.weakest[item], scores[best[-1]])

    def rows(self) -> pd.DataFrame:
        counts = [len(s) for s in self.scores]
        return pd.DataFrame({"item_id": np.repeat(np.array(self.question.ids, np.int64), counts),
                             "doc_id": np.concatenate(self.docs), "score": np.concatenate(self.scores)})


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, times): the number of terms of each document and how often it has those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch["text"]:
                words = terms_of(text)
                known = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                term, n = np.unique(known[known >= 0], return_counts=True)
                lengths.append(len(words))
                terms.append(term)
                times.append(n.astype(np.int32))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "length": lengths, "terms": terms, "times": times})

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, length long, terms array<int>, times array<int>")


def ranked(counted: DataFrame, question: Question, k: int) -> DataFrame:
    """The best documents of every task for each item."""
    shared = counted.sparkSession.sparkContext.broadcast(question)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranking = Ranking(shared.value, k)
        step = max(GROUP, MATRIX_CELLS // max(1, len(shared.value.weights)))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at:at + step]
                ranking.add(part["doc_id"].to_numpy(), part["length"].to_numpy(), part["terms"].tolist(), part["times"].tolist())
        yield ranking.rows()

    return counted.where("doc_id is not null and size(terms) > 0").mapInPandas(search, FOUND)


def search_block(docs: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """Candidates for the result of one block of items, the k best of each among them."""
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*items.values())))}
    counted = materialize(count_terms(docs, vocabulary))
    documents, all_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    # One row for each term of the block.
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False):
        holding[term] = n
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    ids = list(items)
    question = Question(ids, [np.array(sorted(vocabulary[t] for t in items[i]), np.int64) for i in ids], weights,
                        documents, max(1, all_terms), np.ones(len(ids), np.int64))
    first = ranked(counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_PART)) == 0), question, k)
    place = Window.partitionBy("item_id").orderBy(F.desc("score"))
    kth = first.withColumn("place", F.row_number().over(place)).where(F.col("place") == k).select("item_id", "score")
    at = {i: n for n, i in enumerate(ids)}
    for r in kth.collect():
        question.least[at[r["item_id"]]] = r["score"]
    return ranked(counted, question, k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each row of ``items`` the k documents with the highest scores above 0."""
    asked = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = max(1, -(-asked.count() // ITEM_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        terms: dict[int, set[bytes]] = {}
        for r in asked.where(F.col("block") == block).toLocalIterator():
            terms.setdefault(r["item_id"], set()).update(terms_of(r["text"]))
        terms = {i: t for i, t in sorted(terms.items()) if t}
        if terms:
            found = found.unionByName(search_block(docs, terms, k))
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
