"""Ranked search against scores worked out one by one."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {k: k + 32 for k in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def expected(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(terms(text))
    out = []
    for i in sorted(i for i in asked if i is not None):
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked[i] if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(i, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("block", [1000, 7])
def test_same_ranking_as_scoring_every_pair(spark, documents, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "ITEM_BLOCK", block)
    draw = random.Random(2)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(3000)] + ["É", "é", "a_b", "x y", "NaÏve", "[z]"]
    text = lambda n: " ".join(draw.choices(words, k=n))
    docs = [(i, text(draw.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "!?"), (2003, text(20_000)), (None, text(9)), docs[5]]
    items = [(i, text(draw.randint(1, 30))) for i in range(25)] + [(30, docs[3][1]), (31, None), (32, "unheard"), (None, "w1"), (4, "É w9")]
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    got = [tuple(r) for r in ranked_search.best_documents(documents(docs), asked, 5).orderBy("item_id", "rank").collect()]
    assert got == expected(docs, items, 5)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(documents([]), items).count() == 0
    assert ranked_search.best_documents(documents([(1, "a")]), items.limit(0)).count() == 0
