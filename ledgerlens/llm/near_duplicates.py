"""Near-duplicate documents by weighted minhashing (BagMinHash).

A document is the multiset of its runs of five words. Two documents are linked
when the weighted Jaccard similarity of these multisets is at least 0.8; linked
documents form classes, also through others.

* Signatures: every run has Poisson processes over its weight, one for each
  doubling of the weight (1, 2-3, 4-7, ...). Their points are drawn from hashes
  and so are the same in all documents; a document sees the points below its own
  weight. Each point falls into one register, which keeps the earliest. The
  share of equal registers estimates the weighted similarity without bias.
* Bands: documents that agree on all registers of a band share a bucket. With 24
  bands of 5 registers a pair of similarity 0.8 is missed once in 14,000 times.
* Links: each bucket compares its members with its hub, the member that shares
  the most buckets with others (near copies resemble their original more than
  each other). Every comparison counts the exact overlap of the multisets.
* Rest: buckets may still hold members outside their hub's class, such as many
  texts around one common passage. Two of them can only be similar enough if they
  share one of their rarest runs, so those that do are compared as well. This finds
  every remaining link without trying all pairs.

Documents with equal words are grouped first and compared once. Documents without
any word, null ones included, each form a class of their own. Shorter texts than
five words count as one run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.materialize import materialize
from .components import connected_components
from .words import MULTIPLIER, WordHashes, mix, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 24, 5
REGISTERS = BANDS * BAND_REGISTERS
# Word runs whose processes are drawn together.
SLICE_RUNS = 150_000


def word_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; one for a shorter text."""
    return windows(words, min(SHINGLE_WORDS, len(words))) if len(words) else words


def signatures(runs: np.ndarray, counts: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """Registers of ``docs`` documents, given their distinct runs with counts; row d for ``doc == d``."""
    weight = np.bincount(doc, counts, docs)
    best = np.full(docs * REGISTERS, np.uint64(2 ** 64 - 1))
    # Until this time all registers of nearly every document have a point; the rest get longer.
    until = REGISTERS * (np.log(REGISTERS) + 5) / np.maximum(weight, 1)
    open_ = np.ones(docs, bool)
    while open_.any():
        level = 0
        while True:
            at = np.flatnonzero((counts >= 1 << level) & open_[doc])
            if not len(at):
                break
            seed = mix(runs[at] + mix(np.full(1, level + 1, np.uint64)))
            time, count, owner = np.zeros(len(at)), counts[at], doc[at]
            while len(seed):
                seed = mix(seed + MULTIPLIER)
                time = time - np.log(((seed >> np.uint64(11)).astype(float) + 1) / 2 ** 53) / (1 << level)
                near = time < until[owner]
                seed, time, count, owner = seed[near], time[near], count[near], owner[near]
                draw = mix(seed ^ MULTIPLIER)
                place = (1 << level) + (draw & np.uint64((1 << level) - 1)).astype(np.int64)
                seen = place <= count
                register = ((draw >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
                # Positive floats sort like their bits: time above, the point's identity below.
                bits = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
                point = bits | (seed & np.uint64(0xFFFFFFFF))
                np.minimum.at(best, owner[seen] * REGISTERS + register[seen], point[seen])
            level += 1
        open_ = (best.reshape(docs, -1) == np.uint64(2 ** 64 - 1)).any(1) & (weight > 0)
        until = until * 2
    return (best & np.uint64(0xFFFFFFFF)).reshape(docs, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band."""
    out = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(registers), 1))
    for k in range(BAND_REGISTERS):
        out = mix(out * MULTIPLIER + registers[:, k::BAND_REGISTERS])
    return out.view(np.int64)


def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(id, content digest, band keys) of each text that has words."""
    hashes = WordHashes()

    def signed(ids: list, digests: list, parts: list) -> pd.DataFrame:
        doc = np.repeat(np.arange(len(parts)), [len(r) for r, _ in parts])
        keys = band_keys(signatures(np.concatenate([r for r, _ in parts]), np.concatenate([c for _, c in parts]),
                                    doc, len(parts)))
        return pd.DataFrame({"id": ids, "digest": digests, "bands": list(keys)})

    for batch in batches:
        ids, digests, parts, size = [], [], [], 0
        for i, text in zip(batch["id"], batch["text"]):
            words = hashes.of(text or "")
            if not len(words):
                continue
            ids.append(i)
            digests.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest())
            parts.append(np.unique(word_runs(words), return_counts=True))
            size += len(parts[-1][0])
            if size > SLICE_RUNS:
                yield signed(ids, digests, parts)
                ids, digests, parts, size = [], [], [], 0
        if ids:
            yield signed(ids, digests, parts)


def bag(words: np.ndarray) -> np.ndarray:
    """The multiset of runs as a sorted set: the n-th equal run gets a hash of its own."""
    runs, counts = np.unique(word_runs(words), return_counts=True)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort(mix(np.repeat(runs, counts) + mix(nth.astype(np.uint64))).view(np.int64))


def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "bag": [bag(hashes.of(t)) for t in batch["text"]]})


@F.pandas_udf(T.DoubleType())
def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two bags."""
    out = []
    for a, b in zip(left, right):
        both = np.sort(np.concatenate([a, b]))
        same = np.count_nonzero(both[1:] == both[:-1])
        out.append(same / max(len(both) - same, 1))
    return pd.Series(out, dtype=float)


def rare_run_pairs(bags: DataFrame, least_similarity: float) -> DataFrame:
    """Pairs (a, b) of different classes that can be similar enough, from (id, bag, class, outside).

    Two bags of m and n runs with similarity s share at least s / (1 + s) * (m + n) of
    them. In any common order the first shared run therefore has at least so many runs
    from its own place on, in both bags. With the rarest runs first, few bags that are
    less similar have one so early. Pairs of which neither is ``outside`` its hub's class
    are left out.
    """
    runs = bags.select("id", F.explode("bag").alias("run"))
    spread = runs.groupBy("run").agg(F.count("*").alias("docs"))
    rarest = runs.join(spread, "run").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("docs", "run"))).alias("runs"))
    n = F.size("runs")
    most = (n - F.ceil(n * F.lit(least_similarity) - 1e-6) + 1).cast("int")
    first = rarest.select("id", n.alias("n"), F.posexplode(F.slice("runs", F.lit(1), most)).alias("at", "r"))
    first = materialize(first.where("r.docs > 1").select("id", "n", (F.col("n") - F.col("at")).alias("rest"), F.col("r.run").alias("run"))
                        .join(bags.select("id", "class", "outside"), "id"))
    a, b = first.where("outside").alias("a"), first.alias("b")
    shared = F.lit(least_similarity / (1 + least_similarity)) * (F.col("a.n") + F.col("b.n")) - 1e-6
    fits = ((F.col("a.run") == F.col("b.run")) & (F.col("a.class") != F.col("b.class"))
            & ((F.col("a.id") < F.col("b.id")) | ~F.col("b.outside")) & (F.least("a.rest", "b.rest") >= shared))
    return a.join(b, fits).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least_similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: (``id_col``, class_id), the smallest id of its class."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = materialize(texts.mapInPandas(sign, "id long, digest binary, bands array<long>"))
    contents = materialize(signed.groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands")))

    keys = contents.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(keys.join(shared, "key"))
    standing = members.groupBy("id").agg(F.sum("n").alias("standing"))
    hubs = (members.join(standing, "id").groupBy("key")
            .agg(F.max(F.struct("standing", (-F.col("id")).alias("minus"))).alias("top"))
            .select("key", (-F.col("top.minus")).alias("hub")))
    members = materialize(members.join(hubs, "key").select("key", "id", "hub"))
    # These ids grow with the documents, so this join never broadcasts them.
    contained = materialize(texts.join(members.select("id").distinct().hint("merge"), "id")
                            .mapInPandas(bags, "id long, bag array<long>"))

    def linked(pairs: DataFrame) -> DataFrame:
        a, b = (contained.select(F.col("id").alias(x), F.col("bag").alias(f"bag_{x}")) for x in "ab")
        return materialize(pairs.join(a, "a").join(b, "b").where(similarity("bag_a", "bag_b") >= least_similarity)
                           .select("a", "b"))

    links = linked(members.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
    classes = connected_components(links)

    # Members outside their hub's class may still be like others in the bucket.
    placed = (members.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
              .join(classes.select(F.col("id").alias("hub"), F.col("class").alias("hub_class")), "hub", "left")
              .withColumn("outside", F.col("class") != F.coalesce("hub_class", "hub")))
    placed = materialize(placed.select("key", "id", "class", "outside"))
    unsettled = placed.where("outside").select("key").distinct()
    left = (placed.join(unsettled, "key", "left_semi").groupBy("id")
            .agg(F.first("class").alias("class"), F.max("outside").alias("outside")))
    rest = linked(rare_run_pairs(contained.join(left, "id"), least_similarity))
    if not rest.isEmpty():
        classes = connected_components(links.unionByName(rest))

    found = (signed.select("id", "digest").join(contents.select("digest", F.col("id").alias("first")), "digest")
             .join(classes.select(F.col("id").alias("first"), "class"), "first", "left")
             .groupBy("id").agg(F.min(F.coalesce("class", "first")).alias("class")))
    return (texts.select("id").join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class", "id").alias("class_id")))


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; repeated rows go too.

    Rows with a null id all stay. Different texts under one id are documents of their own.
    """
    names = docs.columns
    keyed = docs.where(F.col(id_col).isNotNull()).withColumn("__key", F.xxhash64(id_col, text_col))
    classes = near_duplicate_classes(keyed, "__key", text_col).distinct()
    first = (keyed.select("__key", F.col(id_col).alias("id")).join(classes, "__key")
             .groupBy("class_id").agg(F.min(F.struct("id", "__key")).alias("first")).select("first.__key"))
    kept = keyed.join(materialize(first), "__key", "left_semi").dropDuplicates(["__key"]).select(*names)
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
