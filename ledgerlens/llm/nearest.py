"""Exact top-k search by inner product with ball trees.

The candidates are dealt over shards of a few thousand vectors. Each shard gets a
ball tree: every node knows the centre and radius of its vectors, which bounds
the inner product that a query can reach in it. Queries go down the tree in
blocks, better node first, and skip nodes whose bound is below their kth score so
far. The search has two steps. In the first each query looks only at one shard.
The kth score found there goes along to all other shards, which can so skip most
of their nodes from the start. Results are exact; ties go to the smaller id.

Vectors that are null or hold null or non-finite components take no part. Only
vectors of the same length are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize

SHARD_ROWS = 8192
QUERY_BLOCK = 8192
LEAF_ROWS = 512
FOUND = "query_id long, vec_id long, score long"
LOWEST = -(2 ** 62)


def quantised(vector: Column, levels: int = 256) -> Column:
    """floor(levels * x) of each component as long; null for vectors that take no part."""
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~unusable,
                  F.transform(vector, lambda x: F.floor(x.cast("double") * levels).cast("long")))


class BallTree:
    """Nodes over rows of one shard; leaves hold slices of the reordered vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Products of whole numbers are exact in doubles up to 2**53; larger ones use 64-bit integers.
        largest = float(np.abs(vectors).max(initial=0))
        self.largest, self.ids, self.vectors = largest, ids, vectors
        order = np.arange(len(ids))
        self.nodes: list[tuple[int, int, np.ndarray, float, int, int]] = []
        self._add(order, 0, len(ids))
        self.ids, self.vectors = ids[order], vectors[order]
        self.doubles = self.vectors.astype(float)

    def _add(self, order: np.ndarray, start: int, end: int) -> int:
        rows = self.vectors[order[start:end]].astype(float)
        centre = rows.mean(0)
        radius = float(np.sqrt(((rows - centre) ** 2).sum(1).max()))
        at = len(self.nodes)
        self.nodes.append((start, end, centre, radius, -1, -1))
        if end - start > LEAF_ROWS and radius > 0:
            # Split half and half along the line between two far-apart rows.
            far = rows[((rows - centre) ** 2).sum(1).argmax()]
            other = rows[((rows - far) ** 2).sum(1).argmax()]
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(rows @ (other - far), middle)]
            left = self._add(order, start, start + middle)
            right = self._add(order, start + middle, end)
            self.nodes[at] = (start, end, centre, radius, left, right)
        return at

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> pd.DataFrame:
        """Each query's k best rows of this tree among those that reach its score in ``least``."""
        exact = self.largest * float(np.abs(queries).max(initial=0)) * max(queries.shape[1], 1) < 2 ** 53
        doubles = queries.astype(float)
        length = np.linalg.norm(doubles, axis=1)
        scores = np.full((len(queries), k), LOWEST)
        found = np.full((len(queries), k), -1, np.int64)
        least = least.copy()

        def bound(node: int, at: np.ndarray) -> np.ndarray:
            _, _, centre, radius, _, _ = self.nodes[node]
            reach = doubles[at] @ centre + length[at] * radius
            return reach + 1e-9 * np.abs(reach) + 1e-6 * (1 + length[at] * radius)

        def visit(node: int, at: np.ndarray) -> None:
            start, end, _, _, left, right = self.nodes[node]
            if left < 0:
                new = (np.rint(doubles[at] @ self.doubles[start:end].T).astype(np.int64) if exact
                       else queries[at] @ self.vectors[start:end].T)
                ids = np.broadcast_to(self.ids[start:end], new.shape)
                new = np.where(ids == query_ids[at][:, None], LOWEST, new)
                if new.shape[1] > 4 * k:
                    # Keep whatever ties with the kth best, then choose by id among few.
                    kth = np.partition(new, -k, axis=1)[:, -k]
                    widest = int((new >= kth[:, None]).sum(1).max())
                    keep = np.argpartition(-new, min(widest, new.shape[1]) - 1, axis=1)[:, :widest]
                    new, ids = np.take_along_axis(new, keep, 1), np.take_along_axis(ids, keep, 1)
                new, ids = np.hstack([scores[at], new]), np.hstack([found[at], ids])
                best = np.lexsort((ids, -new), axis=1)[:, :k]
                scores[at], found[at] = np.take_along_axis(new, best, 1), np.take_along_axis(ids, best, 1)
                least[at] = np.maximum(least[at], scores[at][:, -1])
                return
            in_left, in_right = bound(left, at), bound(right, at)
            first = in_left >= in_right
            for nodes, own, reach in (((left, right), at[first], (in_left[first], in_right[first])),
                                      ((right, left), at[~first], (in_right[~first], in_left[~first]))):
                for node, most in zip(nodes, reach):
                    open_ = most >= least[own]
                    if open_.any():
                        visit(node, own[open_])

        if len(queries) and len(self.ids):
            visit(0, np.arange(len(queries)))
        row, rank = np.nonzero((found >= 0) & (scores > LOWEST))
        return pd.DataFrame({"query_id": query_ids[row], "vec_id": found[row, rank], "score": scores[row, rank]})


def search_shard(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best candidates of one shard for one block of queries."""
    if candidates.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    tree = BallTree(candidates["vec_id"].to_numpy(), np.stack(candidates["vector"]))
    return tree.search(queries["query_id"].to_numpy(), np.stack(queries["vector"]), queries["least"].to_numpy(), k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects, its k best other rows: (query_id, rank, vec_id, score).

    Ids must be non-negative and distinct. A query with fewer than k partners gets all of them.
    """
    usable = materialize(vectors.select(F.col(id_col).alias("vec_id"), quantised(F.col(vector_col)).alias("vector"),
                                        F.coalesce(is_query, F.lit(False)).alias("asks"))
                         .where("vector is not null"))
    rows, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-asking // QUERY_BLOCK))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    size = F.size("vector").alias("size")
    each = usable.select("vec_id", "vector", size, shard.alias("shard"))
    candidates = each.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = materialize(usable.where("asks").select(F.col("vec_id").alias("query_id"), "vector", size,
                                                      shard.alias("home"), block.alias("block")))

    def search(asked: DataFrame) -> DataFrame:
        keys = ("shard", "block", "size")
        return (candidates.groupBy(*keys).cogroup(asked.groupBy(*keys))
                .applyInPandas(lambda c, q: search_shard(c, q, k), FOUND))

    near = materialize(search(queries.withColumns({"shard": F.col("home"), "least": F.lit(LOWEST)})))
    if shards > 1:
        kth = (near.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
               .where(F.col("n") >= k).select("query_id", "kth"))
        others = (queries.join(kth, "query_id", "left")
                  .withColumn("least", F.coalesce("kth", F.lit(LOWEST))).drop("kth")
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
                  .where("shard != home"))
        near = near.unionByName(search(others))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
