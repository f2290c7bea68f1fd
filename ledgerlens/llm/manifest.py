"""A manifest that lets anyone check a single document against one digest of the whole dataset.

Every document has a leaf digest of its columns. Per source, in order of doc_id, each run of
16 digests has a digest of its own, and so on until one is left. The digests of all sources
are joined in the same way into the root. ``build`` stores each inner digest with its
children; equal subtrees are one record.

Proofs are read from these records alone. The requests of all documents start at the root.
At each record they part by the next digit (base 16) of their document's rank, go on to
the child with that digit and note the others. Requests for the same subtree stay together until
they part, so each record is read once. A path noted from the root down is used in reverse.

Sorting splits a large source over many tasks, and ranks come from the tasks' counts. All of
it runs on Spark's built-in functions. An empty table has no root and gives no rows. NULL
columns count as such, also a NULL doc_id or source, which sort first. Repeated rows are
documents of their own with equal digests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document: each column as its length in bytes, a colon and its value, or a dash for NULL."""
    def written(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(F.concat(*map(written, FIELDS)))


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``rank`` (from 0) in their group and the group's ``size``; groups may be NULL and of any size."""
    placed = materialize(
        rows.repartitionByRange(F.col(group).asc_nulls_first(), *order).sortWithinPartitions(F.col(group).asc_nulls_first(), *order)
        .withColumn("_task", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    in_order = Window.partitionBy(group).orderBy("_task")
    parts = (placed.groupBy(group, "_task").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
             .withColumn("_before", F.sum("_n").over(in_order) - F.col("_n"))
             .withColumn("size", F.sum("_n").over(Window.partitionBy(group)))
             .withColumnsRenamed({group: "_group", "_task": "_part"}))
    return (placed.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_part")))
            .withColumn("rank", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_task", "_at", "_group", "_part", "_n", "_first", "_before"))


def runs(nodes: DataFrame, *kept: str) -> DataFrame:
    """Each run of neighbours as one node of its tree, with the ``kept`` columns of its ``members`` in order."""
    members = F.sort_array(F.collect_list(F.struct("rank", "digest", *kept)))
    return (nodes.groupBy("tree", F.floor(F.col("rank") / RUN).alias("run")).agg(members.alias("members"), F.first("size").alias("size"))
            .select("tree", F.col("run").alias("rank"), F.ceil(F.col("size") / RUN).alias("size"), "members",
                    digest(F.array_join("members.digest", "")).alias("digest")))


def build(leaves: DataFrame, *kept: str) -> tuple[DataFrame, list[DataFrame]]:
    """Trees over ``leaves`` (tree, rank, size, digest), and the nodes of each level above them, lowest first.

    The first result gives each tree's top digest and its height; a lone leaf is its tree's top. The lowest
    nodes hold the ``kept`` columns of their leaves.
    """
    tops = [leaves.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))]
    levels, nodes = [], leaves.where("size > 1")
    while not nodes.isEmpty():
        levels.append(materialize(runs(nodes, *([] if levels else kept))))
        tops.append(levels[-1].where("size = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
        nodes = levels[-1].where("size > 1")
    return materialize(reduce(DataFrame.unionByName, tops)), levels


def beside(members: Column, digit: Column) -> Column:
    """The digests to the left and to the right of the member that a request goes on to."""
    digests = members["digest"]
    return F.struct(F.array_join(F.slice(digests, F.lit(1), digit), "").alias("left"),
                    F.array_join(F.slice(digests, digit + 2, F.lit(RUN)), "").alias("right"))


def descend(requests: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Requests (tree, rank, digest, height, path) for whole trees taken down to their lowest nodes.

    ``path`` gets what each record holds beside the chosen child. A request that starts at a lower height joins there.
    """
    on_the_way = requests.where(F.col("height") == len(levels))
    for height in range(len(levels), 1, -1):
        records = levels[height - 1].select("digest", "members").dropDuplicates(["digest"])
        parted = on_the_way.join(records, "digest").select("*", F.posexplode("members").alias("digit", "child"))
        on_the_way = (parted.withColumns({"rank": F.col("rank") * RUN + F.col("digit"), "digest": F.col("child.digest"),
                                          "path": F.concat("path", F.array(beside(F.col("members"), F.col("digit"))))})
                      .select(*requests.columns).unionByName(requests.where(F.col("height") == height - 1)))
    return on_the_way


def leaves_reached(requests: DataFrame, lowest: DataFrame) -> DataFrame:
    """The last step: from the lowest nodes to their leaves, found by place, as equal leaves may have several."""
    nodes = lowest.select(F.col("tree").alias("_tree"), F.col("rank").alias("_rank"), "members")
    found = requests.join(nodes, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("rank") == F.col("_rank")))
    return (found.select("*", F.posexplode("members").alias("digit", "leaf"))
            .withColumn("path", F.concat("path", F.array(beside(F.col("members"), F.col("digit")))))
            .drop("_tree", "_rank", "members", "digit"))


def prove(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """A proof for every document: (doc_id, leaf, claimed, subroot, root, path).

    ``claimed`` is the leaf digest of what someone takes for the document, by default the document itself. ``path``
    lists the siblings (left, right) of each level from the leaf up; ``folded`` makes the root from it.
    """
    rows = docs.select("source", "doc_id", leaf_digest().alias("digest"), (leaf_digest() if claimed is None else claimed).alias("claimed"))
    leaves = materialize(ranked(rows, "source", "doc_id", "digest").withColumnRenamed("source", "tree"))
    subroots, levels = build(leaves, "doc_id", "claimed")
    sources = materialize(ranked(subroots.withColumn("_all", F.lit(0)), "_all", "tree").withColumnsRenamed({"tree": "source", "_all": "tree"}))
    roots, upper = build(sources, "source", "height")
    start = roots.withColumns({"rank": F.lit(0).cast("long"), "path": F.array().cast("array<struct<left:string,right:string>>"),
                               "root": F.col("digest")})
    if upper:
        top = leaves_reached(descend(start, upper), upper[0]).select(
            "root", "path", F.col("leaf.source").alias("tree"), F.col("leaf.digest").alias("digest"), F.col("leaf.height").alias("height"))
    else:
        top = start.drop("tree", "height", "digest", "rank").crossJoin(
            sources.select(F.col("source").alias("tree"), "digest", "height").limit(1))
    requests = materialize(top.withColumns({"rank": F.lit(0).cast("long"), "subroot": F.col("digest")}))
    lone = (requests.where("height = 0").select("root", "subroot", "path", F.col("tree").alias("_tree"))
            .join(leaves.where("size = 1"), F.col("tree").eqNullSafe(F.col("_tree")))
            .select("doc_id", F.col("digest").alias("leaf"), "claimed", "subroot", "root", "path"))
    found = lone
    if levels:
        found = lone.unionByName(leaves_reached(materialize(descend(requests, levels)), levels[0]).select(
            "leaf.doc_id", F.col("leaf.digest").alias("leaf"), "leaf.claimed", "subroot", "root", "path"))
    return found.withColumn("path", F.reverse("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf digest and its path."""
    return F.aggregate(path, leaf, lambda below, s: digest(F.concat(s["left"], below, s["right"])))


def siblings(path: Column) -> Column:
    """All digests of a path as one text, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")
