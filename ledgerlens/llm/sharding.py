"""Placement of documents on training shards by a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table whose size
is prime. The shards take turns; each claims the first free slot of its order
until the table is full. Every shard so gets the same number of slots, give or
take one, and few slots change hands when a shard is added or removed. A document
goes to the slot that its key hashes to. The table has a fixed size whatever the
number of documents, so it is broadcast and each lookup takes constant time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
SHARDS = [f"shard-{k:03d}" for k in range(256)]


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that owns it. ``size`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"the table size must be prime: {size}")
    position, stride = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        position.append(int.from_bytes(digest[:8], "little") % size)
        stride.append(int.from_bytes(digest[8:16], "little") % (size - 1) + 1)
    table, free = [-1] * size, size
    while free:
        for k in range(len(shards)):
            while table[position[k]] >= 0:
                position[k] = (position[k] + stride[k]) % size
            table[position[k]] = k
            free -= 1
            if not free:
                break
    return table


def assign_shards(docs: DataFrame, shards: list[str] | None = None, key_col: str = "doc_id",
                  size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``; columns of these names are replaced.

    Rows with equal keys share a shard, as do all rows with a null key.
    """
    shards = shards or SHARDS
    rows = [(slot, shards[k]) for slot, k in enumerate(lookup_table(shards, size))]
    table = docs.sparkSession.createDataFrame(rows, "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key_col)), F.lit(size)).cast("int")
    return docs.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot")


def write_shards(docs: DataFrame, folder: str, shards: list[str] | None = None, key_col: str = "doc_id",
                 files_per_shard: int = 1) -> None:
    """Write each shard's documents to its own folder, ``shard=<name>``, in a new ``folder``."""
    placed = assign_shards(docs, shards, key_col)
    part = F.pmod(F.xxhash64(F.col(key_col), F.lit("file")), F.lit(files_per_shard))
    placed.repartition(len(shards or SHARDS) * files_per_shard, "shard", part).write.partitionBy("shard").parquet(folder)
