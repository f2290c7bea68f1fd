"""Line-level deduplication by site-relative frequency.

A line that a large part of a site's pages share is boilerplate there, however
rare it is elsewhere. For each host, the pages that contain a line are divided by
the host's pages, and lines above ``boilerplate_ratio`` are dropped from all pages
of that host. Copies of one page say nothing about boilerplate and are left to
document deduplication, so pages count as one when all their lines are equal. Pages
that differ in any line count separately, however much text they share: a long notice
on every page is found like a short one, and so are lines that many near copies share.

Only 64-bit hashes of lines are shuffled, never the texts. Lines are compared
without surrounding spaces; blank lines always stay. A null or empty text stays as
it is. Rows with a null host form one host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.materialize import materialize

BOILERPLATE_RATIO = 0.01
LEAST_PAGES = 3


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, boilerplate_ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES,
                      host_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per host, the keys of its boilerplate lines: (host, boilerplate)."""
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda x: F.trim(x) != "")
    pages = (docs.select(F.col(host_col).alias("host"), F.array_distinct(F.transform(lines, line_key)).alias("keys"))
             .where(F.size("keys") > 0).distinct())
    # The page itself is counted under a null key, which gives the host's total in the same pass.
    counted = (pages.select("host", F.explode(F.concat("keys", F.array(F.lit(None).cast("long")))).alias("key"))
               .groupBy("host", "key").agg(F.count("*").alias("pages"))
               .where((F.col("pages") >= least_pages) | F.col("key").isNull()))
    counted = materialize(counted)
    totals = counted.where(F.col("key").isNull()).select("host", F.col("pages").alias("total"))
    return (counted.where(F.col("key").isNotNull()).alias("l")
            .join(totals.alias("t"), F.col("l.host").eqNullSafe(F.col("t.host")))
            .where(F.col("pages") > boilerplate_ratio * F.col("total"))
            .groupBy("l.host").agg(F.collect_set("key").alias("boilerplate")))


def drop_boilerplate_lines(docs: DataFrame, boilerplate_ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES,
                           host_col: str = "source", text_col: str = "text",
                           dropped_col: str | None = None) -> DataFrame:
    """``docs`` without the boilerplate lines of their host; all rows and other columns stay.

    ``dropped_col`` names a new column with the number of lines dropped.
    """
    # A host has at most (lines per page / ratio) such lines. Spark reads the size of this
    # written table and broadcasts it only if it is small.
    found = materialize(boilerplate_lines(docs, boilerplate_ratio, least_pages, host_col, text_col))
    names = docs.columns
    found = found.select(F.col("host").alias("__host"), F.col("boilerplate").alias("__boilerplate"))
    joined = docs.join(found, docs[host_col].eqNullSafe(found["__host"]), "left")
    known, lines = F.col("__boilerplate"), F.split(F.col(text_col), "\n")
    stays = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(known, line_key(x)))
    text = F.when(known.isNull(), F.col(text_col)).otherwise(F.array_join(stays, "\n"))
    out = joined.withColumn("__text", text)
    extra = []
    if dropped_col:
        count = F.when(known.isNull() | F.col(text_col).isNull(), 0).otherwise(F.size(lines) - F.size(stays))
        extra = [count.cast("int").alias(dropped_col)]
    return out.select(*[F.col("__text").alias(c) if c == text_col else F.col(f"`{c}`") for c in names], *extra)
