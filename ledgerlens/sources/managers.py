"""Manager KPIs from the yearly workbooks, and the manager dimension.

Each workbook row holds one manager and area for a year, with a column per KPI
and month. Unpivoting is a per-row generator (no shuffle); names and emails are
normalised, areas resolved by folded name, and cells that still conflict for a
(manager, month, KPI) are quarantined together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.joins import sized
from ..functions.materialize import materialize
from ..functions.text import email_key, name_lookup, tidy_name_udf
from .commits import Commits
from .tables import Inputs

KPI_KEY = ["sales_email", "year_month", "metric_id"]


def sheet_cells(sheet: DataFrame) -> DataFrame:
    """One row per non-blank KPI cell: the wide sheet unpivoted."""
    cells = F.array(*[
        F.struct(F.lit(metric_id).alias("metric_id"), F.lit(mm).alias("month_nbr"),
                 F.col(f"{kpi}_m{mm:02d}").alias("raw_value"))
        for kpi, metric_id in config.SHEET_KPIS.items() for mm in range(1, 13)])
    return (sheet.select("month_key", "area_name", "sale_name", "email", "source_file",
                         F.inline(cells))
            .where(F.col("raw_value").isNotNull() & ~F.isnan("raw_value"))
            .withColumn("year_month",
                        (F.floor(F.col("month_key") / 100) * 100 + F.col("month_nbr")).cast("long"))
            .withColumn("sales_email", email_key(F.col("email"))))


def with_area(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Add area_id from the sheet's area name; NULL when no area matches."""
    areas = inputs.sales_areas.select("area_name", F.col("id").alias("area_id"))
    return rows.join(name_lookup(inputs.manager_kpi_sheet, "area_name", areas, "area_name", "area_id"), "area_name", "left")


def resolved_cells(inputs: Inputs) -> DataFrame:
    """KPI cells with the area resolved; ``area_id`` NULL when no area matches."""
    return with_area(sheet_cells(inputs.manager_kpi_sheet), inputs)


def _kpi_rows(inputs: Inputs) -> DataFrame:
    """Resolved cells, equal rows once, with the number of rows sharing their key."""
    rows = (resolved_cells(inputs).where(F.col("area_id").isNotNull())
            .select("area_id", "sales_email", "year_month", F.col("metric_id").cast("int"),
                    F.col("raw_value").cast("decimal(28,8)").alias("value"))
            .distinct())
    return rows.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*KPI_KEY)))


def manager_kpis(inputs: Inputs, with_ids: bool = True) -> DataFrame:
    """Loaded manager KPIs: (area_id, sales_email, sales_id, year_month, metric_id, value)."""
    rows = _kpi_rows(inputs).where(F.col("_rows") == 1).drop("_rows")
    if not with_ids:
        return rows
    dim = manager_dim(inputs).select("sales_email", F.col("id").alias("sales_id"))
    return (rows.join(sized(dim), "sales_email", "left")
            .select("area_id", "sales_email", "sales_id", "year_month", "metric_id", "value"))


def quarantined_kpis(inputs: Inputs) -> DataFrame:
    """KPI cells left out: unresolved area names and conflicting cells, with the reason."""
    unresolved = (resolved_cells(inputs).where(F.col("area_id").isNull())
                  .select("sales_email", "year_month", F.col("metric_id").cast("int"),
                          "area_name", F.col("raw_value").cast("decimal(28,8)").alias("value"),
                          F.lit("unknown_area").alias("reason")))
    conflicts = (_kpi_rows(inputs).where(F.col("_rows") > 1)
                 .select("sales_email", "year_month", "metric_id", F.col("area_id").alias("area_name"),
                         "value", F.lit("conflicting_cells").alias("reason")))
    return unresolved.unionByName(conflicts)


def numbered(rows: DataFrame, order: str, first: int) -> DataFrame:
    """``rows`` with an ``id`` that counts up from ``first`` in order; every task numbers its own part."""
    placed = materialize(rows.repartitionByRange(order).sortWithinPartitions(order)
                         .withColumn("_task", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    tasks = placed.groupBy("_task").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")
    return (placed.join(F.broadcast(tasks.withColumn("_before", before)), "_task")
            .withColumn("id", F.col("_at") - F.col("_first") + F.col("_before") + F.lit(first))
            .drop("_task", "_at", "_n", "_first", "_before"))


def manager_dim(inputs: Inputs, existing: DataFrame | None = None) -> DataFrame:
    """Upsert of the manager dimension: (id, sales_name, sales_email).

    Emails of ``existing`` keep their id and name, then those of the registry. New emails
    get ids above the largest one known, numbered in email order; their name is taken from a
    sheet row of their latest workbook.
    """
    known = inputs.manager_registry.select("id", "sales_name", email_key(F.col("sales_email")).alias("sales_email"))
    if existing is not None:
        known = existing.select(*known.columns).unionByName(known.join(existing.select("sales_email"), "sales_email", "left_anti"))
    sheet = inputs.manager_kpi_sheet.where(F.col("email").isNotNull())
    latest = (sheet.groupBy(email_key(F.col("email")).alias("sales_email"))
              .agg(F.max(F.struct("month_key", "sale_name")).alias("_latest")))
    new = latest.join(known.select("sales_email"), "sales_email", "left_anti")
    largest = known.agg(F.max("id")).first()[0] or 0
    added = numbered(new, "sales_email", largest + 1).select(
        "id", tidy_name_udf(F.col("_latest.sale_name")).alias("sales_name"), "sales_email")
    return known.unionByName(added)


def stored_managers(inputs: Inputs, root: str) -> DataFrame:
    """The manager dimension stored below ``root``, with all managers of ``inputs``.

    An id that was given once stays, whoever joins later. New managers are added in a new
    version; if two jobs do so at once, the second fails instead of giving an id twice.
    """
    spark, folder = inputs.spark, f"{root}/managers"
    commits = Commits(spark, f"{folder}/commits")
    seen, versions = commits.last(), [r.version for r in commits.records("managers")]
    stored = spark.read.parquet(f"{folder}/version={versions[-1]}") if versions else None
    current = materialize(manager_dim(inputs, stored))
    if stored is not None and current.count() == stored.count():
        return stored
    twice = current.groupBy("id").count().where("count > 1").limit(1).collect()
    if twice:
        raise ValueError(f"manager id {twice[0].id} is registered for someone else")
    version = uuid.uuid4().hex
    current.write.parquet(f"{folder}/version={version}")
    commits.add("managers", version, [0], seen)
    return spark.read.parquet(f"{folder}/version={version}")
