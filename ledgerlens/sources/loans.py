"""The loan fact: one current row per (kpi_month, application_id).

Raw snapshot files repeat rows (a file loaded twice) and re-deliver keys in
later correction files. The current version of a key is the one with the
latest ``loaded_at``; rows equal on (application_id, kpi_month, loaded_at) are
copies, so keeping the first row of that order also drops exact repeats. A
single shuffle by key both deduplicates and merges; rows are sorted only after
it, as few keys repeat.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import dealt, sized
from ..functions.materialize import materialize
from ..functions.text import name_lookup
from .sinks import replace_partitions
from .tables import Inputs

KEY = ["kpi_month", "application_id"]
FACT_COLUMNS = ["kpi_month", "pos_cde", "city_id", "area_id", "application_id",
                "outstanding_principal", "write_off_month", "write_off_balance_principal",
                "psdn", "max_bucket"]
# Up to so many keys of two numbers are shipped to every executor.
SMALL_KEYS = 1_000_000


def bucket(col: Column | None = None) -> Column:
    """Debt group, with NULL read as group 1."""
    return F.coalesce(col if col is not None else F.col("max_bucket"), F.lit(1))


def by_key(rows: DataFrame) -> DataFrame:
    return dealt(rows, *KEY)


def by_application(rows: DataFrame) -> DataFrame:
    """``rows`` shuffled so that a task has all months of its applications."""
    return dealt(rows, "application_id")


def in_month_order(rows: DataFrame) -> DataFrame:
    """``rows`` shuffled so that a task has a few months only, and a large month is dealt over several tasks."""
    return rows.repartitionByRange(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *KEY)


def latest_versions(snapshots: DataFrame, deal: Callable[[DataFrame], DataFrame] = by_key) -> DataFrame:
    """One row per (kpi_month, application_id): its latest-loaded version.

    ``deal`` is the only shuffle. It brings the versions of a key together, and can also serve what comes next.
    """
    order = Window.partitionBy(*KEY).orderBy(F.col("loaded_at").desc())
    return (deal(snapshots).withColumn("_version", F.row_number().over(order))
            .where(F.col("_version") == 1).drop("_version"))


def pos_areas(inputs: Inputs) -> DataFrame:
    # pos_code is unique in the outlet list, so the join never multiplies loans
    return inputs.small("pos_outlets").select("pos_code", "area_id")


def add_city(loans: DataFrame, inputs: Inputs, typed: DataFrame | None = None) -> DataFrame:
    """Add city_id from the typed province name; NULL when no province matches.

    ``typed`` is a table to read the distinct spellings from, by default the raw snapshots.
    """
    typed = inputs.loan_snapshots if typed is None else typed
    return loans.join(name_lookup(typed, "pos_city", inputs.provinces, "pos_city", "city_id"), "pos_city", "left")


def current_loans(inputs: Inputs, with_city: bool = False,
                  months: tuple[int, int] | None = None,
                  deal: Callable[[DataFrame], DataFrame] = by_key) -> DataFrame:
    """Current loans: latest version per key whose POS code is known exactly.

    Adds ``area_id`` from the POS list and, when asked, ``city_id`` from the
    typed province name. ``months`` (first, last) restricts the snapshot months
    read; the bounds are plain comparisons on ``kpi_month``, so they reach the
    Parquet scan (and prune partitions of a month-partitioned fact). As the
    version key contains the month, filtering first changes no version choice.
    ``deal`` says how the rows are shuffled (see ``latest_versions``).
    """
    snapshots = inputs.loan_snapshots
    if months:
        snapshots = snapshots.where(F.col("kpi_month").between(months[0], months[1]))
    latest = latest_versions(snapshots, deal)
    loans = latest.join(pos_areas(inputs), F.col("pos_cde") == F.col("pos_code"), "inner").drop("pos_code")
    return add_city(loans, inputs) if with_city else loans


def ingest_loan_feed(inputs: Inputs, deal: Callable[[DataFrame], DataFrame] = by_key) -> DataFrame:
    """The typed loan fact, one row per kept (kpi_month, application_id)."""
    return current_loans(inputs, with_city=True, deal=deal).select(*FACT_COLUMNS)


def quarantined_loans(inputs: Inputs) -> DataFrame:
    """Current versions whose POS code matches no outlet, with the reason.

    Few keys have such a version at all, so only the versions of these keys are shuffled and compared.
    """
    def unknown(rows: DataFrame) -> DataFrame:
        return rows.join(pos_areas(inputs), F.col("pos_cde") == F.col("pos_code"), "left_anti")

    snapshots = inputs.loan_snapshots
    keys = materialize(unknown(snapshots).select(F.col("kpi_month").alias("_month"), F.col("application_id").alias("_application")).distinct())
    same = F.col("kpi_month").eqNullSafe(F.col("_month")) & F.col("application_id").eqNullSafe(F.col("_application"))
    versions = snapshots.join(sized(keys, SMALL_KEYS), same, "left_semi")
    return unknown(latest_versions(versions)).withColumn("reason", F.lit("unknown_pos"))


def write_loan_fact(inputs: Inputs, fact_dir: str, quarantine_dir: str) -> None:
    """Write the loan fact partitioned by kpi_month, and the quarantined rows.

    Partitions are replaced, not appended, so reloading the same files or
    resuming after a stop gives the same fact. The rows are shuffled once, in the order
    in which they are stored.
    """
    replace_partitions(ingest_loan_feed(inputs, in_month_order), fact_dir, "kpi_month", in_order=True)
    quarantined_loans(inputs).write.mode("overwrite").parquet(quarantine_dir)
