"""Fixed schemas of the raw input tables and a lazy reader over one folder."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(), "BOOLEAN": T.BooleanType(), "BINARY": T.BinaryType(),
}


def _schema(spec: str) -> T.StructType:
    """Schema from a "name TYPE, ..." list of simple column types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "loan_snapshots": _schema(
        "kpi_month BIGINT, pos_cde STRING, pos_city STRING, application_id BIGINT, "
        "outstanding_principal BIGINT, write_off_month BIGINT, write_off_balance_principal BIGINT, "
        "psdn BIGINT, max_bucket BIGINT, source_file STRING, loaded_at TIMESTAMP"),
    "ledger_entries": _schema(
        "transaction_date DATE, account_code BIGINT, account_description STRING, "
        "analysis_code STRING, amount BIGINT, d_c STRING, source_file STRING, line_no BIGINT, "
        "loaded_at TIMESTAMP"),
    "manager_registry": _schema("id BIGINT, sales_name STRING, sales_email STRING"),
    "sales_areas": _schema("id STRING, area_name STRING"),
    "provinces": _schema("area_id STRING, city_id STRING, pos_city STRING"),
    "pos_outlets": _schema("area_id STRING, pos_code STRING"),
    "metric_catalog": _schema(
        "metric_id INT, metric_code STRING, metric_name STRING, description STRING, unit STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"),
    "report_layout": _schema(
        "id INT, metric_id BIGINT, metric_code STRING, metric_name STRING, metric_unit STRING, "
        "metric_parent_id BIGINT, report_order BIGINT, section_level INT, section_name STRING, "
        "is_metric BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"),
    "account_rules": _schema(
        "rule_order INT, metric_id INT, match_kind STRING, account_pattern STRING"),
    "workbook_files": _schema(
        "workbook_id BIGINT, feed STRING, file_name STRING, received_at TIMESTAMP, content BINARY"),
}

SHEET_KPI_NAMES = ["loan_to_new", "psdn", "app_approved", "app_in", "approval_rate"]
SCHEMAS["manager_kpi_sheet"] = _schema(
    "month_key BIGINT, area_name STRING, sale_name STRING, email STRING, "
    + ", ".join(f"{k}_m{m:02d} DOUBLE" for k in SHEET_KPI_NAMES for m in range(1, 13))
    + ", source_file STRING")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table under its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Inputs:
    """The input tables of one folder, each read lazily under its fixed schema.

    Tests and callers can also pass DataFrames directly to ``Inputs.of``.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames = dict(frames or {})
        self._small: dict[str, bool] = {}

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Inputs":
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base_dir is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    loan_snapshots = property(lambda self: self.table("loan_snapshots"))
    ledger_entries = property(lambda self: self.table("ledger_entries"))
    manager_kpi_sheet = property(lambda self: self.table("manager_kpi_sheet"))
    manager_registry = property(lambda self: self.table("manager_registry"))
    sales_areas = property(lambda self: self.table("sales_areas"))
    provinces = property(lambda self: self.table("provinces"))
    pos_outlets = property(lambda self: self.table("pos_outlets"))
    metric_catalog = property(lambda self: self.table("metric_catalog"))
    report_layout = property(lambda self: self.table("report_layout"))
    account_rules = property(lambda self: self.table("account_rules"))
    workbook_files = property(lambda self: self.table("workbook_files"))

    def enlarged(self, **rows: DataFrame) -> "Inputs":
        """These tables, with ``rows`` added to the tables they are named for."""
        return Inputs(self.spark, self.base_dir,
                      self._frames | {name: self.table(name).unionByName(more) for name, more in rows.items()})

    def replaced(self, **tables: DataFrame) -> "Inputs":
        """These tables, with ``tables`` in place of those they are named for."""
        return Inputs(self.spark, self.base_dir, self._frames | tables)

    def small(self, name: str) -> DataFrame:
        """A dimension table with a broadcast hint once its row count is proven small."""
        if name not in self._small:
            from ..functions.joins import fits_broadcast
            self._small[name] = fits_broadcast(self.table(name))
        df = self.table(name)
        return F.broadcast(df) if self._small[name] else df

    @cached_property
    def area_ids(self) -> DataFrame:
        areas = self.small("sales_areas")
        return areas.select(F.col("id").alias("area_id"))
