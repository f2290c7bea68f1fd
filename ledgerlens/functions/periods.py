"""Month keys (YYYYMM integers) and report-month frames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def month_key(date_col: Column) -> Column:
    """YYYYMM of a date or timestamp, as a long."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("long")


def year_start_key(month_col: Column) -> Column:
    """January (YYYY01) of the year of a month key."""
    return (month_col - month_col % 100 + 1).cast("long")


def year_of(month_col: Column) -> Column:
    return F.floor(month_col / 100).cast("long")


def month_index(month_col: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    return (F.floor(month_col / 100) * 12 + month_col % 100 - 1).cast("long")


def key_from_index(index_col: Column) -> Column:
    return (F.floor(index_col / 12) * 100 + index_col % 12 + 1).cast("long")


def add_months_key(month_col: Column, months: int | Column) -> Column:
    return key_from_index(month_index(month_col) + months)


def month_start(month_col: Column) -> Column:
    """First day of a month key."""
    return F.make_date((month_col / 100).cast("int"), (month_col % 100).cast("int"), F.lit(1))


def py_month_index(key: int) -> int:
    return (key // 100) * 12 + key % 100 - 1


def py_key(index: int) -> int:
    return (index // 12) * 100 + index % 12 + 1


def month_range(first: int, last: int) -> list[int]:
    """Every month key from first to last, both included."""
    return [py_key(i) for i in range(py_month_index(first), py_month_index(last) + 1)]


def validate_months(months: Iterable[int]) -> list[int]:
    out = sorted({int(m) for m in months})
    for m in out:
        if not 1 <= m % 100 <= 12:
            raise ValueError(f"not a YYYYMM month key: {m}")
    if not out:
        raise ValueError("no report months given")
    return out


def report_months(spark: SparkSession, months: Iterable[int]) -> DataFrame:
    """Small frame of requested report months: p and jan (January of p's year)."""
    rows = [(m, m - m % 100 + 1) for m in validate_months(months)]
    schema = T.StructType([T.StructField("p", T.LongType(), False),
                           T.StructField("jan", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)


def ytd_join(monthly: DataFrame, months: DataFrame, month_col: str) -> DataFrame:
    """Attach every report month p to the monthly rows of its year-to-date window.

    ``monthly`` is already reduced to one row per month and group, so the
    window join multiplies a small table by at most twelve.
    """
    m = F.col(month_col)
    return monthly.join(F.broadcast(months), (m >= F.col("jan")) & (m <= F.col("p")), "inner")
