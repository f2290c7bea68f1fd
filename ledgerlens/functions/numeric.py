"""Safe arithmetic and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_money(col: Column) -> Column:
    """Money sums are exact: widen to decimal(38,0) before adding."""
    return col.cast("decimal(38,0)")


def safe_ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """scale * num / den as a double; NULL when den is 0 or NULL."""
    d = den.cast("double")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(F.lit(scale) * num.cast("double") / d)


def checked_ratio(num: Column, den: Column, scale: float, message: str) -> Column:
    """scale * num / den, failing the job on a zero denominator."""
    d = den.cast("double")
    return F.when(d == 0, F.raise_error(F.lit(message)).cast("double")).otherwise(
        F.lit(scale) * num.cast("double") / d)


def round_half_away(col: Column, digits: int) -> Column:
    """Round a double half away from zero as an exact decimal(38, digits)."""
    return F.round(col.cast("decimal(38,10)"), digits).cast(f"decimal(38,{digits})")
