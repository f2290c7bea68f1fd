"""Normalising free-text names (provinces, areas, managers).

Names arrive in decomposed Unicode, upper case or padded. Two names are equal when
they are so after NFC normalisation, stripping and case folding. The few distinct
spellings are folded once by a vectorised pandas UDF; rows are then joined on the
name as typed, so the large tables stay within the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .materialize import materialize


def fold_name(value: str | None) -> str | None:
    """NFC-normalise, strip and case-fold one name."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFC", value).strip().casefold()
    return unicodedata.normalize("NFC", folded)


def tidy_name(value: str | None) -> str | None:
    """NFC-normalise and strip one name, keeping its case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip()


@F.pandas_udf(T.StringType())
def fold_name_udf(values: pd.Series) -> pd.Series:
    return values.map(fold_name, na_action="ignore")


@F.pandas_udf(T.StringType())
def tidy_name_udf(values: pd.Series) -> pd.Series:
    return values.map(tidy_name, na_action="ignore")


def email_key(col: Column) -> Column:
    """Emails compare trimmed and lower-cased."""
    return F.lower(F.trim(col))


def name_lookup(typed: DataFrame, typed_col: str, names: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """(``typed_col``, ``id_col``) for every distinct typed spelling that equals one of ``names``.

    A name that several ids share resolves to the smallest id.
    """
    spellings = typed.select(typed_col).where(F.col(typed_col).isNotNull()).distinct()
    known = names.groupBy(fold_name_udf(F.col(name_col)).alias("_folded")).agg(F.min(id_col).alias(id_col))
    return materialize(spellings.withColumn("_folded", fold_name_udf(F.col(typed_col))).join(known, "_folded")
                       .select(typed_col, id_col))
