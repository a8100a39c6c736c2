"""Small relational steps shared by the builders: key filters, open versions, column mapping."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all present (the filter reaches the Parquet scan)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def open_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Versions without an end date, i.e. the ones currently open."""
    return df.where(F.col(end_col).isNull())


def project_columns(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``(source, name)`` pairs in order, renaming to business names."""
    return df.select(*[F.col(src).alias(name) for src, name in mapping])
