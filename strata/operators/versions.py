"""End dates of versioned rows derived from the start of the neighbouring version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def derive_end_date(
    df: DataFrame,
    partition_key: Column,
    start_col: str,
    id_col: str,
    chronological: bool = False,
    end_name: str = "_derived_end",
) -> DataFrame:
    """Add ``end_name`` = the next version's start date minus one day.

    By default versions are ordered by start *descending* (then id descending),
    so the "next" version is the earlier one: every version but the oldest ends
    before it starts and the oldest stays open.  That is how the warehouse has
    always derived product history, and reports depend on which version is open.
    ``chronological=True`` orders ascending and yields a proper history where the
    newest version is open.  NULL starts sort last either way.

    Versions of one key are few (a product has one to three), so the window's
    per-key buffer is small; the window shuffles once on the key.
    """
    start, ident = F.col(start_col), F.col(id_col)
    if chronological:
        order = [start.asc_nulls_last(), ident.asc_nulls_last()]
    else:
        order = [start.desc_nulls_last(), ident.desc_nulls_last()]
    w = Window.partitionBy(partition_key).orderBy(*order)
    return df.withColumn(end_name, F.date_sub(F.lead(start).over(w).cast("date"), 1))
