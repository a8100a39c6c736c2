"""Intermediate results kept as files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.config import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back from there.

    Readers take only the columns they need, and the planner knows the true size.
    """
    folder = scratch_path(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
