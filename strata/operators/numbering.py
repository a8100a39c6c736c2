"""Gap-free surrogate keys 1..N in a global order, without a single-partition window.

``row_number() over (order by ...)`` with no partition moves every row into one
task.  Instead the rows are range-partitioned and sorted on the order keys (the
same exchange ``orderBy`` uses), each row takes its position inside its
partition, the per-partition row counts (one small row per partition) become
running offsets, and key = offset + position.  The tagged rows are stored below
the shared checkpoint folder first, so the counting pass and the final pass read
the same rows even if tasks are retried.  They are stored as Parquet, so readers
take only the columns they need and the planner knows the result's true size: a
small dimension is then broadcast instead of shuffling the facts that look it up.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.storage import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def assign_sequence(df: DataFrame, order: Sequence[Column], key_name: str, first: bool = True) -> DataFrame:
    """Return ``df`` with ``key_name`` (bigint) numbering all rows 1..N by ``order``.

    Put enough columns in ``order`` to make it total; rows equal in every order
    column are interchangeable for the result.  ``first`` puts the key column
    first in the output.
    """
    columns = df.columns
    tagged = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    )
    rows = stored(tagged, "numbered")
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a single-task window over it is bounded by the
    # partition count, not by the data.  An entry also fills the places of the
    # empty partitions before it, so a partition's number is its place.
    by_part = Window.orderBy("_part")
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(by_part) - F.col("_rows")).alias("_offset"),
        (F.col("_part") - F.lag("_part", 1, -1).over(by_part)).alias("_places"),
    )
    entries = F.array_sort(F.collect_list(F.struct("_part", "_offset", "_places")))
    table = offsets.agg(F.flatten(F.transform(entries, lambda e: F.array_repeat(e["_offset"], e["_places"])))).scalar()
    key = (F.get(table, F.col("_part")) + F.col("_pos") + 1).alias(key_name)
    return rows.select(key, *columns) if first else rows.select(*columns, key)
