"""Top-1 per key, computed as an aggregation instead of a window.

``row_number() over (partition by key order by ...) = 1`` sends every row of a
key to one task, so a key holding a third of the table becomes a third of the
work of a single task.  Taking the minimum of a struct whose leading fields
encode the sort order gives the same row, but the aggregation is combined on the
map side: each input partition reduces a hot key to one candidate before the
shuffle, and only one row per key and partition crosses the network.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Order:
    """One sort key of a top-1 choice.

    ``descending`` works for numeric, date and timestamp columns (encoded by
    negation); strings sort ascending by code point.  NULLs sort first unless
    ``nulls_last``.
    """

    column: str
    descending: bool = False
    nulls_last: bool = False


def _descending(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.NumericType):
        return -c.cast("double") if isinstance(dtype, (T.FloatType, T.DoubleType)) else -c.cast("decimal(38,0)")
    raise TypeError(f"descending order is not supported for {dtype.simpleString()}")


def _sort_fields(df: DataFrame, order: Sequence[Order]) -> list[Column]:
    fields: list[Column] = []
    for i, o in enumerate(order):
        c = F.col(o.column)
        if o.nulls_last:
            # False sorts before True, so non-null values come first.
            fields.append(c.isNull().alias(f"_o{i}_null"))
        # Without the flag, struct comparison already puts NULL fields first.
        value = _descending(c, df.schema[o.column].dataType) if o.descending else c
        fields.append(value.alias(f"_o{i}"))
    return fields


def top_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """Keep, per ``keys``, the first row under ``order``.

    Ties beyond ``order`` go to the smallest remaining columns in table order,
    so the choice is deterministic and exact repeats collapse into one row.
    """
    rest = [c for c in df.columns if c not in keys]
    payload = F.struct(
        *_sort_fields(df, order),
        *[F.col(c).alias(f"_v{i}") for i, c in enumerate(rest)],
    )
    best = df.groupBy(*keys).agg(F.min(payload).alias("_best"))
    index = {c: i for i, c in enumerate(rest)}
    return best.select(*[F.col(c) if c in keys else F.col(f"_best._v{index[c]}").alias(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], date_column: str, tie_break: Sequence[str]) -> DataFrame:
    """The row with the latest ``date_column`` per key (NULL dates lose), ties broken by
    ``tie_break`` ascending with NULLs first."""
    order = [Order(date_column, descending=True, nulls_last=True)]
    order += [Order(c) for c in tie_break]
    return top_one_per_key(df, keys, order)
