"""Left lookups against dimensions and reference tables.

No join is hinted: adaptive execution broadcasts a side once it knows its real size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def left_lookup(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Every left row, paired with every matching right row (NULLs without a match).

    Repeated right keys multiply left rows on purpose: the warehouse keeps bag
    semantics and never drops duplicates silently.
    """
    return left.join(right, condition, "left")
